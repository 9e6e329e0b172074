-- Every target-table row with whether its key is usable (non-null, not only white space).
SELECT 'target_jobs' AS table_name, record_id,
       (job_id IS NOT NULL AND NOT regexp_full_match(job_id, '\s*')) AS usable FROM target_jobs
UNION ALL
SELECT 'target_invoices', record_id,
       (invoice_number IS NOT NULL AND NOT regexp_full_match(invoice_number, '\s*')) FROM target_invoices
UNION ALL
SELECT 'target_contacts', record_id,
       (job IS NOT NULL AND NOT regexp_full_match(job, '\s*')) FROM target_contacts
