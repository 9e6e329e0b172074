WITH key AS (SELECT DISTINCT upper(trim(request)) AS search_key FROM landed_pages WHERE feed = 'job_search'),
held AS (
  SELECT 'target_jobs' AS table_name, record_id, upper(trim(job_id)) AS job, NULL AS invoice FROM target_jobs
  UNION ALL SELECT 'target_invoices', record_id, upper(trim(job_number)), upper(trim(invoice_number)) FROM target_invoices
  UNION ALL SELECT 'target_contacts', record_id, upper(trim(job)), upper(trim(invoice)) FROM target_contacts)
SELECT search_key, table_name, record_id
FROM key LEFT JOIN held ON search_key <> ''
  AND ((job <> '' AND regexp_replace(job, '^NW-', '') = regexp_replace(search_key, '^NW-', '')) OR invoice = search_key)
