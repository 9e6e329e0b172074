-- The contact list grouped by job number: record ids in order and last non-empty invoice.
SELECT job,
       list_sort(list(record_id)) AS record_ids,
       COUNT(*) AS rows,
       arg_max(invoice, record_id) FILTER (WHERE invoice IS NOT NULL AND invoice <> '') AS last_invoice
FROM target_contacts
WHERE job IS NOT NULL AND NOT regexp_full_match(job, '\s*')
GROUP BY job
