-- Placeholder invoices for quoted or active jobs whose number has no invoice row, and
-- customer details backfilled into invoice rows lacking them from the first hit of the
-- latest search for their job number.
WITH latest AS (
  SELECT * FROM job_details
  WHERE result = 'success' AND job IS NOT NULL AND job.id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY job.id ORDER BY fetched_at DESC, requested_id) = 1
), ph AS (
  SELECT 'WO-' || job.id AS invoice_number, 'placeholder' AS kind,
         coalesce(CASE WHEN NOT regexp_matches(coalesce(job.customer_full_name, ''), '^\s*$') THEN job.customer_full_name END, CASE WHEN NOT regexp_matches(coalesce(job.customer.customer_full_name, ''), '^\s*$') THEN job.customer.customer_full_name END, 'Unknown Customer') AS customer,
         job.brief_description AS description, CAST(NULL AS VARCHAR) AS site_address, 'Ready to invoice' AS invoice_status,
         CASE WHEN coalesce(job.internal_id, '') <> '' THEN 'NW-' || regexp_replace(job.internal_id, '^(.*?)NW-', '\1') WHEN coalesce(job.internal_job_id, '') <> '' THEN 'NW-' || job.internal_job_id END AS job_number,
         lower(coalesce(CASE WHEN NOT regexp_matches(coalesce(job.job_status, ''), '^\s*$') THEN job.job_status END, CASE WHEN NOT regexp_matches(coalesce(job.status_name, ''), '^\s*$') THEN job.status_name END, '')) AS st
  FROM latest
), searches AS (
  SELECT lower(request) AS term, arg_max(body, landed_at) AS body
  FROM landed_pages WHERE feed = 'job_search' AND json_valid(body) GROUP BY lower(request)
), hits AS (
  SELECT term, CAST(json_extract(body, '$.value[0]') AS VARCHAR) AS hit FROM searches
  WHERE coalesce(json_type(body, '$.value[0]'), 'NULL') <> 'NULL'
), back AS (
  SELECT t.invoice_number, 'backfilled' AS kind,
         json_extract_string(h.hit, '$.customer_full_name') AS customer,
         json_extract_string(h.hit, '$.brief_description') AS description,
         coalesce(CASE WHEN NOT regexp_matches(coalesce(json_extract_string(h.hit, '$.site_visit_title'), ''), '^\s*$') THEN json_extract_string(h.hit, '$.site_visit_title') END,
                  CASE WHEN NOT regexp_matches(coalesce(json_extract_string(h.hit, '$.site_address'), ''), '^\s*$') THEN json_extract_string(h.hit, '$.site_address') END, 'Unknown') AS site_address,
         t.invoice_status
  FROM target_invoices t JOIN hits h ON h.term = lower(t.job_number)
  WHERE NOT regexp_matches(coalesce(t.job_number, ''), '^\s*$')
    AND (regexp_matches(coalesce(t.description, ''), '^\s*$') OR regexp_matches(coalesce(t.customer, ''), '^\s*$')
         OR regexp_matches(coalesce(t.site_address, ''), '^\s*$'))
)
SELECT invoice_number, kind, customer, description, site_address, invoice_status FROM ph
WHERE (st LIKE '%quote sent%' OR st LIKE '%active%') AND job_number IS NOT NULL
  AND job_number NOT IN (SELECT job_number FROM target_invoices WHERE job_number IS NOT NULL)
UNION ALL
SELECT * FROM back
