-- Invoices of jobs in an invoiceable status (else of the 20 newest jobs) merged into the
-- invoices table by number; qualifying jobs without invoices get one placeholder.
WITH latest AS (
  SELECT * FROM job_details
  WHERE result = 'success' AND job IS NOT NULL AND job.id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY job.id ORDER BY fetched_at DESC, requested_id) = 1
), j AS (
  SELECT job, invoices, CASE WHEN coalesce(job.internal_id, '') <> '' THEN 'NW-' || regexp_replace(job.internal_id, '^(.*?)NW-', '\1') WHEN coalesce(job.internal_job_id, '') <> '' THEN 'NW-' || job.internal_job_id END AS job_number,
         lower(coalesce(CASE WHEN NOT regexp_matches(coalesce(job.job_status, ''), '^\s*$') THEN job.job_status END, CASE WHEN NOT regexp_matches(coalesce(job.status_name, ''), '^\s*$') THEN job.status_name END, '')) AS st,
         coalesce(TRY_CAST(trim(job.created_at) AS TIMESTAMPTZ), TIMESTAMPTZ '1970-01-01 00:00:00+00') AS created
  FROM latest
), q AS (
  SELECT *, st LIKE '%invoiced%' OR st LIKE '%payment%' OR st LIKE '%paid%' OR st LIKE '%complete%' OR st LIKE '%finish%' OR st LIKE '%ready to invoice%' OR st LIKE '%ready for invoice%' AS ok FROM j
), chosen AS (
  SELECT * FROM q WHERE ok
  UNION ALL
  SELECT * FROM (SELECT * FROM q ORDER BY created DESC, job_number LIMIT 20) WHERE NOT EXISTS (SELECT 1 FROM q WHERE ok)
), invs AS (
  SELECT job_number, job, coalesce(job.invoices, invoices) AS invs FROM chosen
), nested AS (
  SELECT coalesce(CASE WHEN NOT regexp_matches(coalesce(inv.id, ''), '^\s*$') THEN inv.id END, CASE WHEN NOT regexp_matches(coalesce(inv.invoice_number, ''), '^\s*$') THEN inv.invoice_number END) AS invoice_number, job_number,
         coalesce(inv.status, 'Unknown') AS invoice_status, coalesce(inv.total, CAST(0.01 AS DECIMAL(18,2))) AS total
  FROM (SELECT job_number, unnest(invs) AS inv FROM invs)
), ph AS (
  SELECT 'WO-' || job.id AS invoice_number, job_number, 'Ready to invoice' AS invoice_status,
         CAST(0.01 AS DECIMAL(18,2)) AS total
  FROM invs WHERE coalesce(len(invs), 0) = 0
), src AS (
  SELECT * FROM (SELECT * FROM nested UNION ALL SELECT * FROM ph) WHERE invoice_number IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY invoice_number
                             ORDER BY job_number NULLS FIRST, invoice_status NULLS FIRST, total NULLS FIRST) = 1
), firsts AS (
  SELECT invoice_number, min(record_id) AS first_id FROM target_invoices
  WHERE NOT regexp_matches(coalesce(invoice_number, ''), '^\s*$') GROUP BY invoice_number
)
SELECT src.invoice_number,
       coalesce(src.job_number, t.job_number) AS job_number,
       coalesce(src.invoice_status, t.invoice_status) AS invoice_status,
       coalesce(src.total, t.total) AS total,
       CASE WHEN f.first_id IS NOT NULL THEN 'updated' ELSE 'created' END AS action
FROM src LEFT JOIN firsts f ON f.invoice_number = src.invoice_number
LEFT JOIN target_invoices t ON t.record_id = f.first_id
