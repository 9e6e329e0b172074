-- Invoices that were sent, by month and the type of their job.
WITH firsts AS (
  SELECT *, CASE WHEN trim(coalesce(job_number, '')) = '' THEN NULL WHEN trim(job_number) LIKE 'NW-%' THEN trim(job_number)
                 ELSE 'NW-' || trim(job_number) END AS number
  FROM target_invoices WHERE trim(coalesce(invoice_number, '')) <> ''
  QUALIFY row_number() OVER (PARTITION BY invoice_number ORDER BY record_id) = 1
), types AS (
  SELECT CASE WHEN trim(job_id) LIKE 'NW-%' THEN trim(job_id) ELSE 'NW-' || trim(job_id) END AS number, job_type
  FROM target_jobs WHERE trim(coalesce(job_id, '')) <> ''
  QUALIFY row_number() OVER (PARTITION BY number ORDER BY record_id) = 1
)
SELECT CAST(date_trunc('month', invoice_date) AS DATE) AS month, coalesce(nullif(trim(job_type), ''), 'Unknown') AS job_type,
  count(*) AS invoices, count(DISTINCT number) AS jobs, sum(coalesce(total, 0)) AS invoiced, sum(coalesce(amount_paid, 0)) AS paid
FROM firsts LEFT JOIN types USING (number)
WHERE invoice_date IS NOT NULL AND lower(coalesce(invoice_status, '')) NOT IN ('draft', 'void', 'ready to invoice')
GROUP BY ALL
