-- Finished jobs with nothing billed, or less than was quoted.
WITH newest AS (
  SELECT internal_id AS job_number, CASE WHEN trim(coalesce(job_status, '')) <> '' THEN job_status ELSE status_name END AS job_status
  FROM job_updates WHERE trim(coalesce(internal_id, '')) <> ''
  QUALIFY row_number() OVER (PARTITION BY internal_id
    ORDER BY TRY_CAST(trim(date_last_modified) AS TIMESTAMPTZ) DESC NULLS LAST, change_id DESC, received_at) = 1
), quotes AS (
  SELECT internal_id AS job_number, sum(worth) AS quoted
  FROM (SELECT DISTINCT internal_id, quote.id AS id FROM job_cards)
  JOIN (SELECT id, max(total) AS worth FROM quote_totals GROUP BY id) USING (id) GROUP BY 1
), latest AS (
  SELECT coalesce(nullif(job.internal_id, ''), 'NW-' || nullif(job.internal_job_id, '')) AS number,
         CASE WHEN len(job.invoices) > 0 THEN job.invoices ELSE invoices END AS found
  FROM job_details WHERE result = 'success' AND job IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY number ORDER BY fetched_at DESC, requested_id) = 1
), listed AS (
  SELECT number, unnest(found) AS i, generate_subscripts(found, 1) AS pos FROM latest
), every AS (
  SELECT number, coalesce(nullif(i.invoice_number, ''), nullif(i.number, ''), i.id) AS invoice_number, i.status AS status, i.total AS total, 0 AS source, -pos AS pos
  FROM listed
  UNION ALL
  SELECT CASE WHEN job_number LIKE 'NW-%' THEN job_number ELSE 'NW-' || job_number END, invoice_number, invoice_status, total, 1, record_id
  FROM target_invoices
), billed AS (
  SELECT number AS job_number, sum(total) AS billed
  FROM (SELECT * FROM every WHERE trim(coalesce(invoice_number, '')) <> ''
        QUALIFY row_number() OVER (PARTITION BY number, invoice_number ORDER BY source, pos) = 1)
  WHERE lower(coalesce(status, '')) NOT IN ('draft', 'void', 'ready to invoice') GROUP BY 1
)
SELECT job_number, job_status, quoted, coalesce(billed, 0) AS billed
FROM newest LEFT JOIN quotes USING (job_number) LEFT JOIN billed USING (job_number)
WHERE regexp_matches(lower(job_status), 'completed|invoiced|paid') AND (coalesce(billed, 0) <= 0 OR coalesce(billed, 0) < quoted)
