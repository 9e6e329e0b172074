-- One ready-to-invoice row for each works order number whose newest record carries no invoice.
WITH l AS (
  SELECT request, page, arg_max(body, landed_at) AS body, max(landed_at) AS landed_at
  FROM landed_pages WHERE feed = 'works_orders' GROUP BY request, page
), p AS (
  SELECT *, CASE WHEN json_valid(body) AND json_type(body, '$.data') = 'ARRAY' THEN json_extract(body, '$.data') END AS recs,
    CASE WHEN json_valid(body) THEN coalesce(json_type(body, '$.links.next'), 'NULL') = 'NULL' END AS last
  FROM l
), chain AS (
  -- A page is read when all pages up to it can be read and none before it is the last.
  SELECT *, count(*) FILTER (json_array_length(recs) > 0) OVER (PARTITION BY request ORDER BY page) AS readable,
    coalesce(bool_or(last) OVER (PARTITION BY request ORDER BY page ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), false) AS ended
  FROM p
), items AS (
  SELECT landed_at, request, page, unnest(json_transform(recs, '["JSON"]')) AS o, generate_subscripts(json_transform(recs, '["JSON"]'), 1) AS place
  FROM chain WHERE readable = page AND NOT ended
), numbered AS (
  SELECT *, coalesce(nullif(json_extract_string(o, '$.order_number'), ''), nullif(json_extract_string(o, '$.id'), '')) AS number FROM items
), newest AS (
  SELECT * FROM numbered WHERE number IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY number ORDER BY landed_at DESC, request DESC, page DESC, place DESC) = 1
), job AS (
  SELECT job FROM job_details WHERE result = 'success' AND job.id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY job.id ORDER BY fetched_at DESC, requested_id) = 1
)
SELECT number AS invoice_number,
  coalesce(nullif(job.internal_id, ''), 'NW-' || nullif(job.internal_job_id, ''), nullif(json_extract_string(o, '$.job_number'), ''), '') AS job_number,
  coalesce(nullif(job.customer_full_name, ''), nullif(json_extract_string(o, '$.customer.name'), ''), nullif(json_extract_string(o, '$.customer_name'), ''), '') AS customer,
  coalesce(json_extract_string(o, '$.long_description'), '') AS credit_note,
  CASE WHEN json_type(o, '$.total') IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND CAST(json_extract_string(o, '$.total') AS DOUBLE) > 0
       THEN CAST(json_extract_string(o, '$.total') AS DECIMAL(18,2)) ELSE 0.01 END AS total,
  CAST(0.01 AS DECIMAL(18,2)) AS amount_paid,
  coalesce(CAST(TRY_CAST(json_extract_string(o, '$.created_at') AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS DATE), DATE '2027-01-01') AS invoice_date,
  DATE '2027-01-31' AS due_date,
  CASE WHEN number IN (SELECT t.invoice_number FROM target_invoices t WHERE t.invoice_number IS NOT NULL) THEN 'updated' ELSE 'created' END AS action
FROM newest LEFT JOIN job ON job.id = json_extract_string(o, '$.job_id')
WHERE coalesce(json_type(o, '$.invoice'), 'NULL') = 'NULL'
  AND NOT coalesce(json_type(o, '$.invoices') = 'ARRAY' AND json_array_length(json_extract(o, '$.invoices')) > 0, false)
