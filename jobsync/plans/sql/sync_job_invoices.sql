WITH latest AS (
  SELECT job, fetched_at, CASE WHEN len(job.invoices) > 0 THEN job.invoices ELSE invoices END AS invs, job.site_address AS a,
    CASE WHEN job.site_address.id IS NOT NULL THEN job.site_address ELSE site_contact END AS s
  FROM job_details WHERE result = 'success' AND job.id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY job.id ORDER BY fetched_at DESC, requested_id) = 1),
inv AS (SELECT * EXCLUDE (invs), unnest(invs) AS i, unnest(range(len(invs))) AS place FROM latest),
keyed AS (
  SELECT *, coalesce(nullif(job.internal_id, ''), 'NW-' || nullif(job.internal_job_id, ''), '') AS job_number,
    coalesce(nullif(i.invoice_number, ''), nullif(i.number, ''), nullif(i.id, '')) AS invoice_number
  FROM inv),
last AS (
  SELECT * FROM keyed WHERE invoice_number IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY job_number, invoice_number ORDER BY fetched_at DESC, job.id DESC, place DESC) = 1)
SELECT job_number, invoice_number, coalesce(i.reference, '') AS invoice_reference, coalesce(job.customer_full_name, '') AS customer,
  coalesce(nullif(concat_ws(', ', nullif(a.address_1, ''), nullif(a.address_2, ''), nullif(a.address_suburb, ''), nullif(a.address_city, ''),
    nullif(a.address_region, ''), nullif(a.address_country, ''), nullif(a.address_postcode, '')), ''), job.site_address_text, '') AS site_address,
  coalesce(s.first_name, '') AS first_name, coalesce(s.last_name, '') AS last_name,
  coalesce([x.contact_val for x in s.contact_items if x.contact_type = 'email'][1], '') AS site_contact_email,
  coalesce([x.contact_val for x in job.main_contact.contact_items if x.contact_type = 'email'][1], '') AS customer_email,
  CASE WHEN job.company_name <> '' THEN job.company_name WHEN s.first_name <> '' AND s.last_name <> '' THEN s.first_name || ' ' || s.last_name
       ELSE coalesce(job.customer_full_name, '') END AS accounting_contact,
  coalesce(CAST(TRY_CAST(i.date AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS DATE), DATE '2027-01-01') AS invoice_date,
  CAST(TRY_CAST(i.due_date AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS DATE) AS due_date,
  coalesce(array_to_string([coalesce(nullif(x.description, ''), 'Item') || ': '
    || regexp_replace(CAST(coalesce(nullif(x.quantity, 0), 1) AS VARCHAR), '\.0$', '') || ' × $'
    || regexp_replace(CAST(coalesce(x.unit_price, 0) AS VARCHAR), '\.0$', '') for x in i.items], chr(10)), '') AS credit_note,
  CASE WHEN invoice_number IN (SELECT t.invoice_number FROM target_invoices t WHERE t.invoice_number IS NOT NULL) THEN 'updated' ELSE 'created' END AS action
FROM last
