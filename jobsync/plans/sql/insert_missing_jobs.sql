WITH change AS (
  SELECT 'NW-' || regexp_replace(internal_id, '^NW-', '') AS job_id, job_type_name,
    CASE WHEN trim(coalesce(job_status, '')) <> '' THEN job_status WHEN trim(coalesce(status_name, '')) <> '' THEN status_name ELSE '' END AS status
  FROM job_updates WHERE trim(internal_id) <> ''
  QUALIFY row_number() OVER (PARTITION BY regexp_replace(internal_id, '^NW-', '')
    ORDER BY TRY_CAST(date_last_modified AS TIMESTAMPTZ) DESC NULLS LAST, change_id DESC, received_at) = 1),
missing AS (
  SELECT * FROM change WHERE job_id NOT IN (SELECT 'NW-' || regexp_replace(t.job_id, '^NW-', '') FROM target_jobs t WHERE t.job_id IS NOT NULL)),
detail AS (
  SELECT coalesce(nullif(job.internal_id, ''), 'NW-' || nullif(job.internal_job_id, '')) AS job_id, job, job.site_address AS a, job.billing_contact AS b,
    job.main_contact AS m, CASE WHEN job.site_address.id IS NOT NULL THEN job.site_address ELSE site_contact END AS s
  FROM job_details WHERE result = 'success' AND job IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY coalesce(nullif(job.internal_id, ''), 'NW-' || nullif(job.internal_job_id, ''))
    ORDER BY fetched_at DESC, requested_id) = 1)
SELECT job_id, coalesce(nullif(job_type_name, ''), 'Unknown') AS job_type, status AS job_status,
  coalesce(job.brief_description, '') AS description, coalesce(job.long_description, '') AS detailed_description,
  coalesce(job.customer_full_name, '') AS customer_name, coalesce(job.customer_id, '') AS customer_id,
  CASE WHEN job IS NOT NULL THEN coalesce(CAST(TRY_CAST(job.created_at AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS DATE), DATE '2027-01-01') END AS created_date,
  coalesce(nullif(concat_ws(', ', nullif(a.address_1, ''), nullif(a.address_2, ''), nullif(a.address_suburb, ''), nullif(a.address_city, ''),
    nullif(a.address_region, ''), nullif(a.address_country, ''), nullif(a.address_postcode, '')), ''), job.site_address_text, '') AS site_address,
  concat_ws(', ', nullif(b.address_1, ''), nullif(b.address_2, ''), nullif(b.address_suburb, ''), nullif(b.address_city, ''),
    nullif(b.address_region, ''), nullif(b.address_country, ''), nullif(b.address_postcode, '')) AS billing_address,
  concat_ws(' ', nullif(s.first_name, ''), nullif(s.last_name, '')) AS site_contact_name,
  coalesce(list_filter(s.contact_items, lambda i: i.contact_type = 'email')[-1].contact_val, '') AS site_contact_email,
  coalesce(array_to_string([i.contact_val for i in s.contact_items if i.contact_type IN ('phone', 'phone_mob') AND i.contact_val <> ''], ', '), '') AS site_contact_phone,
  concat_ws(' ', nullif(m.first_name, ''), nullif(m.last_name, '')) AS main_contact_name,
  coalesce(list_filter(m.contact_items, lambda i: i.contact_type = 'email')[-1].contact_val, '') AS main_contact_email,
  coalesce(array_to_string([i.contact_val for i in m.contact_items if i.contact_type IN ('phone', 'phone_mob') AND i.contact_val <> ''], ', '), '') AS main_contact_phone,
  concat_ws(' ', nullif(b.first_name, ''), nullif(b.last_name, '')) AS billing_contact_name,
  coalesce(list_filter(b.contact_items, lambda i: i.contact_type = 'email')[-1].contact_val, '') AS billing_contact_email,
  coalesce(array_to_string([i.contact_val for i in b.contact_items if i.contact_type IN ('phone', 'phone_mob') AND i.contact_val <> ''], ', '), '') AS billing_contact_phone
FROM missing LEFT JOIN detail USING (job_id)
