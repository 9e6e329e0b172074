-- Blank contact columns of every contact-list row filled from its job's latest detail
-- (first email, first non-blank phone); a detail value is only written when non-empty.
WITH ok AS (
  SELECT * FROM job_details WHERE result = 'success' AND job IS NOT NULL
), keyed AS (
  SELECT job.internal_id AS k, * FROM ok WHERE coalesce(job.internal_id, '') <> ''
  UNION ALL
  SELECT 'NW-' || job.internal_job_id AS k, * FROM ok WHERE coalesce(job.internal_job_id, '') <> ''
), by_number AS (
  SELECT * FROM (SELECT DISTINCT ON (k, requested_id, fetched_at) * FROM keyed)
  QUALIFY row_number() OVER (PARTITION BY k ORDER BY fetched_at DESC, requested_id) = 1
), v AS (
  SELECT k, concat_ws(' ', nullif(CASE WHEN b.job.site_address.id IS NOT NULL THEN b.job.site_address ELSE b.site_contact END.first_name, ''), nullif(CASE WHEN b.job.site_address.id IS NOT NULL THEN b.job.site_address ELSE b.site_contact END.last_name, '')) AS n_site_contact_name,
         coalesce(list_filter(CASE WHEN b.job.site_address.id IS NOT NULL THEN b.job.site_address ELSE b.site_contact END.contact_items, lambda x: x.contact_type = 'email')[1].contact_val, '') AS n_site_contact_email,
         coalesce(list_filter(CASE WHEN b.job.site_address.id IS NOT NULL THEN b.job.site_address ELSE b.site_contact END.contact_items, lambda x: x.contact_type = 'phone' AND NOT regexp_matches(coalesce(x.contact_val, ''), '^\s*$'))[1].contact_val, '') AS n_site_contact_phone,
         concat_ws(' ', nullif(b.job.main_contact.first_name, ''), nullif(b.job.main_contact.last_name, '')) AS n_main_contact_name,
         coalesce(list_filter(b.job.main_contact.contact_items, lambda x: x.contact_type = 'email')[1].contact_val, '') AS n_main_contact_email,
         coalesce(list_filter(b.job.main_contact.contact_items, lambda x: x.contact_type = 'phone' AND NOT regexp_matches(coalesce(x.contact_val, ''), '^\s*$'))[1].contact_val, '') AS n_main_contact_phone,
         concat_ws(' ', nullif(b.job.billing_contact.first_name, ''), nullif(b.job.billing_contact.last_name, '')) AS n_billing_contact_name,
         coalesce(list_filter(b.job.billing_contact.contact_items, lambda x: x.contact_type = 'email')[1].contact_val, '') AS n_billing_contact_email,
         coalesce(list_filter(b.job.billing_contact.contact_items, lambda x: x.contact_type = 'phone' AND NOT regexp_matches(coalesce(x.contact_val, ''), '^\s*$'))[1].contact_val, '') AS n_billing_contact_phone
  FROM by_number b
), j AS (
  SELECT t.*, v.* FROM target_contacts t LEFT JOIN v ON v.k = CASE WHEN starts_with(t.job, 'NW-') THEN t.job ELSE 'NW-' || t.job END
), r AS (
  SELECT record_id,
         CASE WHEN coalesce(n_site_contact_name, '') <> '' THEN n_site_contact_name ELSE site_contact_name END AS site_contact_name, CASE WHEN coalesce(n_site_contact_email, '') <> '' THEN n_site_contact_email ELSE site_contact_email END AS site_contact_email, CASE WHEN coalesce(n_site_contact_phone, '') <> '' THEN n_site_contact_phone ELSE site_contact_phone END AS site_contact_phone, CASE WHEN coalesce(n_main_contact_name, '') <> '' THEN n_main_contact_name ELSE main_contact_name END AS main_contact_name, CASE WHEN coalesce(n_main_contact_email, '') <> '' THEN n_main_contact_email ELSE main_contact_email END AS main_contact_email, CASE WHEN coalesce(n_main_contact_phone, '') <> '' THEN n_main_contact_phone ELSE main_contact_phone END AS main_contact_phone, CASE WHEN coalesce(n_billing_contact_name, '') <> '' THEN n_billing_contact_name ELSE billing_contact_name END AS billing_contact_name, CASE WHEN coalesce(n_billing_contact_email, '') <> '' THEN n_billing_contact_email ELSE billing_contact_email END AS billing_contact_email, CASE WHEN coalesce(n_billing_contact_phone, '') <> '' THEN n_billing_contact_phone ELSE billing_contact_phone END AS billing_contact_phone,
         site_contact_name IS DISTINCT FROM CASE WHEN coalesce(n_site_contact_name, '') <> '' THEN n_site_contact_name ELSE site_contact_name END OR site_contact_email IS DISTINCT FROM CASE WHEN coalesce(n_site_contact_email, '') <> '' THEN n_site_contact_email ELSE site_contact_email END OR site_contact_phone IS DISTINCT FROM CASE WHEN coalesce(n_site_contact_phone, '') <> '' THEN n_site_contact_phone ELSE site_contact_phone END OR main_contact_name IS DISTINCT FROM CASE WHEN coalesce(n_main_contact_name, '') <> '' THEN n_main_contact_name ELSE main_contact_name END OR main_contact_email IS DISTINCT FROM CASE WHEN coalesce(n_main_contact_email, '') <> '' THEN n_main_contact_email ELSE main_contact_email END OR main_contact_phone IS DISTINCT FROM CASE WHEN coalesce(n_main_contact_phone, '') <> '' THEN n_main_contact_phone ELSE main_contact_phone END OR billing_contact_name IS DISTINCT FROM CASE WHEN coalesce(n_billing_contact_name, '') <> '' THEN n_billing_contact_name ELSE billing_contact_name END OR billing_contact_email IS DISTINCT FROM CASE WHEN coalesce(n_billing_contact_email, '') <> '' THEN n_billing_contact_email ELSE billing_contact_email END OR billing_contact_phone IS DISTINCT FROM CASE WHEN coalesce(n_billing_contact_phone, '') <> '' THEN n_billing_contact_phone ELSE billing_contact_phone END AS changed
  FROM j
)
SELECT * FROM r
