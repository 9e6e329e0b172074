-- Every contact-list row of a job with a detail rewritten with that detail's contacts
-- (last email, all non-blank phones), blanks included.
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
         coalesce(list_filter(CASE WHEN b.job.site_address.id IS NOT NULL THEN b.job.site_address ELSE b.site_contact END.contact_items, lambda x: x.contact_type = 'email')[-1].contact_val, '') AS n_site_contact_email,
         coalesce(array_to_string(list_transform(list_filter(CASE WHEN b.job.site_address.id IS NOT NULL THEN b.job.site_address ELSE b.site_contact END.contact_items, lambda x: x.contact_type = 'phone' AND NOT regexp_matches(coalesce(x.contact_val, ''), '^\s*$')), lambda x: x.contact_val), ', '), '') AS n_site_contact_phone,
         concat_ws(' ', nullif(b.job.main_contact.first_name, ''), nullif(b.job.main_contact.last_name, '')) AS n_main_contact_name,
         coalesce(list_filter(b.job.main_contact.contact_items, lambda x: x.contact_type = 'email')[-1].contact_val, '') AS n_main_contact_email,
         coalesce(array_to_string(list_transform(list_filter(b.job.main_contact.contact_items, lambda x: x.contact_type = 'phone' AND NOT regexp_matches(coalesce(x.contact_val, ''), '^\s*$')), lambda x: x.contact_val), ', '), '') AS n_main_contact_phone,
         concat_ws(' ', nullif(b.job.billing_contact.first_name, ''), nullif(b.job.billing_contact.last_name, '')) AS n_billing_contact_name,
         coalesce(list_filter(b.job.billing_contact.contact_items, lambda x: x.contact_type = 'email')[-1].contact_val, '') AS n_billing_contact_email,
         coalesce(array_to_string(list_transform(list_filter(b.job.billing_contact.contact_items, lambda x: x.contact_type = 'phone' AND NOT regexp_matches(coalesce(x.contact_val, ''), '^\s*$')), lambda x: x.contact_val), ', '), '') AS n_billing_contact_phone
  FROM by_number b
)
SELECT t.record_id, t.job, v.n_site_contact_name AS site_contact_name, v.n_site_contact_email AS site_contact_email, v.n_site_contact_phone AS site_contact_phone, v.n_main_contact_name AS main_contact_name, v.n_main_contact_email AS main_contact_email, v.n_main_contact_phone AS main_contact_phone, v.n_billing_contact_name AS billing_contact_name, v.n_billing_contact_email AS billing_contact_email, v.n_billing_contact_phone AS billing_contact_phone
FROM target_contacts t JOIN v ON v.k = CASE WHEN starts_with(t.job, 'NW-') THEN t.job ELSE 'NW-' || t.job END
