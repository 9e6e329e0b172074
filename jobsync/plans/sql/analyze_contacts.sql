-- Per job: main and billing are one contact (same id), and the site contact's name
-- equals the main's or the billing's ignoring case (both first names non-empty).
WITH latest AS (
  SELECT * FROM job_details
  WHERE result = 'success' AND job IS NOT NULL AND job.id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY job.id ORDER BY fetched_at DESC, requested_id) = 1
), c AS (
  SELECT coalesce(nullif(job.internal_id, ''),
                  CASE WHEN coalesce(job.internal_job_id, '') <> '' THEN 'NW-' || job.internal_job_id END) AS job_number,
         CASE WHEN job.site_address.id IS NOT NULL THEN job.site_address ELSE site_contact END AS site,
         job.main_contact AS main, job.billing_contact AS billing
  FROM latest
), n AS (
  SELECT job_number, main.id AS main_id, billing.id AS billing_id,
         site.first_name AS site_first, main.first_name AS main_first, billing.first_name AS billing_first,
         concat_ws(' ', nullif(site.first_name, ''), nullif(site.last_name, '')) AS site_name,
         concat_ws(' ', nullif(main.first_name, ''), nullif(main.last_name, '')) AS main_name,
         concat_ws(' ', nullif(billing.first_name, ''), nullif(billing.last_name, '')) AS billing_name
  FROM c
)
SELECT job_number,
       coalesce(main_id IS NOT NULL AND billing_id IS NOT NULL AND main_id = billing_id, false) AS main_is_billing,
       coalesce(coalesce(site_first, '') <> '' AND coalesce(main_first, '') <> ''
                AND lower(site_name) = lower(main_name), false) AS site_is_main,
       coalesce(coalesce(site_first, '') <> '' AND coalesce(billing_first, '') <> ''
                AND lower(site_name) = lower(billing_name), false) AS site_is_billing
FROM n
