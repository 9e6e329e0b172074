-- Site, main and billing contact ids per job; customer-level contacts win and main
-- is blanked when it is the billing contact.
WITH latest AS (
  SELECT * FROM job_details
  WHERE result = 'success' AND job IS NOT NULL AND job.id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY job.id ORDER BY fetched_at DESC, requested_id) = 1
), r AS (
  SELECT coalesce(nullif(job.internal_id, ''),
                  CASE WHEN coalesce(job.internal_job_id, '') <> '' THEN 'NW-' || job.internal_job_id END) AS job_number,
         CASE WHEN job.site_address.id IS NOT NULL THEN job.site_address.id ELSE site_contact.id END AS site_id,
         CASE WHEN job.customer.main_contact IS NOT NULL THEN job.customer.main_contact.id ELSE job.main_contact.id END AS main_id,
         CASE WHEN job.customer.billing_contact IS NOT NULL THEN job.customer.billing_contact.id ELSE job.billing_contact.id END AS billing_id
  FROM latest
)
SELECT job_number, site_id AS site_contact_id,
       CASE WHEN main_id IS NOT NULL AND billing_id IS NOT NULL AND main_id = billing_id THEN NULL ELSE main_id END AS main_contact_id,
       billing_id AS billing_contact_id,
       coalesce(main_id IS NOT NULL AND billing_id IS NOT NULL AND main_id = billing_id, false) AS main_blanked
FROM r
