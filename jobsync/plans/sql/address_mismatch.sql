-- Per job, whether the site suburb or city differs (case-sensitively, nulls as values)
-- from those of the first present billing, postal or physical address.
WITH latest AS (
  SELECT * FROM job_details
  WHERE result = 'success' AND job IS NOT NULL AND job.id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY job.id ORDER BY fetched_at DESC, requested_id) = 1
), a AS (
  SELECT coalesce(nullif(job.internal_id, ''), CASE WHEN coalesce(job.internal_job_id, '') <> '' THEN 'NW-' || job.internal_job_id END) AS job_number, job, list_transform(string_split(job.site_address_text, ','), lambda p: trim(p)) AS parts,
         coalesce(job.customer.billing_contact, job.customer.postal_address, job.customer.physical_address) AS billing
  FROM latest
), s AS (
  SELECT job_number, billing,
    CASE WHEN job.site_address IS NOT NULL THEN job.site_address.address_suburb
         WHEN job.site_address_text IS NULL THEN NULL
         WHEN trim(job.site_address_text) = '' THEN 'N/A'
         WHEN len(parts) >= 2 THEN parts[2] ELSE 'Unknown' END AS suburb,
    CASE WHEN job.site_address IS NOT NULL THEN job.site_address.address_city
         WHEN job.site_address_text IS NULL THEN NULL
         WHEN trim(job.site_address_text) = '' THEN 'N/A'
         WHEN len(parts) >= 3 THEN string_split(parts[3], ' ')[1]
         WHEN len(parts) = 2 THEN parts[2] ELSE 'Unknown' END AS city
  FROM a
)
SELECT job_number, suburb IS DISTINCT FROM billing.address_suburb AS suburb_differs,
       city IS DISTINCT FROM billing.address_city AS city_differs
FROM s
