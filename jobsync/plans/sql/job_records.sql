-- Each job's latest detail as the flat jobs-table row of the full profile.
WITH latest AS (
  SELECT * FROM job_details
  WHERE result = 'success' AND job IS NOT NULL AND job.id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY job.id ORDER BY fetched_at DESC, requested_id) = 1
)
SELECT coalesce(nullif(job.internal_id, ''), CASE WHEN coalesce(job.internal_job_id, '') <> '' THEN 'NW-' || job.internal_job_id END) AS job_id,
       coalesce(nullif(job.customer_full_name, ''), nullif(job.customer.customer_full_name, ''), '') AS customer_name,
       coalesce(job.brief_description, '') AS description,
       coalesce(nullif(job.job_type_name, ''), 'Unknown') AS job_type,
       coalesce(nullif(job.job_status, ''), nullif(job.status_name, ''), '') AS job_status,
       CASE WHEN job.site_address IS NOT NULL THEN concat_ws(', ', nullif(job.site_address.address_1, ''), nullif(job.site_address.address_2, ''), nullif(job.site_address.address_suburb, ''), nullif(job.site_address.address_city, ''), nullif(job.site_address.address_region, ''), nullif(job.site_address.address_country, ''), nullif(job.site_address.address_postcode, ''))
            ELSE coalesce(job.site_address_text, '') END AS site_address,
       CASE WHEN coalesce(job.customer.billing_contact.address_1, '') <> '' OR coalesce(job.customer.billing_contact.address_city, '') <> ''
              THEN concat_ws(', ', nullif(job.customer.billing_contact.address_1, ''), nullif(job.customer.billing_contact.address_2, ''), nullif(job.customer.billing_contact.address_suburb, ''), nullif(job.customer.billing_contact.address_city, ''), nullif(job.customer.billing_contact.address_region, ''), nullif(job.customer.billing_contact.address_country, ''), nullif(job.customer.billing_contact.address_postcode, ''))
            WHEN job.customer.postal_address IS NOT NULL THEN concat_ws(', ', nullif(job.customer.postal_address.address_1, ''), nullif(job.customer.postal_address.address_2, ''), nullif(job.customer.postal_address.address_suburb, ''), nullif(job.customer.postal_address.address_city, ''), nullif(job.customer.postal_address.address_region, ''), nullif(job.customer.postal_address.address_country, ''), nullif(job.customer.postal_address.address_postcode, ''))
            WHEN job.customer.physical_address IS NOT NULL THEN concat_ws(', ', nullif(job.customer.physical_address.address_1, ''), nullif(job.customer.physical_address.address_2, ''), nullif(job.customer.physical_address.address_suburb, ''), nullif(job.customer.physical_address.address_city, ''), nullif(job.customer.physical_address.address_region, ''), nullif(job.customer.physical_address.address_country, ''), nullif(job.customer.physical_address.address_postcode, ''))
            ELSE '' END AS billing_address,
       coalesce(CAST(timezone('UTC', TRY_CAST(trim(job.created_at) AS TIMESTAMPTZ)) AS DATE), DATE '2027-01-01') AS created_date
FROM latest
