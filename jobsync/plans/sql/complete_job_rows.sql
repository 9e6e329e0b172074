-- Every jobs-table row, its blank columns filled from the job's latest successful detail.
WITH d AS (
  SELECT coalesce(nullif(job.internal_id, ''), 'NW-' || nullif(job.internal_job_id, '')) AS number,
         CAST(timezone('UTC', TRY_CAST(trim(job.created_at) AS TIMESTAMPTZ)) AS DATE) AS created_date,
         job.customer_full_name AS customer_name,
         job.customer_id AS customer_id,
         job.brief_description AS description,
         job.long_description AS detailed_description,
         job.job_type_name AS job_type,
         CASE WHEN trim(coalesce(job.job_status, '')) <> '' THEN job.job_status ELSE job.status_name END AS job_status,
         coalesce(nullif(concat_ws(', ', nullif(job.site_address.address_1, ''), nullif(job.site_address.address_2, ''), nullif(job.site_address.address_suburb, ''), nullif(job.site_address.address_city, ''), nullif(job.site_address.address_region, ''), nullif(job.site_address.address_country, ''), nullif(job.site_address.address_postcode, '')), ''), nullif(job.site_address_text, ''), concat_ws(', ', nullif(site_contact.address_1, ''), nullif(site_contact.address_2, ''), nullif(site_contact.address_suburb, ''), nullif(site_contact.address_city, ''), nullif(site_contact.address_region, ''), nullif(site_contact.address_country, ''), nullif(site_contact.address_postcode, ''))) AS site_address,
         CASE WHEN coalesce(job.customer.billing_contact.address_1, '') <> '' OR coalesce(job.customer.billing_contact.address_city, '') <> ''
              THEN concat_ws(', ', nullif(job.customer.billing_contact.address_1, ''), nullif(job.customer.billing_contact.address_2, ''), nullif(job.customer.billing_contact.address_suburb, ''), nullif(job.customer.billing_contact.address_city, ''), nullif(job.customer.billing_contact.address_region, ''), nullif(job.customer.billing_contact.address_country, ''), nullif(job.customer.billing_contact.address_postcode, ''))
            WHEN job.customer.postal_address IS NOT NULL THEN concat_ws(', ', nullif(job.customer.postal_address.address_1, ''), nullif(job.customer.postal_address.address_2, ''), nullif(job.customer.postal_address.address_suburb, ''), nullif(job.customer.postal_address.address_city, ''), nullif(job.customer.postal_address.address_region, ''), nullif(job.customer.postal_address.address_country, ''), nullif(job.customer.postal_address.address_postcode, ''))
            ELSE concat_ws(', ', nullif(job.customer.physical_address.address_1, ''), nullif(job.customer.physical_address.address_2, ''), nullif(job.customer.physical_address.address_suburb, ''), nullif(job.customer.physical_address.address_city, ''), nullif(job.customer.physical_address.address_region, ''), nullif(job.customer.physical_address.address_country, ''), nullif(job.customer.physical_address.address_postcode, '')) END AS billing_address
  FROM job_details WHERE result = 'success' AND job IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY number ORDER BY fetched_at DESC, requested_id) = 1
)
SELECT t.record_id, t.job_id,
       CASE WHEN (trim(coalesce(t.customer_name, '')) = '' AND trim(coalesce(d.customer_name, '')) <> '') THEN d.customer_name ELSE t.customer_name END AS customer_name,
       CASE WHEN (trim(coalesce(t.customer_id, '')) = '' AND trim(coalesce(d.customer_id, '')) <> '') THEN d.customer_id ELSE t.customer_id END AS customer_id,
       CASE WHEN (trim(coalesce(t.description, '')) = '' AND trim(coalesce(d.description, '')) <> '') THEN d.description ELSE t.description END AS description,
       CASE WHEN (trim(coalesce(t.detailed_description, '')) = '' AND trim(coalesce(d.detailed_description, '')) <> '') THEN d.detailed_description ELSE t.detailed_description END AS detailed_description,
       CASE WHEN (trim(coalesce(t.job_type, '')) = '' AND trim(coalesce(d.job_type, '')) <> '') THEN d.job_type ELSE t.job_type END AS job_type,
       CASE WHEN (trim(coalesce(t.job_status, '')) = '' AND trim(coalesce(d.job_status, '')) <> '') THEN d.job_status ELSE t.job_status END AS job_status,
       CASE WHEN (t.created_date IS NULL AND d.created_date IS NOT NULL) THEN d.created_date ELSE t.created_date END AS created_date,
       CASE WHEN (trim(coalesce(t.site_address, '')) = '' AND trim(coalesce(d.site_address, '')) <> '') THEN d.site_address ELSE t.site_address END AS site_address,
       CASE WHEN (trim(coalesce(t.billing_address, '')) = '' AND trim(coalesce(d.billing_address, '')) <> '') THEN d.billing_address ELSE t.billing_address END AS billing_address,
       (trim(coalesce(t.customer_name, '')) = '' AND trim(coalesce(d.customer_name, '')) <> '')
       OR (trim(coalesce(t.customer_id, '')) = '' AND trim(coalesce(d.customer_id, '')) <> '')
       OR (trim(coalesce(t.description, '')) = '' AND trim(coalesce(d.description, '')) <> '')
       OR (trim(coalesce(t.detailed_description, '')) = '' AND trim(coalesce(d.detailed_description, '')) <> '')
       OR (trim(coalesce(t.job_type, '')) = '' AND trim(coalesce(d.job_type, '')) <> '')
       OR (trim(coalesce(t.job_status, '')) = '' AND trim(coalesce(d.job_status, '')) <> '')
       OR (t.created_date IS NULL AND d.created_date IS NOT NULL)
       OR (trim(coalesce(t.site_address, '')) = '' AND trim(coalesce(d.site_address, '')) <> '')
       OR (trim(coalesce(t.billing_address, '')) = '' AND trim(coalesce(d.billing_address, '')) <> '') AS changed
FROM target_jobs t
LEFT JOIN d ON trim(coalesce(t.job_id, '')) <> '' AND d.number = CASE WHEN t.job_id LIKE 'NW-%' THEN t.job_id ELSE 'NW-' || t.job_id END
