-- The first jobs-table row in which any text column equals 'NW-10000'.
SELECT record_id, job_id
FROM target_jobs
WHERE 'NW-10000' IN (job_id, customer_name, customer_id, description, detailed_description, job_type, job_status,
                     site_address, suburb, city, billing_address, site_contact_name, site_contact_email,
                     site_contact_phone, main_contact_name, main_contact_email, main_contact_phone,
                     billing_contact_name, billing_contact_email, billing_contact_phone)
ORDER BY record_id
LIMIT 1
