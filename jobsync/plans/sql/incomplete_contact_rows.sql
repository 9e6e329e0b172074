-- Contact-list rows lacking a site address, site contact name or customer.
WITH m AS (
  SELECT record_id, job,
         list_filter([
           CASE WHEN site_address IS NULL OR regexp_full_match(site_address, '\s*') THEN 'site_address' END,
           CASE WHEN site_contact_name IS NULL OR regexp_full_match(site_contact_name, '\s*') THEN 'site_contact_name' END,
           CASE WHEN customer IS NULL OR regexp_full_match(customer, '\s*') THEN 'customer' END
         ], lambda x: x IS NOT NULL) AS missing
  FROM target_contacts
)
SELECT record_id, job, missing FROM m WHERE len(missing) > 0
