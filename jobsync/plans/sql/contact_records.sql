-- Each job's latest detail as the contact-list row: per role the name, first email
-- and first phone (blank values kept), compact addresses, customer and first invoice.
WITH latest AS (
  SELECT * FROM job_details
  WHERE result = 'success' AND job IS NOT NULL AND job.id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY job.id ORDER BY fetched_at DESC, requested_id) = 1
), c AS (
  SELECT job, CASE WHEN job.site_address.id IS NOT NULL THEN job.site_address ELSE site_contact END AS site FROM latest
)
SELECT job.internal_id AS job,
       coalesce(job.invoices[1].invoice_number, '') AS invoice,
       coalesce(job.customer_full_name, '') AS customer,
       coalesce(concat_ws(' ', nullif(site.address_1, ''), nullif(site.address_2, ''), nullif(site.address_suburb, ''), nullif(site.address_city, ''), nullif(site.address_postcode, '')), '') AS site_address,
       coalesce(nullif(concat_ws(' ', nullif(job.customer.billing_contact.address_1, ''), nullif(job.customer.billing_contact.address_2, ''), nullif(job.customer.billing_contact.address_suburb, ''), nullif(job.customer.billing_contact.address_city, ''), nullif(job.customer.billing_contact.address_postcode, '')), ''), nullif(concat_ws(' ', nullif(job.customer.postal_address.address_1, ''), nullif(job.customer.postal_address.address_2, ''), nullif(job.customer.postal_address.address_suburb, ''), nullif(job.customer.postal_address.address_city, ''), nullif(job.customer.postal_address.address_postcode, '')), ''), '') AS billing_address,
       coalesce(concat_ws(' ', nullif(site.first_name, ''), nullif(site.last_name, '')), '') AS site_contact_name, coalesce(list_filter(site.contact_items, lambda x: x.contact_type = 'email')[1].contact_val, '') AS site_contact_email,
       coalesce(list_filter(site.contact_items, lambda x: x.contact_type = 'phone')[1].contact_val, '') AS site_contact_phone,
       coalesce(concat_ws(' ', nullif(job.main_contact.first_name, ''), nullif(job.main_contact.last_name, '')), '') AS main_contact_name, coalesce(list_filter(job.main_contact.contact_items, lambda x: x.contact_type = 'email')[1].contact_val, '') AS main_contact_email,
       coalesce(list_filter(job.main_contact.contact_items, lambda x: x.contact_type = 'phone')[1].contact_val, '') AS main_contact_phone,
       coalesce(concat_ws(' ', nullif(job.billing_contact.first_name, ''), nullif(job.billing_contact.last_name, '')), '') AS billing_contact_name, coalesce(list_filter(job.billing_contact.contact_items, lambda x: x.contact_type = 'email')[1].contact_val, '') AS billing_contact_email,
       coalesce(list_filter(job.billing_contact.contact_items, lambda x: x.contact_type = 'phone')[1].contact_val, '') AS billing_contact_phone
FROM c
