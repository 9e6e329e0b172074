-- Overdue invoices on 1 January 2027, with what is owed and the first address and number that can be found.
WITH firsts AS (
  SELECT * FROM target_invoices WHERE trim(coalesce(invoice_number, '')) <> ''
  QUALIFY row_number() OVER (PARTITION BY invoice_number ORDER BY record_id) = 1
), d AS (
  SELECT coalesce(nullif(job.internal_id, ''), 'NW-' || nullif(job.internal_job_id, '')) AS number,
         list_concat(coalesce(job.billing_contact.contact_items, []), coalesce(job.main_contact.contact_items, [])) AS items
  FROM job_details WHERE result = 'success' AND job IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY number ORDER BY fetched_at DESC, requested_id) = 1
), o AS (
  SELECT *, CAST(coalesce(total, 0) - coalesce(amount_paid, 0) AS DECIMAL(18,2)) AS outstanding FROM firsts
)
SELECT invoice_number, job_number, customer, outstanding, due_date, date_diff('day', due_date, DATE '2027-01-01') AS days_overdue,
  CASE WHEN trim(coalesce(customer_email, '')) <> '' THEN customer_email
       ELSE coalesce(list_filter(items, lambda i: i.contact_type = 'email' AND trim(coalesce(i.contact_val, '')) <> '')[1].contact_val, 'No email') END AS email,
  coalesce(list_filter(items, lambda i: i.contact_type IN ('phone', 'phone_mob') AND trim(coalesce(i.contact_val, '')) <> '')[1].contact_val, 'No phone') AS phone
FROM o LEFT JOIN d ON d.number = CASE WHEN o.job_number LIKE 'NW-%' THEN o.job_number ELSE 'NW-' || o.job_number END
WHERE due_date < DATE '2027-01-01' AND outstanding > 0
  AND lower(coalesce(invoice_status, '')) NOT IN ('paid', 'draft', 'void', 'ready to invoice')
