WITH latest AS (
  SELECT job FROM job_details WHERE result = 'success' AND job.id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY job.id ORDER BY fetched_at DESC, requested_id) = 1),
j AS (
  SELECT job.customer_id AS customer_id, job,
    trim(CASE WHEN trim(coalesce(job.customer_full_name, '')) <> '' THEN job.customer_full_name
              WHEN trim(coalesce(job.customer.customer_full_name, '')) <> '' THEN job.customer.customer_full_name END) AS name
  FROM latest WHERE trim(job.customer_id) <> ''),
best AS (
  SELECT customer_id, name FROM j WHERE name IS NOT NULL GROUP BY customer_id, name
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY count(*) DESC, name) = 1),
item AS (
  SELECT customer_id, unnest(job.customer.main_contact.contact_items) AS i FROM j
  UNION ALL SELECT customer_id, unnest(job.customer.billing_contact.contact_items) FROM j)
SELECT customer_id, any_value(best.name) AS customer_name, count(*) AS jobs,
  coalesce((SELECT list_sort(list(DISTINCT lower(trim(i.contact_val)))) FROM item
            WHERE item.customer_id = j.customer_id AND i.contact_type = 'email' AND trim(i.contact_val) <> ''), []) AS emails,
  coalesce((SELECT list_sort(list(DISTINCT trim(i.contact_val))) FROM item
            WHERE item.customer_id = j.customer_id AND i.contact_type IN ('phone', 'phone_mob') AND trim(i.contact_val) <> ''), []) AS phones
FROM j LEFT JOIN best USING (customer_id) GROUP BY customer_id
