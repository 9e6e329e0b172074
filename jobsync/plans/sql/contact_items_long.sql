-- Every contact item of each job's site, main and billing contacts, in long form,
-- from the job's latest successful detail.
WITH latest AS (
  SELECT * FROM job_details
  WHERE result = 'success' AND job IS NOT NULL AND job.id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY job.id ORDER BY fetched_at DESC, requested_id) = 1
), roles AS (
  SELECT coalesce(nullif(job.internal_id, ''),
                  CASE WHEN coalesce(job.internal_job_id, '') <> '' THEN 'NW-' || job.internal_job_id END) AS job_number,
         'site' AS role,
         CASE WHEN job.site_address.id IS NOT NULL THEN job.site_address.contact_items
              ELSE site_contact.contact_items END AS items
  FROM latest
  UNION ALL
  SELECT coalesce(nullif(job.internal_id, ''),
                  CASE WHEN coalesce(job.internal_job_id, '') <> '' THEN 'NW-' || job.internal_job_id END),
         'main', job.main_contact.contact_items
  FROM latest
  UNION ALL
  SELECT coalesce(nullif(job.internal_id, ''),
                  CASE WHEN coalesce(job.internal_job_id, '') <> '' THEN 'NW-' || job.internal_job_id END),
         'billing', job.billing_contact.contact_items
  FROM latest
), items AS (
  SELECT job_number, role, unnest(items) AS item, generate_subscripts(items, 1) - 1 AS position
  FROM roles WHERE items IS NOT NULL
)
SELECT job_number, role, CAST(position AS INTEGER) AS position,
       item.contact_type AS contact_type, item.contact_val AS contact_val
FROM items
