-- Top-level text fields of every successful fetch's job that contain 2026-12-30 or
-- 2026-12-31, to find the fields that track changes.
WITH ok AS (SELECT job, fetched_at FROM job_details WHERE result = 'success' AND job IS NOT NULL), f AS (
  SELECT job.id AS job_id, fetched_at, 'id' AS field, job.id AS value FROM ok
  UNION ALL SELECT job.id AS job_id, fetched_at, 'internal_id' AS field, job.internal_id AS value FROM ok
  UNION ALL SELECT job.id AS job_id, fetched_at, 'internal_job_id' AS field, job.internal_job_id AS value FROM ok
  UNION ALL SELECT job.id AS job_id, fetched_at, 'brief_description' AS field, job.brief_description AS value FROM ok
  UNION ALL SELECT job.id AS job_id, fetched_at, 'long_description' AS field, job.long_description AS value FROM ok
  UNION ALL SELECT job.id AS job_id, fetched_at, 'job_status' AS field, job.job_status AS value FROM ok
  UNION ALL SELECT job.id AS job_id, fetched_at, 'status_name' AS field, job.status_name AS value FROM ok
  UNION ALL SELECT job.id AS job_id, fetched_at, 'job_type_name' AS field, job.job_type_name AS value FROM ok
  UNION ALL SELECT job.id AS job_id, fetched_at, 'customer_id' AS field, job.customer_id AS value FROM ok
  UNION ALL SELECT job.id AS job_id, fetched_at, 'customer_full_name' AS field, job.customer_full_name AS value FROM ok
  UNION ALL SELECT job.id AS job_id, fetched_at, 'company_name' AS field, job.company_name AS value FROM ok
  UNION ALL SELECT job.id AS job_id, fetched_at, 'created_at' AS field, job.created_at AS value FROM ok
  UNION ALL SELECT job.id AS job_id, fetched_at, 'date_last_modified' AS field, job.date_last_modified AS value FROM ok
  UNION ALL SELECT job.id AS job_id, fetched_at, 'site_address_text' AS field, job.site_address_text AS value FROM ok
)
SELECT job_id, fetched_at, field, value FROM f
WHERE contains(value, '2026-12-30') OR contains(value, '2026-12-31')
