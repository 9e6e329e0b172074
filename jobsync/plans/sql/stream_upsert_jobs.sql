-- The change feed applied to the jobs table: per job number the status of its greatest
-- version (modified instant, change id) among parseable first deliveries, written to the
-- number's first row or inserted.
WITH u AS (
  SELECT * FROM job_updates QUALIFY row_number() OVER (PARTITION BY change_id ORDER BY received_at) = 1
), p AS (
  SELECT internal_id, change_id,
         coalesce(CASE WHEN NOT regexp_matches(coalesce(job_status, ''), '^\s*$') THEN job_status END,
                  CASE WHEN NOT regexp_matches(coalesce(status_name, ''), '^\s*$') THEN status_name END) AS status,
         TRY_CAST(trim(date_last_modified) AS TIMESTAMPTZ) AS modified_at
  FROM u WHERE internal_id IS NOT NULL
), w AS (
  SELECT * FROM p WHERE modified_at IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY internal_id ORDER BY modified_at DESC, change_id DESC) = 1
), firsts AS (
  SELECT job_id, min(record_id) AS first_id FROM target_jobs
  WHERE NOT regexp_matches(coalesce(job_id, ''), '^\s*$') GROUP BY job_id
)
SELECT w.internal_id AS job_id, w.status AS job_status, w.change_id AS last_change_id,
       CASE WHEN f.job_id IS NOT NULL THEN 'updated' ELSE 'created' END AS action
FROM w LEFT JOIN firsts f ON f.job_id = w.internal_id
