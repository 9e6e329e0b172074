-- The 20 highest job numbers of the jobs table, compared as integers.
WITH n AS (
  SELECT record_id, job_id,
         coalesce(CASE WHEN regexp_full_match(regexp_replace(trim(job_id), '^NW-', ''), '[0-9]+')
                       THEN try_cast(regexp_replace(trim(job_id), '^NW-', '') AS BIGINT) END, 0) AS number
  FROM target_jobs
)
SELECT record_id, job_id, number,
       (row_number() OVER (ORDER BY number DESC, record_id))::INTEGER AS rank
FROM n
ORDER BY number DESC, record_id
LIMIT 20
