-- Jobs-table rows whose (non-blank) job number is held by more than one row, with the
-- number's row count and whether the row is the number's first (lowest record id).
WITH t AS (
  SELECT job_id, record_id FROM target_jobs WHERE NOT regexp_matches(coalesce(job_id, ''), '^\s*$')
), held AS (
  SELECT job_id, count(*) AS rows, min(record_id) AS first_id FROM t GROUP BY job_id HAVING count(*) > 1
)
SELECT t.job_id, t.record_id, CAST(held.rows AS BIGINT) AS rows, t.record_id = held.first_id AS first
FROM t JOIN held ON held.job_id = t.job_id
