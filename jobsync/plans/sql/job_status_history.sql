-- Every job's status changes from the change feed, in modification order.
WITH u AS (
  SELECT * FROM job_updates QUALIFY row_number() OVER (PARTITION BY change_id ORDER BY received_at) = 1
), p AS (
  SELECT internal_id, change_id,
         CASE WHEN regexp_matches(trim(date_last_modified), '^\d{4}-\d{2}-\d{2}') THEN
           try_cast(CASE WHEN regexp_full_match(trim(date_last_modified), '\d{4}-\d{2}-\d{2}')
                           THEN trim(date_last_modified) || 'T00:00:00Z'
                         WHEN regexp_matches(trim(date_last_modified), '(Z|[+-]\d{2}:?\d{2})$')
                           THEN trim(date_last_modified)
                         ELSE trim(date_last_modified) || 'Z' END AS TIMESTAMPTZ) END AS modified_at,
         coalesce(CASE WHEN NOT regexp_full_match(coalesce(job_status, ''), '\s*') THEN job_status END,
                  CASE WHEN NOT regexp_full_match(coalesce(status_name, ''), '\s*') THEN status_name END) AS status
  FROM u WHERE internal_id IS NOT NULL
), o AS (
  SELECT *, lag(status) OVER w AS previous_status, row_number() OVER w AS n
  FROM p WHERE modified_at IS NOT NULL
  WINDOW w AS (PARTITION BY internal_id ORDER BY modified_at, change_id)
)
SELECT internal_id AS job_id, change_id, previous_status, status AS new_status,
       timezone('UTC', modified_at) AS changed_at
FROM o
WHERE n > 1 AND previous_status IS DISTINCT FROM status
