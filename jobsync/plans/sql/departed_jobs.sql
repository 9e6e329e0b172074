WITH page AS (SELECT feed, landed_at, body FROM landed_pages WHERE feed IN ('active_jobs', 'job_search') AND json_valid(body)),
item AS (SELECT feed, landed_at, unnest(CAST(json_extract(body, '$.value') AS JSON[])) AS rec FROM page),
listed AS (
  SELECT 'NW-' || regexp_replace(CASE WHEN trim(coalesce(rec->>'internal_id', '')) <> '' THEN rec->>'internal_id' ELSE rec->>'internal_job_id' END, '^NW-', '') AS k
  FROM item WHERE feed = 'active_jobs' AND landed_at BETWEEN TIMESTAMPTZ '2026-12-25 00:00:00+00' AND TIMESTAMPTZ '2027-01-01 00:00:00+00'),
deleted AS (
  SELECT 'NW-' || regexp_replace(rec->>'public_internal_job_id', '^NW-', '') AS k FROM item WHERE feed = 'job_search' AND rec->>'is_deleted' = '1'),
change AS (
  SELECT 'NW-' || regexp_replace(internal_id, '^NW-', '') AS k,
    CASE WHEN trim(coalesce(job_status, '')) <> '' THEN job_status WHEN trim(coalesce(status_name, '')) <> '' THEN status_name END AS status,
    row_number() OVER (PARTITION BY regexp_replace(internal_id, '^NW-', '')
      ORDER BY TRY_CAST(date_last_modified AS TIMESTAMPTZ) DESC, change_id DESC, received_at) AS n
  FROM job_updates WHERE TRY_CAST(date_last_modified AS TIMESTAMPTZ) IS NOT NULL AND trim(internal_id) <> ''),
still_open AS (
  SELECT record_id, job_id, 'NW-' || regexp_replace(job_id, '^NW-', '') AS k FROM target_jobs
  WHERE trim(job_id) <> '' AND NOT regexp_matches(lower(coalesce(job_status, '')), 'completed|invoiced|paid'))
SELECT record_id, job_id, status AS last_status,
  CASE WHEN k IN (SELECT k FROM deleted WHERE k IS NOT NULL) THEN 'deleted'
       WHEN regexp_matches(lower(coalesce(status, '')), 'completed|invoiced|paid') THEN 'closed' ELSE 'unexplained' END AS reason
FROM still_open LEFT JOIN (SELECT * FROM change WHERE n = 1) USING (k)
WHERE k NOT IN (SELECT k FROM listed WHERE k IS NOT NULL)
