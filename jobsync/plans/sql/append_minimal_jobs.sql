-- One minimal jobs row per summary on every distinct landing of an active-list page
-- (valid JSON, no stop rule, no key check).
WITH pages AS (
  SELECT DISTINCT feed, request, page, landed_at, body FROM landed_pages
  WHERE feed = 'active_jobs' AND json_valid(body)
), recs AS (
  SELECT CAST(unnest(json_transform(json_extract(body, '$.value'), '["JSON"]')) AS VARCHAR) AS rec
  FROM pages WHERE json_type(body, '$.value') = 'ARRAY'
)
SELECT json_extract_string(rec, '$.internal_id') AS job_id, json_extract_string(rec, '$.description') AS description,
       json_extract_string(rec, '$.job_type') AS job_type, json_extract_string(rec, '$.status') AS job_status,
       DATE '2027-01-01' AS created_date, false AS has_active_works_order
FROM recs
