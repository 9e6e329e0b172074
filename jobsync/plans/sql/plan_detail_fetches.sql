-- Known jobs without a successful fetch that is newer than their last change.
WITH known AS (
  SELECT job_id FROM job_updates
  UNION
  SELECT json_extract_string(m, '$') FROM (
    SELECT unnest(json_extract(l, '$[*]')) AS m
    FROM (SELECT unnest(json_extract(body, '$..job_ids')) AS l FROM landed_pages WHERE json_valid(body)))
  WHERE json_type(m) <> 'NULL'
), changes AS (
  SELECT job_id, max(TRY_CAST(trim(date_last_modified) AS TIMESTAMPTZ)) AS last_change FROM job_updates GROUP BY 1
), fetches AS (
  SELECT requested_id, job.id AS id, CASE WHEN result = 'success' AND job IS NOT NULL THEN fetched_at END AS success FROM job_details
), matched AS (
  SELECT job_id, success FROM known JOIN fetches ON requested_id = job_id
  UNION ALL SELECT job_id, success FROM known JOIN fetches ON id = job_id
  UNION ALL SELECT job_id, success FROM (SELECT DISTINCT job_id, internal_id FROM job_updates) JOIN fetches ON requested_id = internal_id
), per AS (
  SELECT job_id, max(success) AS last_success FROM matched GROUP BY 1
)
SELECT k.job_id, CASE WHEN per.job_id IS NULL THEN 'never fetched' WHEN last_success IS NULL THEN 'failed' ELSE 'changed' END AS reason,
  last_success, last_change
FROM known k LEFT JOIN per USING (job_id) LEFT JOIN changes USING (job_id)
WHERE last_success IS NULL OR last_change > last_success
