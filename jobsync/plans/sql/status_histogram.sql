-- Jobs per status from their latest successful details.
WITH latest AS (
  SELECT * FROM job_details
  WHERE result = 'success' AND job IS NOT NULL AND job.id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY job.id ORDER BY fetched_at DESC, requested_id) = 1
)
SELECT coalesce(nullif(job.job_status, ''), nullif(job.status_name, ''), 'Unknown') AS status, COUNT(*) AS jobs
FROM latest
GROUP BY 1
