-- Jobs whose status contains completed, invoiced or paid, ignoring case.
WITH latest AS (
  SELECT * FROM job_details
  WHERE result = 'success' AND job IS NOT NULL AND job.id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY job.id ORDER BY fetched_at DESC, requested_id) = 1
), s AS (
  SELECT coalesce(nullif(job.internal_id, ''),
                  CASE WHEN coalesce(job.internal_job_id, '') <> '' THEN 'NW-' || job.internal_job_id END) AS job_number,
         coalesce(nullif(job.job_status, ''), nullif(job.status_name, ''), '') AS status
  FROM latest
)
SELECT job_number, status FROM s
WHERE lower(status) LIKE '%completed%' OR lower(status) LIKE '%invoiced%' OR lower(status) LIKE '%paid%'
