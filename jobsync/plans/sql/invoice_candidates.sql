-- Jobs likely to carry invoices (by type, status name or description), plus every
-- fifth of the rest by bare job number.
WITH latest AS (
  SELECT * FROM job_details
  WHERE result = 'success' AND job IS NOT NULL AND job.id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY job.id ORDER BY fetched_at DESC, requested_id) = 1
), j AS (
  SELECT lower(coalesce(job.job_type_name, '')) AS t, lower(coalesce(job.status_name, '')) AS s,
         lower(coalesce(job.brief_description, '')) AS d,
         TRY_CAST(job.internal_job_id AS BIGINT) AS n, job.internal_id AS internal_id
  FROM latest
), k AS (
  SELECT coalesce('NW-' || CAST(n AS VARCHAR), internal_id) AS job_number,
         t LIKE '%service%' OR t LIKE '%repair%' OR t LIKE '%maintenance%' OR t LIKE '%installation%'
           OR t NOT LIKE '%quote%'
           OR s LIKE '%complete%' OR s LIKE '%invoice%' OR s LIKE '%paid%' OR s LIKE '%done%'
           OR d LIKE '%invoice%' OR d LIKE '%payment%' OR d LIKE '%bill%' AS priority,
         n IS NOT NULL AND n % 5 = 0 AS sampled
  FROM j
)
SELECT job_number, CASE WHEN priority THEN 'priority' ELSE 'sample' END AS reason
FROM k WHERE (priority OR sampled) AND job_number IS NOT NULL
