-- Text site addresses of every successful fetch split into street, suburb and city
-- (no known suburb or city names, so one-part addresses give 'Unknown').
WITH a AS (
  SELECT job.id AS job_id, fetched_at, job.site_address_text AS t, list_transform(string_split(job.site_address_text, ','), lambda p: trim(p)) AS parts
  FROM job_details WHERE result = 'success' AND job IS NOT NULL AND job.site_address_text IS NOT NULL
)
SELECT job_id, fetched_at,
       CASE WHEN trim(t) = '' THEN 'N/A' ELSE parts[1] END AS street,
       CASE WHEN trim(t) = '' THEN 'N/A' WHEN len(parts) >= 2 THEN parts[2] ELSE 'Unknown' END AS suburb,
       CASE WHEN trim(t) = '' THEN 'N/A' WHEN len(parts) >= 3 THEN string_split(parts[3], ' ')[1]
            WHEN len(parts) = 2 THEN parts[2] ELSE 'Unknown' END AS city
FROM a
