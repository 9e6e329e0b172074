-- Each requested key resolved to the latest successful detail of its job: by
-- system key first, else by job number (either spelling).
WITH ok AS (
  SELECT fetched_at, job.id AS jid, job.internal_id AS iid, job.internal_job_id AS ijid
  FROM job_details WHERE result = 'success' AND job IS NOT NULL
), keys AS (
  SELECT DISTINCT requested_id AS k FROM job_details
), by_sys AS (
  SELECT k, jid, fetched_at FROM keys JOIN ok ON ok.jid = keys.k
  QUALIFY row_number() OVER (PARTITION BY k ORDER BY fetched_at DESC, jid) = 1
), by_num AS (
  SELECT k, jid, fetched_at FROM keys JOIN ok ON ok.iid = keys.k OR 'NW-' || ok.ijid = keys.k
  WHERE k NOT IN (SELECT k FROM by_sys)
  QUALIFY row_number() OVER (PARTITION BY k ORDER BY fetched_at DESC, jid) = 1
)
SELECT keys.k AS requested_id,
       CASE WHEN s.k IS NOT NULL THEN 'system_key' WHEN n.k IS NOT NULL THEN 'job_number' ELSE 'none' END AS matched_by,
       coalesce(s.jid, n.jid) AS job_id, coalesce(s.fetched_at, n.fetched_at) AS fetched_at
FROM keys LEFT JOIN by_sys s ON s.k = keys.k LEFT JOIN by_num n ON n.k = keys.k
