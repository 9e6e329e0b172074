WITH t AS (
  SELECT * REPLACE (CASE WHEN trim(coalesce(job_id, '')) = '' THEN job_id ELSE 'NW-' || regexp_replace(trim(job_id), '^NW-', '') END AS job_id),
    CASE WHEN trim(coalesce(job_id, '')) = '' THEN record_id END AS alone
  FROM target_jobs)
SELECT min(record_id) AS record_id, job_id, count(*) AS merged_rows,
  coalesce(arg_min(CASE WHEN trim(CAST(COLUMNS(* EXCLUDE (record_id, job_id, alone)) AS VARCHAR)) <> ''
                        THEN COLUMNS(* EXCLUDE (record_id, job_id, alone)) END, record_id),
           arg_min_null(COLUMNS(* EXCLUDE (record_id, job_id, alone)), record_id))
FROM t GROUP BY job_id, alone
