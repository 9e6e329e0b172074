-- The columns a jobs sync writes: present in the jobs table, how many rows fill them,
-- and the key column the table uses (job_id).
WITH c AS (
  SELECT 'job_id' AS "column", true AS present, count(*) FILTER (WHERE NOT regexp_matches(coalesce(job_id, ''), '^\s*$')) AS filled_rows FROM target_jobs
  UNION ALL SELECT 'customer_name' AS "column", true AS present, count(*) FILTER (WHERE NOT regexp_matches(coalesce(customer_name, ''), '^\s*$')) AS filled_rows FROM target_jobs
  UNION ALL SELECT 'customer_id' AS "column", true AS present, count(*) FILTER (WHERE NOT regexp_matches(coalesce(customer_id, ''), '^\s*$')) AS filled_rows FROM target_jobs
  UNION ALL SELECT 'site_address' AS "column", true AS present, count(*) FILTER (WHERE NOT regexp_matches(coalesce(site_address, ''), '^\s*$')) AS filled_rows FROM target_jobs
  UNION ALL SELECT 'suburb' AS "column", true AS present, count(*) FILTER (WHERE NOT regexp_matches(coalesce(suburb, ''), '^\s*$')) AS filled_rows FROM target_jobs
  UNION ALL SELECT 'city' AS "column", true AS present, count(*) FILTER (WHERE NOT regexp_matches(coalesce(city, ''), '^\s*$')) AS filled_rows FROM target_jobs
  UNION ALL SELECT 'billing_address' AS "column", true AS present, count(*) FILTER (WHERE NOT regexp_matches(coalesce(billing_address, ''), '^\s*$')) AS filled_rows FROM target_jobs
  UNION ALL SELECT 'job_status' AS "column", true AS present, count(*) FILTER (WHERE NOT regexp_matches(coalesce(job_status, ''), '^\s*$')) AS filled_rows FROM target_jobs
  UNION ALL SELECT 'created_date', true, count(created_date) FROM target_jobs
  UNION ALL SELECT 'quote_total', false, CAST(NULL AS BIGINT)
)
SELECT "column", present, CAST(filled_rows AS BIGINT) AS filled_rows, 'job_id' AS key_column FROM c
