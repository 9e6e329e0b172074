-- Rows of recently changed jobs (the 20 latest modified in the last 30 minutes, else
-- the 20 highest job numbers) examined: not found, skipped when complete, else updated.
WITH ok AS (
  SELECT * FROM job_details WHERE result = 'success' AND job IS NOT NULL
), keyed AS (
  SELECT job.internal_id AS k, * FROM ok WHERE coalesce(job.internal_id, '') <> ''
  UNION ALL
  SELECT 'NW-' || job.internal_job_id AS k, * FROM ok WHERE coalesce(job.internal_job_id, '') <> ''
), by_number AS (
  SELECT * FROM (SELECT DISTINCT ON (k, requested_id, fetched_at) * FROM keyed)
  QUALIFY row_number() OVER (PARTITION BY k ORDER BY fetched_at DESC, requested_id) = 1
), recent AS (
  SELECT job FROM target_contacts
  WHERE last_modified > TIMESTAMPTZ '2027-01-01 00:00:00+00' - INTERVAL 30 MINUTE
    AND last_modified <= TIMESTAMPTZ '2027-01-01 00:00:00+00'
  ORDER BY last_modified DESC, record_id LIMIT 20
), highest AS (
  SELECT job FROM target_contacts
  ORDER BY coalesce(TRY_CAST(regexp_replace(trim(job), '^NW-', '') AS BIGINT), 0) DESC, record_id LIMIT 20
), chosen AS (
  SELECT job FROM recent UNION ALL SELECT job FROM highest WHERE NOT EXISTS (SELECT 1 FROM recent)
), keys AS (
  SELECT DISTINCT CASE WHEN starts_with(job, 'NW-') THEN job ELSE 'NW-' || job END AS k FROM chosen WHERE job IS NOT NULL
)
SELECT t.job, t.record_id,
       CASE WHEN NOT EXISTS (SELECT 1 FROM by_number b WHERE b.k = CASE WHEN starts_with(t.job, 'NW-') THEN t.job ELSE 'NW-' || t.job END) THEN 'not found'
            WHEN regexp_matches(coalesce(t.site_address, ''), '^\s*$') OR regexp_matches(coalesce(t.site_contact_name, ''), '^\s*$')
                 OR regexp_matches(coalesce(t.customer, ''), '^\s*$') THEN 'updated'
            ELSE 'skipped' END AS outcome
FROM target_contacts t WHERE CASE WHEN starts_with(t.job, 'NW-') THEN t.job ELSE 'NW-' || t.job END IN (SELECT k FROM keys)
