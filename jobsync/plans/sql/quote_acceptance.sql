WITH quotes AS (
  SELECT DISTINCT quote.id AS id, quote.published_at AS published_at, internal_id FROM job_cards),
dated AS (
  SELECT *, TRY_CAST(published_at AS TIMESTAMPTZ) AS sent FROM quotes WHERE id IS NOT NULL AND TRY_CAST(published_at AS TIMESTAMPTZ) IS NOT NULL),
judged AS (
  SELECT d.*, coalesce((SELECT max(total) FROM quote_totals q WHERE q.id = d.id), 0) AS worth,
    EXISTS (SELECT 1 FROM job_updates u WHERE u.internal_id = d.internal_id
              AND TRY_CAST(u.date_last_modified AS TIMESTAMPTZ) >= d.sent
              AND lower(trim(CASE WHEN trim(coalesce(u.job_status, '')) <> '' THEN u.job_status ELSE u.status_name END))
                  IN ('won', 'completed', 'invoiced', 'paid')) AS accepted
  FROM dated d)
SELECT CAST(date_trunc('month', sent AT TIME ZONE 'UTC') AS DATE) AS month, count(*) AS quotes,
  count(*) FILTER (WHERE accepted) AS accepted, sum(worth) AS quoted_value,
  coalesce(sum(worth) FILTER (WHERE accepted), 0) AS accepted_value
FROM judged GROUP BY 1
