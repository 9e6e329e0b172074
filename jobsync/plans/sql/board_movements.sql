-- Places that only one of two successive boards has.
WITH boards AS (
  SELECT landed_at, body FROM landed_pages WHERE feed = 'board' AND json_valid(body)
), times AS (
  SELECT landed_at, lead(landed_at) OVER (ORDER BY landed_at) AS later, lag(landed_at) OVER (ORDER BY landed_at) AS earlier
  FROM (SELECT DISTINCT landed_at FROM boards)
), stages AS (
  SELECT landed_at, unnest(map_entries(json_transform(json_extract(body, '$.value.active'), '"MAP(VARCHAR, JSON)"'))) AS s FROM boards
), sections AS (
  SELECT landed_at, s.key AS stage, unnest(map_entries(json_transform(json_extract(s.value, '$.sections'), '"MAP(VARCHAR, JSON)"'))) AS x FROM stages
), places AS (
  SELECT DISTINCT landed_at, job_id, stage, section
  FROM (SELECT landed_at, stage, x.key AS section, unnest(json_extract_string(x.value, '$.params.job_ids[*]')) AS job_id FROM sections)
  WHERE job_id IS NOT NULL
)
SELECT landed_at, job_id, stage, section, 'entered' AS change
FROM places p JOIN times t USING (landed_at)
WHERE t.earlier IS NOT NULL
  AND NOT EXISTS (FROM places q WHERE q.landed_at = t.earlier AND q.job_id = p.job_id AND q.stage = p.stage AND q.section = p.section)
UNION ALL
SELECT t.later, job_id, stage, section, 'left'
FROM places p JOIN times t USING (landed_at)
WHERE t.later IS NOT NULL
  AND NOT EXISTS (FROM places q WHERE q.landed_at = t.later AND q.job_id = p.job_id AND q.stage = p.stage AND q.section = p.section)
