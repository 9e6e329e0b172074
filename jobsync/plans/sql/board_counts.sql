-- Job IDs per stage and section of the latest landed board, with stage totals
-- (section null) and a grand total (both null).
WITH latest AS (
  SELECT body FROM landed_pages WHERE feed = 'board' AND json_valid(body)
  ORDER BY landed_at DESC LIMIT 1
), stages AS (
  SELECT unnest(map_entries(json_transform(json_extract(body, '$.value.active'), '"MAP(VARCHAR, JSON)"'))) AS s
  FROM latest
), sections AS (
  SELECT s.key AS stage,
         unnest(map_entries(json_transform(json_extract(s.value, '$.sections'), '"MAP(VARCHAR, JSON)"'))) AS x
  FROM stages
), per AS (
  SELECT stage, x.key AS section,
         CAST(CASE WHEN json_type(json_extract(x.value, '$.params.job_ids')) = 'ARRAY'
                   THEN json_array_length(json_extract(x.value, '$.params.job_ids')) ELSE 0 END AS BIGINT) AS ids
  FROM sections
)
SELECT stage, section, ids FROM per
UNION ALL
SELECT s.key, NULL, CAST(coalesce((SELECT sum(ids) FROM per WHERE per.stage = s.key), 0) AS BIGINT) FROM stages
UNION ALL
SELECT NULL, NULL, CAST(coalesce(sum(ids), 0) AS BIGINT) FROM per
