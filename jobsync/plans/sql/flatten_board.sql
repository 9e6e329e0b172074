-- One row per member of every job_ids list on every distinct board landing, with
-- its stage, section and position; archived stages are ignored.
WITH b AS (
  SELECT DISTINCT request, landed_at, body FROM landed_pages WHERE feed = 'board' AND json_valid(body)
), stages AS (
  SELECT request, landed_at,
         unnest(map_entries(json_transform(json_extract(body, '$.value.active'), '"MAP(VARCHAR, JSON)"'))) AS s
  FROM b
), sections AS (
  SELECT request, landed_at, s.key AS stage,
         unnest(map_entries(json_transform(json_extract(s.value, '$.sections'), '"MAP(VARCHAR, JSON)"'))) AS x
  FROM stages
), lists AS (
  SELECT request, stage, x.key AS section, json_transform(json_extract(x.value, '$.params.job_ids'), '["JSON"]') AS ids
  FROM sections WHERE json_type(json_extract(x.value, '$.params.job_ids')) = 'ARRAY'
), members AS (
  SELECT request, stage, section, unnest(ids) AS m, generate_subscripts(ids, 1) - 1 AS position FROM lists
)
SELECT request, stage, section, CAST(position AS INTEGER) AS position,
       CASE WHEN json_type(m) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(CAST(CAST(m AS DOUBLE) AS BIGINT) AS VARCHAR)
            ELSE json_extract_string(m, '$') END AS job_id
FROM members
