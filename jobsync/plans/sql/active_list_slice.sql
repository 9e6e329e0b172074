WITH landed AS (SELECT DISTINCT * FROM landed_pages WHERE feed = 'active_jobs'),
page AS (
  SELECT request, page, arg_max(body, landed_at) AS body FROM landed WHERE json_valid(body) GROUP BY ALL),
request AS (
  SELECT request, coalesce(max(TRY_CAST(json_extract_string(body, '$.paging.total_pages') AS BIGINT)), 1) AS last_page,
    (SELECT min(landed_at) FROM landed l WHERE l.request = p.request) AS began
  FROM page p GROUP BY request),
item AS (
  SELECT began, request, page, unnest(range(len(recs))) AS place, unnest(recs) AS rec
  FROM (SELECT *, CAST(json_extract(body, '$.value') AS JSON[]) AS recs FROM page JOIN request USING (request) WHERE page <= last_page)),
numbered AS (
  SELECT *, 'NW-' || regexp_replace(CASE WHEN trim(coalesce(rec->>'internal_id', '')) <> '' THEN rec->>'internal_id'
                                    WHEN trim(coalesce(rec->>'internal_job_id', '')) <> '' THEN rec->>'internal_job_id' END, 'NW-', '') AS job_number
  FROM item),
firsts AS (
  SELECT job_number, min(row(began, request, page, place)) AS first FROM numbered WHERE job_number IS NOT NULL GROUP BY job_number)
SELECT job_number, row_number() OVER (ORDER BY first) - 1 AS position, (row_number() OVER (ORDER BY first) - 1) // 100 AS slice
FROM firsts
