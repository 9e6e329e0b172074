-- The fifty jobs of the latest active list most likely to carry invoices by an additive
-- score of status, type, description and age (ties in arrival order); lists of twenty
-- jobs or fewer pass whole in arrival order.
WITH l AS (
  SELECT feed, request, page, arg_max(body, landed_at) AS body, max(landed_at) AS landed_at
  FROM landed_pages WHERE feed = 'active_jobs' GROUP BY feed, request, page
), p AS (
  SELECT feed, request, page, landed_at, CASE WHEN json_valid(body) THEN body END AS body, json_valid(body) AS valid FROM l
), r AS (
  SELECT *,
    CASE WHEN NOT valid THEN NULL
         WHEN feed = 'board' THEN
           CASE WHEN coalesce(json_type(body, '$.value'), 'NULL') <> 'NULL'
                THEN json_array(json_extract(body, '$.value')) END
         ELSE coalesce(
           CASE WHEN json_type(body, '$.value') = 'ARRAY' THEN json_extract(body, '$.value') END,
           CASE WHEN json_type(body, '$.data') = 'ARRAY' THEN json_extract(body, '$.data') END,
           CASE WHEN json_type(body, '$.jobs') = 'ARRAY' THEN json_extract(body, '$.jobs') END,
           CASE WHEN json_type(body, '$.invoices') = 'ARRAY' THEN json_extract(body, '$.invoices') END)
    END AS recs
  FROM p
), m AS (
  SELECT *, CASE WHEN recs IS NOT NULL THEN json_array_length(recs) END AS n,
    TRY_CAST(json_extract_string(body, '$.paging.total_pages') AS BIGINT) AS total_pages,
    TRY_CAST(json_extract_string(body, '$.recordsTotal') AS BIGINT) AS records_total,
    CASE feed WHEN 'modified_jobs' THEN coalesce(json_type(body, '$.next_page_url'), 'NULL') = 'NULL'
              WHEN 'created_jobs' THEN coalesce(json_type(body, '$.links.next'), 'NULL') = 'NULL'
              WHEN 'works_orders' THEN coalesce(json_type(body, '$.links.next'), 'NULL') = 'NULL'
              WHEN 'invoices' THEN coalesce(json_type(body, '$.meta.next_page'), 'NULL') = 'NULL' END AS link_last
  FROM r
), proposals AS (
  SELECT feed, request,
    least(
      CASE WHEN NOT valid OR coalesce(n, 0) = 0 THEN page - 1 END,
      CASE WHEN NOT valid THEN NULL
           WHEN feed IN ('active_jobs', 'job_search', 'board') THEN
             CASE WHEN page >= coalesce(total_pages, 1) THEN page END
           WHEN feed = 'closed_search' THEN
             CASE WHEN page = 1 AND n > 0 THEN greatest(CAST(ceil(coalesce(records_total, 0) / n) AS BIGINT), 1) END
           ELSE CASE WHEN link_last THEN page END END) AS rule_c,
    CASE WHEN NOT EXISTS (SELECT 1 FROM m m2 WHERE m2.feed = m.feed AND m2.request = m.request AND m2.page = m.page + 1)
         THEN page END AS gap_c,
    page
  FROM m
), cut AS (
  SELECT feed, request,
         least(min(rule_c), CASE WHEN min(page) > 1 THEN 0 ELSE min(gap_c) END) AS cutoff
  FROM proposals GROUP BY feed, request
), items AS (
  SELECT m.feed, m.request, m.page, m.landed_at, unnest(json_transform(m.recs, '["JSON"]')) AS record,
         generate_subscripts(json_transform(m.recs, '["JSON"]'), 1) - 1 AS position
  FROM m JOIN cut ON cut.feed = m.feed AND cut.request = m.request
  WHERE m.page <= cut.cutoff AND m.recs IS NOT NULL
), recs AS (
  SELECT request, page, position, CAST(record AS VARCHAR) AS rec,
         max(landed_at) OVER (PARTITION BY request) AS request_landed_at
  FROM items
), latest_request AS (
  SELECT request FROM recs ORDER BY request_landed_at DESC, request DESC LIMIT 1
), jobs AS (
  SELECT page, position, rec, CASE WHEN coalesce(json_extract_string(rec, '$.internal_id'), '') <> '' THEN 'NW-' || regexp_replace(json_extract_string(rec, '$.internal_id'), '^(.*?)NW-', '\1') WHEN coalesce(json_extract_string(rec, '$.internal_job_id'), '') <> '' THEN 'NW-' || json_extract_string(rec, '$.internal_job_id') END AS job_number
  FROM recs WHERE request = (SELECT request FROM latest_request) AND CASE WHEN coalesce(json_extract_string(rec, '$.internal_id'), '') <> '' THEN 'NW-' || regexp_replace(json_extract_string(rec, '$.internal_id'), '^(.*?)NW-', '\1') WHEN coalesce(json_extract_string(rec, '$.internal_job_id'), '') <> '' THEN 'NW-' || json_extract_string(rec, '$.internal_job_id') END IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY CASE WHEN coalesce(json_extract_string(rec, '$.internal_id'), '') <> '' THEN 'NW-' || regexp_replace(json_extract_string(rec, '$.internal_id'), '^(.*?)NW-', '\1') WHEN coalesce(json_extract_string(rec, '$.internal_job_id'), '') <> '' THEN 'NW-' || json_extract_string(rec, '$.internal_job_id') END ORDER BY page, position) = 1
), scored AS (
  SELECT job_number, page, position,
    CAST((CASE WHEN lower(coalesce(coalesce(CASE WHEN coalesce(json_extract_string(rec, '$.job_status'), '') <> '' THEN json_extract_string(rec, '$.job_status') END, CASE WHEN coalesce(json_extract_string(rec, '$.status_name'), '') <> '' THEN json_extract_string(rec, '$.status_name') END, CASE WHEN coalesce(json_extract_string(rec, '$.status'), '') <> '' THEN json_extract_string(rec, '$.status') END), '')) LIKE '%invoice%' THEN 10 ELSE 0 END + CASE WHEN lower(coalesce(coalesce(CASE WHEN coalesce(json_extract_string(rec, '$.job_status'), '') <> '' THEN json_extract_string(rec, '$.job_status') END, CASE WHEN coalesce(json_extract_string(rec, '$.status_name'), '') <> '' THEN json_extract_string(rec, '$.status_name') END, CASE WHEN coalesce(json_extract_string(rec, '$.status'), '') <> '' THEN json_extract_string(rec, '$.status') END), '')) LIKE '%paid%' THEN 8 ELSE 0 END + CASE WHEN lower(coalesce(coalesce(CASE WHEN coalesce(json_extract_string(rec, '$.job_status'), '') <> '' THEN json_extract_string(rec, '$.job_status') END, CASE WHEN coalesce(json_extract_string(rec, '$.status_name'), '') <> '' THEN json_extract_string(rec, '$.status_name') END, CASE WHEN coalesce(json_extract_string(rec, '$.status'), '') <> '' THEN json_extract_string(rec, '$.status') END), '')) LIKE '%complete%' THEN 6 ELSE 0 END + CASE WHEN lower(coalesce(coalesce(CASE WHEN coalesce(json_extract_string(rec, '$.job_status'), '') <> '' THEN json_extract_string(rec, '$.job_status') END, CASE WHEN coalesce(json_extract_string(rec, '$.status_name'), '') <> '' THEN json_extract_string(rec, '$.status_name') END, CASE WHEN coalesce(json_extract_string(rec, '$.status'), '') <> '' THEN json_extract_string(rec, '$.status') END), '')) LIKE '%active%' THEN 3 ELSE 0 END)
      + (CASE WHEN lower(coalesce(json_extract_string(rec, '$.job_type_name'), '')) LIKE '%service%' THEN 5 ELSE 0 END + CASE WHEN lower(coalesce(json_extract_string(rec, '$.job_type_name'), '')) LIKE '%repair%' THEN 5 ELSE 0 END + CASE WHEN lower(coalesce(json_extract_string(rec, '$.job_type_name'), '')) LIKE '%maintenance%' THEN 4 ELSE 0 END)
      + CASE WHEN lower(coalesce(json_extract_string(rec, '$.job_type_name'), '')) NOT LIKE '%quote%' THEN 2 ELSE 0 END
      + (CASE WHEN lower(coalesce(json_extract_string(rec, '$.brief_description'), '')) LIKE '%invoice%' THEN 3 ELSE 0 END + CASE WHEN lower(coalesce(json_extract_string(rec, '$.brief_description'), '')) LIKE '%payment%' THEN 3 ELSE 0 END + CASE WHEN lower(coalesce(json_extract_string(rec, '$.brief_description'), '')) LIKE '%paid%' THEN 3 ELSE 0 END + CASE WHEN lower(coalesce(json_extract_string(rec, '$.brief_description'), '')) LIKE '%complete%' THEN 3 ELSE 0 END + CASE WHEN lower(coalesce(json_extract_string(rec, '$.brief_description'), '')) LIKE '%bill%' THEN 3 ELSE 0 END)
      + CASE WHEN coalesce(epoch(TIMESTAMPTZ '2027-01-01 00:00:00+00') - epoch(TRY_CAST(trim(json_extract_string(rec, '$.created_at')) AS TIMESTAMPTZ)) < 30 * 86400, false)
             THEN 2 ELSE 0 END AS INTEGER) AS score
  FROM jobs
), n AS (SELECT count(*) AS n FROM scored)
SELECT job_number, score, CAST(rank AS INTEGER) AS rank FROM (
  SELECT job_number, score,
         row_number() OVER (ORDER BY CASE WHEN n.n <= 20 THEN 0 ELSE -score END, page, position) AS rank, n.n
  FROM scored, n
) WHERE rank <= CASE WHEN n <= 20 THEN 20 ELSE 50 END
