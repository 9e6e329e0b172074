-- Jobs changed since the saved incremental mark: modified records at or after the
-- mark (to the second), then the first created record (on or after the mark's UTC day)
-- of each job number the modified ones lack.
WITH l AS (
  SELECT feed, request, page, arg_max(body, landed_at) AS body, max(landed_at) AS landed_at
  FROM landed_pages WHERE feed IN ('modified_jobs', 'created_jobs') GROUP BY feed, request, page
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
), mark AS (
  SELECT max(last_sync) AS m FROM sync_state WHERE feed = 'incremental'
), s AS (
  SELECT feed, request, page, position, CAST(record AS VARCHAR) AS rec FROM items
), k AS (
  SELECT *, CASE WHEN coalesce(json_extract_string(rec, '$.internal_id'), '') <> '' THEN 'NW-' || regexp_replace(json_extract_string(rec, '$.internal_id'), '^(.*?)NW-', '\1') WHEN coalesce(json_extract_string(rec, '$.internal_job_id'), '') <> '' THEN 'NW-' || json_extract_string(rec, '$.internal_job_id') END AS job_number FROM s
), lft AS (
  SELECT 'modified' AS source, request, page, position, job_number FROM k, mark
  WHERE feed = 'modified_jobs' AND job_number IS NOT NULL
    AND date_trunc('second', TRY_CAST(trim(json_extract_string(rec, '$.date_last_modified')) AS TIMESTAMPTZ)) >= mark.m
), rgt AS (
  SELECT 'created' AS source, request, page, position, job_number FROM k, mark
  WHERE feed = 'created_jobs' AND job_number IS NOT NULL
    AND CAST(timezone('UTC', TRY_CAST(trim(json_extract_string(rec, '$.created_at')) AS TIMESTAMPTZ)) AS DATE) >= CAST(timezone('UTC', mark.m) AS DATE)
    AND job_number NOT IN (SELECT job_number FROM lft)
  QUALIFY row_number() OVER (PARTITION BY job_number ORDER BY request, page, position) = 1
)
SELECT source, request, CAST(page AS INTEGER) AS page, CAST(position AS INTEGER) AS position, job_number FROM lft
UNION ALL
SELECT source, request, CAST(page AS INTEGER), CAST(position AS INTEGER), job_number FROM rgt
