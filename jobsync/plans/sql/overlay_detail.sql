-- Summaries of the latest active list overlaid with their job's latest detail: with a
-- detail, its fields replace the summary's even when null, and the site address moves
-- as one unit; without one, the summary's own values stay.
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
), s AS (
  SELECT page, position, rec,
         CASE WHEN json_type(rec, '$.id') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
              THEN CAST(CAST(CAST(json_extract_string(rec, '$.id') AS DOUBLE) AS BIGINT) AS VARCHAR)
              ELSE json_extract_string(rec, '$.id') END AS job_id
  FROM recs WHERE request = (SELECT request FROM latest_request)
), latest AS (
  SELECT * FROM job_details
  WHERE result = 'success' AND job IS NOT NULL AND job.id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY job.id ORDER BY fetched_at DESC, requested_id) = 1
)
SELECT CAST(page AS INTEGER) AS page, CAST(position AS INTEGER) AS position, s.job_id,
       CASE WHEN l.job IS NOT NULL THEN l.job.internal_id ELSE json_extract_string(rec, '$.internal_id') END AS internal_id,
       CASE WHEN l.job IS NOT NULL THEN l.job.customer_full_name ELSE json_extract_string(rec, '$.customer_full_name') END AS customer_full_name,
       CASE WHEN l.job IS NOT NULL THEN l.job.job_status ELSE json_extract_string(rec, '$.job_status') END AS job_status,
       CASE WHEN l.job IS NOT NULL THEN l.job.site_address_text
            WHEN json_type(rec, '$.site_address') = 'VARCHAR' THEN json_extract_string(rec, '$.site_address') END AS site_text,
       l.job IS NOT NULL AS has_detail
FROM s LEFT JOIN latest l ON l.job.id = s.job_id
