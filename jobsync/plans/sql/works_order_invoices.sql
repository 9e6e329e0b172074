-- Landed works orders as invoices: an order's embedded invoices as they are, else
-- one generated ready-to-invoice row; an order id counts at its first position.
WITH l AS (
  SELECT feed, request, page, arg_max(body, landed_at) AS body
  FROM landed_pages WHERE feed = 'works_orders' GROUP BY feed, request, page
), p AS (
  SELECT feed, request, page, CASE WHEN json_valid(body) THEN body END AS body, json_valid(body) AS valid FROM l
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
  SELECT m.feed, m.request, m.page, unnest(json_transform(m.recs, '["JSON"]')) AS record,
         generate_subscripts(json_transform(m.recs, '["JSON"]'), 1) - 1 AS position
  FROM m JOIN cut ON cut.feed = m.feed AND cut.request = m.request
  WHERE m.page <= cut.cutoff AND m.recs IS NOT NULL
), o AS (
  SELECT json_extract_string(CAST(record AS VARCHAR), '$.id') AS order_id, CAST(record AS VARCHAR) AS rec
  FROM items
  QUALIFY row_number() OVER (PARTITION BY json_extract_string(CAST(record AS VARCHAR), '$.id')
                             ORDER BY request, page, position) = 1
), e AS (
  SELECT order_id, rec,
    CASE WHEN json_type(rec, '$.invoices') = 'ARRAY' AND json_array_length(json_extract(rec, '$.invoices')) > 0
           THEN json_transform(json_extract(rec, '$.invoices'), '["JSON"]')
         WHEN coalesce(json_type(rec, '$.invoice'), 'NULL') <> 'NULL'
           THEN [json_extract(rec, '$.invoice')] END AS embedded
  FROM o
), x AS (
  SELECT order_id, CAST(unnest(embedded) AS VARCHAR) AS inv FROM e WHERE embedded IS NOT NULL
)
SELECT order_id, 'embedded' AS source,
  coalesce(CASE WHEN json_type(inv, '$.invoice_number') = 'VARCHAR' AND json_extract_string(inv, '$.invoice_number') <> '' THEN json_extract_string(inv, '$.invoice_number') WHEN json_type(inv, '$.invoice_number') IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND CAST(json_extract_string(inv, '$.invoice_number') AS DOUBLE) <> 0 THEN json_extract_string(inv, '$.invoice_number') END, CASE WHEN json_type(inv, '$.number') = 'VARCHAR' AND json_extract_string(inv, '$.number') <> '' THEN json_extract_string(inv, '$.number') WHEN json_type(inv, '$.number') IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND CAST(json_extract_string(inv, '$.number') AS DOUBLE) <> 0 THEN json_extract_string(inv, '$.number') END, CASE WHEN json_type(inv, '$.public_id') = 'VARCHAR' AND json_extract_string(inv, '$.public_id') <> '' THEN json_extract_string(inv, '$.public_id') WHEN json_type(inv, '$.public_id') IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND CAST(json_extract_string(inv, '$.public_id') AS DOUBLE) <> 0 THEN json_extract_string(inv, '$.public_id') END, CASE WHEN json_type(inv, '$.id') = 'VARCHAR' AND json_extract_string(inv, '$.id') <> '' THEN json_extract_string(inv, '$.id') WHEN json_type(inv, '$.id') IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND CAST(json_extract_string(inv, '$.id') AS DOUBLE) <> 0 THEN json_extract_string(inv, '$.id') END) AS invoice_number,
  coalesce(CASE WHEN json_type(inv, '$.status') <> 'NULL' AND json_extract_string(inv, '$.status') <> ''
                THEN json_extract_string(inv, '$.status') END, 'Unknown') AS invoice_status,
  CAST(NULL AS DECIMAL(18,2)) AS total
FROM x
UNION ALL
SELECT order_id, 'generated',
  coalesce(CASE WHEN json_type(rec, '$.order_number') = 'VARCHAR' AND json_extract_string(rec, '$.order_number') <> '' THEN json_extract_string(rec, '$.order_number') WHEN json_type(rec, '$.order_number') IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND CAST(json_extract_string(rec, '$.order_number') AS DOUBLE) <> 0 THEN json_extract_string(rec, '$.order_number') END, CASE WHEN json_type(rec, '$.id') = 'VARCHAR' AND json_extract_string(rec, '$.id') <> '' THEN json_extract_string(rec, '$.id') WHEN json_type(rec, '$.id') IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND CAST(json_extract_string(rec, '$.id') AS DOUBLE) <> 0 THEN json_extract_string(rec, '$.id') END),
  'Ready to invoice',
  coalesce(CASE WHEN json_type(rec, '$.total') IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND CAST(json_extract_string(rec, '$.total') AS DOUBLE) > 0 THEN CAST(json_extract_string(rec, '$.total') AS DECIMAL(18,2)) END, CAST(0.01 AS DECIMAL(18,2)))
FROM e WHERE embedded IS NULL
