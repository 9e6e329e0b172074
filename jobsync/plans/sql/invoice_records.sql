-- Landed invoice records as flat invoice rows: number, amounts (first positive JSON
-- number, else 0.01), status, invoice and due days, and the done flag.
WITH l AS (
  SELECT feed, request, page, arg_max(body, landed_at) AS body
  FROM landed_pages WHERE feed = 'invoices' GROUP BY feed, request, page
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
), recs AS (
  SELECT request, page, position, CAST(record AS VARCHAR) AS rec FROM items
), f AS (
  SELECT request, page, position, rec,
    coalesce(CASE WHEN json_type(rec, '$.amount_paid') IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND CAST(json_extract_string(rec, '$.amount_paid') AS DOUBLE) > 0 THEN CAST(json_extract_string(rec, '$.amount_paid') AS DECIMAL(18,2)) END, CASE WHEN json_type(rec, '$.amount') IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND CAST(json_extract_string(rec, '$.amount') AS DOUBLE) > 0 THEN CAST(json_extract_string(rec, '$.amount') AS DECIMAL(18,2)) END, CASE WHEN json_type(rec, '$.total') IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND CAST(json_extract_string(rec, '$.total') AS DOUBLE) > 0 THEN CAST(json_extract_string(rec, '$.total') AS DECIMAL(18,2)) END,
             CASE WHEN json_type(rec, '$.draft_claim_amount_incl_tax') IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND CAST(json_extract_string(rec, '$.draft_claim_amount_incl_tax') AS DOUBLE) > 0 THEN CAST(json_extract_string(rec, '$.draft_claim_amount_incl_tax') AS DECIMAL(18,2)) END, CAST(0.01 AS DECIMAL(18,2))) AS amount_paid,
    CASE WHEN json_type(rec, '$.status') <> 'NULL' THEN json_extract_string(rec, '$.status') END AS status
  FROM recs
)
SELECT request, CAST(page AS INTEGER) AS page, CAST(position AS INTEGER) AS position,
  coalesce(CASE WHEN json_type(rec, '$.invoice_number') = 'VARCHAR' AND json_extract_string(rec, '$.invoice_number') <> '' THEN json_extract_string(rec, '$.invoice_number') WHEN json_type(rec, '$.invoice_number') IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND CAST(json_extract_string(rec, '$.invoice_number') AS DOUBLE) <> 0 THEN json_extract_string(rec, '$.invoice_number') END, CASE WHEN json_type(rec, '$.number') = 'VARCHAR' AND json_extract_string(rec, '$.number') <> '' THEN json_extract_string(rec, '$.number') WHEN json_type(rec, '$.number') IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND CAST(json_extract_string(rec, '$.number') AS DOUBLE) <> 0 THEN json_extract_string(rec, '$.number') END, CASE WHEN json_type(rec, '$.id') = 'VARCHAR' AND json_extract_string(rec, '$.id') <> '' THEN json_extract_string(rec, '$.id') WHEN json_type(rec, '$.id') IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND CAST(json_extract_string(rec, '$.id') AS DOUBLE) <> 0 THEN json_extract_string(rec, '$.id') END) AS invoice_number,
  amount_paid,
  coalesce(CASE WHEN json_type(rec, '$.total') IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND CAST(json_extract_string(rec, '$.total') AS DOUBLE) > 0 THEN CAST(json_extract_string(rec, '$.total') AS DECIMAL(18,2)) END, CASE WHEN json_type(rec, '$.draft_claim_amount_incl_tax') IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND CAST(json_extract_string(rec, '$.draft_claim_amount_incl_tax') AS DOUBLE) > 0 THEN CAST(json_extract_string(rec, '$.draft_claim_amount_incl_tax') AS DECIMAL(18,2)) END, amount_paid) AS total,
  CASE WHEN coalesce(status, '') <> '' THEN status ELSE 'Unknown' END AS invoice_status,
  coalesce(CAST(timezone('UTC', TRY_CAST(CASE WHEN json_type(rec, '$.date') = 'VARCHAR' AND json_extract_string(rec, '$.date') <> '' THEN json_extract_string(rec, '$.date') WHEN json_type(rec, '$.date') IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND CAST(json_extract_string(rec, '$.date') AS DOUBLE) <> 0 THEN json_extract_string(rec, '$.date') END AS TIMESTAMPTZ)) AS DATE), CAST(timezone('UTC', TRY_CAST(CASE WHEN json_type(rec, '$.created_at') = 'VARCHAR' AND json_extract_string(rec, '$.created_at') <> '' THEN json_extract_string(rec, '$.created_at') WHEN json_type(rec, '$.created_at') IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND CAST(json_extract_string(rec, '$.created_at') AS DOUBLE) <> 0 THEN json_extract_string(rec, '$.created_at') END AS TIMESTAMPTZ)) AS DATE),
           CAST(timezone('UTC', TRY_CAST(CASE WHEN json_type(rec, '$.invoice_date') = 'VARCHAR' AND json_extract_string(rec, '$.invoice_date') <> '' THEN json_extract_string(rec, '$.invoice_date') WHEN json_type(rec, '$.invoice_date') IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND CAST(json_extract_string(rec, '$.invoice_date') AS DOUBLE) <> 0 THEN json_extract_string(rec, '$.invoice_date') END AS TIMESTAMPTZ)) AS DATE), DATE '2027-01-01') AS invoice_date,
  CAST(timezone('UTC', TRY_CAST(json_extract_string(rec, '$.due_date') AS TIMESTAMPTZ)) AS DATE) AS due_date,
  coalesce(lower(status) = 'paid', false)
    OR (coalesce(json_type(rec, '$.is_final') = 'BOOLEAN' AND json_extract_string(rec, '$.is_final') = 'true', false)
        AND coalesce(json_type(rec, '$.is_sent') = 'BOOLEAN' AND json_extract_string(rec, '$.is_sent') = 'true', false)) AS done
FROM f
