-- Per job, every invoice of the first source that has any: the latest detail's own
-- list, the list sent beside it, then invoice-feed records naming the job.
WITH l AS (
  SELECT feed, request, page, arg_max(body, landed_at) AS body, max(landed_at) AS landed_at
  FROM landed_pages WHERE feed = 'invoices' GROUP BY feed, request, page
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
), latest AS (
  SELECT * FROM job_details
  WHERE result = 'success' AND job IS NOT NULL AND job.id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY job.id ORDER BY fetched_at DESC, requested_id) = 1
), jobs AS (
  SELECT coalesce(nullif(job.internal_id, ''), CASE WHEN coalesce(job.internal_job_id, '') <> '' THEN 'NW-' || job.internal_job_id END) AS job_number, job, invoices FROM latest
), detail AS (
  SELECT job_number, 1 AS rank, 'detail' AS source, unnest(job.invoices) AS inv FROM jobs
), envelope AS (
  SELECT job_number, 2 AS rank, 'envelope' AS source, unnest(invoices) AS inv FROM jobs
), nested AS (
  SELECT job_number, rank, source,
         coalesce(nullif(inv.invoice_number, ''), nullif(inv.number, ''), nullif(inv.id, '')) AS invoice_number
  FROM (SELECT * FROM detail UNION ALL SELECT * FROM envelope)
), feed AS (
  SELECT CASE WHEN starts_with(json_extract_string(rec, '$.job_number'), 'NW-') THEN json_extract_string(rec, '$.job_number')
              ELSE 'NW-' || json_extract_string(rec, '$.job_number') END AS job_number,
         3 AS rank, 'feed' AS source,
         coalesce(CASE WHEN json_type(rec, '$.invoice_number') = 'VARCHAR' AND json_extract_string(rec, '$.invoice_number') <> '' THEN json_extract_string(rec, '$.invoice_number') WHEN json_type(rec, '$.invoice_number') IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND CAST(json_extract_string(rec, '$.invoice_number') AS DOUBLE) <> 0 THEN json_extract_string(rec, '$.invoice_number') END, CASE WHEN json_type(rec, '$.number') = 'VARCHAR' AND json_extract_string(rec, '$.number') <> '' THEN json_extract_string(rec, '$.number') WHEN json_type(rec, '$.number') IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND CAST(json_extract_string(rec, '$.number') AS DOUBLE) <> 0 THEN json_extract_string(rec, '$.number') END, CASE WHEN json_type(rec, '$.public_id') = 'VARCHAR' AND json_extract_string(rec, '$.public_id') <> '' THEN json_extract_string(rec, '$.public_id') WHEN json_type(rec, '$.public_id') IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND CAST(json_extract_string(rec, '$.public_id') AS DOUBLE) <> 0 THEN json_extract_string(rec, '$.public_id') END, CASE WHEN json_type(rec, '$.id') = 'VARCHAR' AND json_extract_string(rec, '$.id') <> '' THEN json_extract_string(rec, '$.id') WHEN json_type(rec, '$.id') IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND CAST(json_extract_string(rec, '$.id') AS DOUBLE) <> 0 THEN json_extract_string(rec, '$.id') END) AS invoice_number
  FROM (SELECT CAST(record AS VARCHAR) AS rec FROM items)
), allr AS (
  SELECT * FROM nested
  UNION ALL SELECT * FROM feed WHERE job_number IN (SELECT job_number FROM jobs)
)
SELECT DISTINCT job_number, source, invoice_number FROM allr
WHERE rank = (SELECT min(rank) FROM allr a2 WHERE a2.job_number IS NOT DISTINCT FROM allr.job_number)
