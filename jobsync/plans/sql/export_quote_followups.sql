-- Quote-sent jobs whose quote went out seven days before 2027-01-01, with the card's
-- contact details, the quote total and its service names in order.
WITH latest AS (
  SELECT * FROM job_details
  WHERE result = 'success' AND job IS NOT NULL AND job.id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY job.id ORDER BY fetched_at DESC, requested_id) = 1
), jobs AS (
  SELECT job FROM latest
  WHERE coalesce(CASE WHEN NOT regexp_matches(coalesce(job.job_status, ''), '^\s*$') THEN job.job_status END,
                 CASE WHEN NOT regexp_matches(coalesce(job.status_name, ''), '^\s*$') THEN job.status_name END) = 'Quote Sent'
), cards AS (
  SELECT DISTINCT * FROM job_cards WHERE quote.id IS NOT NULL
), totals AS (
  SELECT DISTINCT * FROM quote_totals
), j AS (
  SELECT jobs.job, cards.customer, cards.site, cards.quote, totals.total, totals.line_items,
         CAST(timezone('UTC', TRY_CAST(trim(cards.quote.published_at) AS TIMESTAMPTZ)) AS DATE) AS sent_date
  FROM jobs JOIN cards ON cards.job_id = jobs.job.id JOIN totals ON totals.id = cards.quote.id
)
SELECT job.internal_id AS job_number, customer.full_name AS customer, site.full_address AS address, sent_date,
       job.brief_description AS description,
       CASE WHEN coalesce(customer.email, '') <> '' THEN customer.email ELSE 'No email' END AS email,
       coalesce(nullif(customer.mobile, ''), nullif(customer.phone, ''), 'No phone') AS phone,
       'Pending' AS status, CAST(total AS DECIMAL(18,2)) AS total,
       list_transform(line_items, lambda x: x.name) AS services
FROM j
WHERE sent_date = DATE '2027-01-01' - INTERVAL 7 DAY
