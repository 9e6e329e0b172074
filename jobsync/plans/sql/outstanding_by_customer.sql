-- Invoiced, paid and outstanding totals per customer; one row per invoice number counts.
WITH firsts AS (
  SELECT * FROM target_invoices
  WHERE invoice_number IS NOT NULL AND NOT regexp_full_match(invoice_number, '\s*')
  QUALIFY row_number() OVER (PARTITION BY invoice_number ORDER BY record_id) = 1
), c AS (
  SELECT CASE WHEN trim(coalesce(customer, ''), E' \t\n\r\f\v') = '' THEN 'Unknown Customer'
              ELSE trim(customer, E' \t\n\r\f\v') END AS customer,
         coalesce(total, 0)::DECIMAL(38,2) AS t, coalesce(amount_paid, 0)::DECIMAL(38,2) AS p,
         coalesce(done, false) AS done
  FROM firsts
)
SELECT customer, COUNT(*) AS invoices, sum(t)::DECIMAL(38,2) AS total, sum(p)::DECIMAL(38,2) AS paid,
       coalesce(sum(t - p) FILTER (WHERE NOT done), 0)::DECIMAL(38,2) AS outstanding
FROM c
GROUP BY customer
