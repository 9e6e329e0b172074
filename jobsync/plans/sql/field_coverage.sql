-- How many contact-list rows have each column set (text: not empty or white space).
WITH t AS (SELECT * FROM target_contacts), n AS (SELECT count(*) AS total FROM t),
f AS (
  SELECT 'job' AS "column", count(*) FILTER (WHERE NOT regexp_matches(coalesce(job, ''), '^\s*$')) AS filled FROM t
  UNION ALL SELECT 'invoice', count(*) FILTER (WHERE NOT regexp_matches(coalesce(invoice, ''), '^\s*$')) FROM t
  UNION ALL SELECT 'customer', count(*) FILTER (WHERE NOT regexp_matches(coalesce(customer, ''), '^\s*$')) FROM t
  UNION ALL SELECT 'site_address', count(*) FILTER (WHERE NOT regexp_matches(coalesce(site_address, ''), '^\s*$')) FROM t
  UNION ALL SELECT 'billing_address', count(*) FILTER (WHERE NOT regexp_matches(coalesce(billing_address, ''), '^\s*$')) FROM t
  UNION ALL SELECT 'last_modified', count(last_modified) FROM t
  UNION ALL SELECT 'site_contact_name', count(*) FILTER (WHERE NOT regexp_matches(coalesce(site_contact_name, ''), '^\s*$')) FROM t
  UNION ALL SELECT 'site_contact_email', count(*) FILTER (WHERE NOT regexp_matches(coalesce(site_contact_email, ''), '^\s*$')) FROM t
  UNION ALL SELECT 'site_contact_phone', count(*) FILTER (WHERE NOT regexp_matches(coalesce(site_contact_phone, ''), '^\s*$')) FROM t
  UNION ALL SELECT 'main_contact_name', count(*) FILTER (WHERE NOT regexp_matches(coalesce(main_contact_name, ''), '^\s*$')) FROM t
  UNION ALL SELECT 'main_contact_email', count(*) FILTER (WHERE NOT regexp_matches(coalesce(main_contact_email, ''), '^\s*$')) FROM t
  UNION ALL SELECT 'main_contact_phone', count(*) FILTER (WHERE NOT regexp_matches(coalesce(main_contact_phone, ''), '^\s*$')) FROM t
  UNION ALL SELECT 'billing_contact_name', count(*) FILTER (WHERE NOT regexp_matches(coalesce(billing_contact_name, ''), '^\s*$')) FROM t
  UNION ALL SELECT 'billing_contact_email', count(*) FILTER (WHERE NOT regexp_matches(coalesce(billing_contact_email, ''), '^\s*$')) FROM t
  UNION ALL SELECT 'billing_contact_phone', count(*) FILTER (WHERE NOT regexp_matches(coalesce(billing_contact_phone, ''), '^\s*$')) FROM t
)
SELECT "column", CAST(filled AS BIGINT) AS filled,
       CASE WHEN total > 0 THEN 100.0 * filled / total END AS pct
FROM f, n
