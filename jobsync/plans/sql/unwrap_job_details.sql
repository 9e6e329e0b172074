-- One job per successful fetch with the source of its site address and its invoice count.
SELECT requested_id, timezone('UTC', fetched_at) AS fetched_at, job.id AS job_id,
       coalesce(nullif(job.internal_id, ''),
                CASE WHEN coalesce(job.internal_job_id, '') <> '' THEN 'NW-' || job.internal_job_id END) AS job_number,
       CASE WHEN job.site_address IS NOT NULL THEN 'struct'
            WHEN job.site_address_text IS NOT NULL AND NOT regexp_full_match(job.site_address_text, '\s*') THEN 'text'
            WHEN site_contact IS NOT NULL THEN 'site_contact'
            ELSE 'none' END AS site_source,
       (CASE WHEN job.invoices IS NOT NULL THEN len(job.invoices)
             WHEN invoices IS NOT NULL THEN len(invoices) ELSE 0 END)::INTEGER AS invoice_count
FROM job_details
WHERE result = 'success' AND job IS NOT NULL
