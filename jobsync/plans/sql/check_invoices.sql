-- Job numbers holding more than one invoice row; blank numbers ignored.
SELECT job_number, COUNT(*) AS invoice_rows
FROM target_invoices
WHERE job_number IS NOT NULL AND NOT regexp_full_match(job_number, '\s*')
GROUP BY job_number
HAVING COUNT(*) > 1
