-- Distinct jobs changed per UTC day of arrival (exact; the job's estimate must lie within 5%).
SELECT CAST(timezone('UTC', received_at) AS DATE) AS day, COUNT(DISTINCT internal_id) AS jobs
FROM job_updates
GROUP BY 1
