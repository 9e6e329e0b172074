-- Per run: success of every step, jobs and invoices handled, errors, elapsed seconds.
WITH s AS (SELECT DISTINCT ON (run_id, name) * FROM run_steps)
SELECT run_id,
       bool_and(coalesce(success, false)) AS success,
       coalesce(sum(total) FILTER (WHERE name IN ('active_jobs', 'pipeline_jobs')), 0)::BIGINT AS jobs,
       coalesce(sum(total) FILTER (WHERE name = 'invoices'), 0)::BIGINT AS invoices,
       coalesce(sum(errors), 0)::BIGINT AS errors,
       CASE WHEN count(*) FILTER (WHERE end_time IS NULL) = 0
            THEN floor((epoch_us(max(end_time)) - epoch_us(min(start_time))) / 1000000)::BIGINT END AS elapsed_seconds
FROM s
GROUP BY run_id
