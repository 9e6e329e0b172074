-- Per run step: seconds taken, rows per second and seconds per record; crashed steps
-- (no end time) are flagged and have no rates.
WITH s AS (SELECT DISTINCT * FROM run_steps), d AS (
  SELECT *, (epoch_us(end_time) - epoch_us(start_time)) / 1000000.0 AS seconds FROM s
)
SELECT run_id, name, success, end_time IS NULL AS crashed, CAST(total AS BIGINT) AS total, seconds,
       CASE WHEN seconds > 0 THEN total / seconds END AS rows_per_second,
       CASE WHEN total > 0 THEN seconds / total END AS seconds_per_record
FROM d
