-- Per exact merchant text (null as its own row): transactions, flagged share, burst codes.
WITH t AS (
  SELECT m."transaction".merchant AS merchant, v.violations
  FROM verdicts v JOIN messages m USING (log_partition, log_offset)
  WHERE m."transaction" IS NOT NULL
)
SELECT merchant,
       CAST(count(*) AS BIGINT) AS transactions,
       CAST(count(*) FILTER (WHERE len(violations) > 0) AS BIGINT) AS flagged,
       CAST(count(*) FILTER (WHERE len(violations) > 0) AS DOUBLE) / count(*) AS rate,
       CAST(count(*) FILTER (WHERE list_contains(violations, 'DOUBLED_TRANSACTION')) AS BIGINT) AS doubled,
       CAST(count(*) FILTER (WHERE list_contains(violations, 'HIGH_FREQUENCY_SMALL_INTERVAL')) AS BIGINT)
         AS high_frequency
FROM t
GROUP BY merchant
