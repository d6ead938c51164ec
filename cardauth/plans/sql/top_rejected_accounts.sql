-- The 100 keys with the most flagged transactions (ties by key).
WITH per_key AS (
  SELECT v.account_id,
         count(*) FILTER (WHERE len(v.violations) > 0) AS flagged,
         count(*) AS transactions
  FROM verdicts v JOIN messages m USING (log_partition, log_offset)
  WHERE m."transaction" IS NOT NULL
  GROUP BY v.account_id
), ranked AS (
  SELECT CAST(row_number() OVER (ORDER BY flagged DESC, account_id) AS INTEGER) AS rank,
         account_id, CAST(flagged AS BIGINT) AS flagged,
         CAST(transactions AS BIGINT) AS transactions
  FROM per_key WHERE flagged > 0
)
SELECT * FROM ranked WHERE rank <= 100
