-- The 20 merchants (exact text, not null) with most doubled transactions.
WITH d AS (
  SELECT m."transaction".merchant AS merchant, count(*) AS n
  FROM verdicts v JOIN messages m USING (log_partition, log_offset)
  WHERE m."transaction" IS NOT NULL
    AND m."transaction".merchant IS NOT NULL
    AND list_contains(v.violations, 'DOUBLED_TRANSACTION')
  GROUP BY 1
), ranked AS (
  SELECT CAST(row_number() OVER (ORDER BY n DESC, merchant) AS INTEGER) AS rank,
         merchant, CAST(n AS BIGINT) AS doubled
  FROM d
)
SELECT * FROM ranked WHERE rank <= 20
