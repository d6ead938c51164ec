-- The 100 largest anchored windows; beyond the third transaction each is flagged.
WITH w AS (
  SELECT account_id, arg_min(log_offset, tn) AS first_offset,
         timezone('UTC', make_timestamp(anchor_us)) AS window_start, count(*) AS n
  FROM tx_windows
  GROUP BY account_id, anchor_us
), ranked AS (
  SELECT CAST(row_number() OVER (ORDER BY n DESC, account_id, first_offset) AS INTEGER) AS rank,
         account_id, first_offset, window_start, CAST(n AS BIGINT) AS transactions,
         CAST(greatest(n - 3, 0) AS BIGINT) AS flagged
  FROM w
)
SELECT * FROM ranked WHERE rank <= 100
