-- Keys whose approved amounts add up to more than the limit, with the first such transaction.
WITH approved AS (
  SELECT v.account_id, v.log_partition, v.log_offset, m."transaction"."time" AS "time",
         v.available_limit, coalesce(m."transaction".amount, 0) AS amount
  FROM verdicts v JOIN messages m USING (log_partition, log_offset)
  WHERE m."transaction" IS NOT NULL AND len(v.violations) = 0
), running AS (
  SELECT *, sum(amount) OVER upto AS spent,
         count(*) OVER (PARTITION BY account_id) - count(*) OVER upto AS approved_after,
         sum(amount) OVER (PARTITION BY account_id) AS approved_total
  FROM approved
  WINDOW upto AS (PARTITION BY account_id ORDER BY log_partition, log_offset
                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT account_id, available_limit, log_partition, log_offset, "time",
       CAST(spent AS BIGINT) AS spent, approved_after, CAST(approved_total AS BIGINT) AS approved_total
FROM running WHERE spent > available_limit
QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY log_partition, log_offset) = 1
