-- Transactions of a key by time, cut where 1800 seconds or more lie between two.
WITH txns AS (
  SELECT v.account_id, m."transaction"."time" AS "time", len(v.violations) > 0 AS bad,
         coalesce(m."transaction".amount, 0) AS amount
  FROM verdicts v JOIN messages m USING (log_partition, log_offset)
  WHERE m."transaction" IS NOT NULL
), cut AS (
  SELECT *, epoch_us("time") - lag(epoch_us("time")) OVER (PARTITION BY account_id ORDER BY "time") AS pause FROM txns
), numbered AS (
  SELECT *, count(*) FILTER (pause IS NULL OR pause >= 1800000000)
    OVER (PARTITION BY account_id ORDER BY "time" ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session
  FROM cut
)
SELECT account_id, min("time") AS session_start, max("time") AS session_end, count(*) AS transactions,
       count(*) FILTER (bad) AS rejected, CAST(coalesce(sum(amount) FILTER (NOT bad), 0) AS BIGINT) AS spent
FROM numbered GROUP BY account_id, session
