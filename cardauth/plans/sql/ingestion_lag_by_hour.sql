-- Per UTC ingestion hour: transactions, lagging (> 300 s), clock-ahead, worst lag.
WITH t AS (
  SELECT timezone('UTC', date_trunc('hour', timezone('UTC', ingested_at))) AS ingest_hour,
         (epoch_us(ingested_at) - epoch_us("transaction"."time")) / 1e6 AS lag
  FROM messages
  WHERE "transaction" IS NOT NULL AND "transaction"."time" IS NOT NULL
)
SELECT ingest_hour,
       CAST(count(*) AS BIGINT) AS transactions,
       CAST(count(*) FILTER (WHERE lag > 300) AS BIGINT) AS lagging,
       CAST(count(*) FILTER (WHERE lag < 0) AS BIGINT) AS negative,
       max(lag) AS max_lag_seconds
FROM t
GROUP BY ingest_hour
