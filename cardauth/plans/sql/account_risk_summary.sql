-- Per key with a verdict: events, records, transactions, flagged spend, ingestion span, merchants.
WITH j AS (
  SELECT v.account_id, v.violations,
         m.account IS NOT NULL AS has_account,
         m."transaction" IS NOT NULL AS has_txn,
         coalesce(m."transaction".amount, 0) AS amount,
         m."transaction".merchant AS merchant,
         m.ingested_at
  FROM verdicts v JOIN messages m USING (log_partition, log_offset)
)
SELECT account_id,
       CAST(count(*) AS BIGINT) AS events,
       CAST(count(*) FILTER (WHERE has_account) AS BIGINT) AS account_records,
       CAST(count(*) FILTER (WHERE has_txn) AS BIGINT) AS transactions,
       CAST(count(*) FILTER (WHERE has_txn AND len(violations) > 0) AS BIGINT) AS flagged_transactions,
       CAST(coalesce(sum(amount) FILTER (WHERE has_txn AND len(violations) > 0), 0) AS BIGINT)
         AS flagged_amount,
       min(ingested_at) AS first_ingested_at,
       max(ingested_at) AS last_ingested_at,
       CAST(count(DISTINCT merchant) FILTER (WHERE has_txn) AS BIGINT) AS distinct_merchants
FROM j
GROUP BY account_id
