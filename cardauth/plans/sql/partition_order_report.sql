-- Per log partition: load, distinct keys, and ingestion times going backwards.
WITH m AS (
  SELECT *,
         max(ingested_at) OVER (PARTITION BY log_partition ORDER BY log_offset
                                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max,
         CASE WHEN account IS NOT NULL THEN coalesce(account.account_id, 'default-account-id')
              WHEN "transaction" IS NOT NULL THEN coalesce("transaction".account_id, 'default-account-id')
         END AS routing_key
  FROM messages
)
SELECT log_partition,
       CAST(count(*) AS BIGINT) AS messages,
       CAST(count(DISTINCT routing_key) AS BIGINT) AS keys,
       CAST(count(*) FILTER (WHERE ingested_at < prior_max) AS BIGINT) AS backwards,
       min(log_offset) AS min_offset,
       max(log_offset) AS max_offset
FROM m
GROUP BY log_partition
