-- Approved transactions (empty verdict) per key and UTC transaction date.
SELECT v.account_id,
       CAST(timezone('UTC', m."transaction"."time") AS DATE) AS txn_date,
       CAST(count(*) AS BIGINT) AS approved,
       CAST(sum(coalesce(m."transaction".amount, 0)) AS BIGINT) AS amount,
       CAST(max(coalesce(m."transaction".amount, 0)) AS INTEGER) AS max_amount
FROM verdicts v JOIN messages m USING (log_partition, log_offset)
WHERE m."transaction" IS NOT NULL AND len(v.violations) = 0
GROUP BY ALL
