-- Per key: transactions flagged CARD_NOT_ACTIVE, their amount, merchants and last time.
SELECT v.account_id,
       CAST(count(*) AS BIGINT) AS attempts,
       CAST(sum(coalesce(m."transaction".amount, 0)) AS BIGINT) AS amount,
       CAST(count(DISTINCT m."transaction".merchant) AS BIGINT) AS merchants,
       max(m."transaction"."time") AS last_time
FROM verdicts v JOIN messages m USING (log_partition, log_offset)
WHERE m."transaction" IS NOT NULL AND list_contains(v.violations, 'CARD_NOT_ACTIVE')
GROUP BY v.account_id
