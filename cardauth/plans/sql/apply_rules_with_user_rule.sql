-- The verdicts with a seventh rule appended: a transaction amount <= 0.
SELECT v.log_partition, v.log_offset, v.account_id,
       CASE WHEN m."transaction" IS NOT NULL AND coalesce(m."transaction".amount, 0) <= 0
            THEN list_append(v.violations, 'NON_POSITIVE_AMOUNT') ELSE v.violations END AS violations
FROM verdicts v JOIN messages m USING (log_partition, log_offset)
