-- Distinct messages that cannot get a verdict, with the reason.
SELECT log_partition, log_offset,
       CASE WHEN account IS NULL AND "transaction" IS NULL THEN 'empty_event'
            ELSE 'missing_time' END AS reason
FROM (SELECT DISTINCT ON (log_partition, log_offset) * FROM auth_inputs)
WHERE (account IS NULL AND "transaction" IS NULL)
   OR ("transaction" IS NOT NULL AND "transaction"."time" IS NULL)
