-- The stored account each valid event meets.
SELECT log_partition, log_offset, account_id, prior IS NOT NULL AS prior_exists,
       prior.active_card AS prior_active_card, prior.available_limit AS prior_available_limit
FROM context
