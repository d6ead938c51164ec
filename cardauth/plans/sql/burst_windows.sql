-- One row per anchored window of every key, with its first and last offsets.
SELECT account_id,
       arg_min(log_partition, tn) AS log_partition,
       arg_min(log_offset, tn) AS first_offset,
       arg_max(log_offset, tn) AS last_offset,
       timezone('UTC', make_timestamp(anchor_us)) AS window_start,
       CAST(count(*) AS BIGINT) AS transactions
FROM tx_windows
GROUP BY account_id, anchor_us
