-- Fourth or later transactions of one anchored window.
SELECT log_partition, log_offset, account_id, 'HIGH_FREQUENCY_SMALL_INTERVAL' AS code
FROM context
WHERE has_txn AND window_start IS NOT NULL
  AND epoch_us(t_time) < epoch_us(window_start) + 120000000 AND window_count >= 3
