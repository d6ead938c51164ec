-- The anchored window (start, count) each valid event meets.
SELECT log_partition, log_offset, account_id, window_start, window_count FROM context
