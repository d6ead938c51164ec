-- One row per message id of the log; copies share every value.
SELECT DISTINCT ON (log_partition, log_offset) *
FROM auth_inputs
