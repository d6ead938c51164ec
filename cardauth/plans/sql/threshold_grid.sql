-- Frequency, duplicate and any-code counts for each interval and burst size.
SELECT 60 AS interval_s, 2 AS max_txns, * FROM (SELECT
  CAST(count(*) FILTER (WHERE list_contains(violations, 'HIGH_FREQUENCY_SMALL_INTERVAL')) AS BIGINT) AS high_frequency,
  CAST(count(*) FILTER (WHERE list_contains(violations, 'DOUBLED_TRANSACTION')) AS BIGINT) AS doubled,
  CAST(count(*) FILTER (WHERE len(violations) > 0) AS BIGINT) AS rejected FROM verdicts_60_2)
UNION ALL SELECT 60, 3, * FROM (SELECT
  CAST(count(*) FILTER (WHERE list_contains(violations, 'HIGH_FREQUENCY_SMALL_INTERVAL')) AS BIGINT),
  CAST(count(*) FILTER (WHERE list_contains(violations, 'DOUBLED_TRANSACTION')) AS BIGINT),
  CAST(count(*) FILTER (WHERE len(violations) > 0) AS BIGINT) FROM verdicts_60_3)
UNION ALL SELECT 60, 5, * FROM (SELECT
  CAST(count(*) FILTER (WHERE list_contains(violations, 'HIGH_FREQUENCY_SMALL_INTERVAL')) AS BIGINT),
  CAST(count(*) FILTER (WHERE list_contains(violations, 'DOUBLED_TRANSACTION')) AS BIGINT),
  CAST(count(*) FILTER (WHERE len(violations) > 0) AS BIGINT) FROM verdicts_60_5)
UNION ALL SELECT 120, 2, * FROM (SELECT
  CAST(count(*) FILTER (WHERE list_contains(violations, 'HIGH_FREQUENCY_SMALL_INTERVAL')) AS BIGINT),
  CAST(count(*) FILTER (WHERE list_contains(violations, 'DOUBLED_TRANSACTION')) AS BIGINT),
  CAST(count(*) FILTER (WHERE len(violations) > 0) AS BIGINT) FROM verdicts_120_2)
UNION ALL SELECT 120, 3, * FROM (SELECT
  CAST(count(*) FILTER (WHERE list_contains(violations, 'HIGH_FREQUENCY_SMALL_INTERVAL')) AS BIGINT),
  CAST(count(*) FILTER (WHERE list_contains(violations, 'DOUBLED_TRANSACTION')) AS BIGINT),
  CAST(count(*) FILTER (WHERE len(violations) > 0) AS BIGINT) FROM verdicts_120_3)
UNION ALL SELECT 120, 5, * FROM (SELECT
  CAST(count(*) FILTER (WHERE list_contains(violations, 'HIGH_FREQUENCY_SMALL_INTERVAL')) AS BIGINT),
  CAST(count(*) FILTER (WHERE list_contains(violations, 'DOUBLED_TRANSACTION')) AS BIGINT),
  CAST(count(*) FILTER (WHERE len(violations) > 0) AS BIGINT) FROM verdicts_120_5)
UNION ALL SELECT 300, 2, * FROM (SELECT
  CAST(count(*) FILTER (WHERE list_contains(violations, 'HIGH_FREQUENCY_SMALL_INTERVAL')) AS BIGINT),
  CAST(count(*) FILTER (WHERE list_contains(violations, 'DOUBLED_TRANSACTION')) AS BIGINT),
  CAST(count(*) FILTER (WHERE len(violations) > 0) AS BIGINT) FROM verdicts_300_2)
UNION ALL SELECT 300, 3, * FROM (SELECT
  CAST(count(*) FILTER (WHERE list_contains(violations, 'HIGH_FREQUENCY_SMALL_INTERVAL')) AS BIGINT),
  CAST(count(*) FILTER (WHERE list_contains(violations, 'DOUBLED_TRANSACTION')) AS BIGINT),
  CAST(count(*) FILTER (WHERE len(violations) > 0) AS BIGINT) FROM verdicts_300_3)
UNION ALL SELECT 300, 5, * FROM (SELECT
  CAST(count(*) FILTER (WHERE list_contains(violations, 'HIGH_FREQUENCY_SMALL_INTERVAL')) AS BIGINT),
  CAST(count(*) FILTER (WHERE list_contains(violations, 'DOUBLED_TRANSACTION')) AS BIGINT),
  CAST(count(*) FILTER (WHERE len(violations) > 0) AS BIGINT) FROM verdicts_300_5)
