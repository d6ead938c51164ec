-- Per producer and listed code: verdicts, rejections and the code's share of them.
WITH v AS (
  SELECT m.producer, v.violations FROM verdicts v JOIN messages m USING (log_partition, log_offset)
), totals AS (
  SELECT producer, count(*) AS verdicts, count(*) FILTER (WHERE len(violations) > 0) AS rejected
  FROM v GROUP BY producer
), hits AS (
  SELECT producer, unnest(violations) AS code FROM v
), counts AS (
  SELECT producer, code, count(*) AS events FROM hits GROUP BY producer, code
)
SELECT t.producer, c.code, t.verdicts, t.rejected, t.rejected / t.verdicts AS rejection_rate,
       coalesce(n.events, 0) AS events,
       CASE WHEN t.rejected > 0 THEN coalesce(n.events, 0) / t.rejected END AS code_share
FROM totals t
CROSS JOIN (SELECT DISTINCT code FROM violation_codes) c
LEFT JOIN counts n ON n.producer = t.producer AND n.code = c.code
