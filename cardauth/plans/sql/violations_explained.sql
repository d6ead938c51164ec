-- One row per verdict and code it carries, with the code's table entry.
WITH codes AS (
  SELECT log_partition, log_offset, account_id, unnest(violations) AS code FROM verdicts
)
SELECT v.log_partition, v.log_offset, v.account_id, m.ingested_at,
       c.code, c.rule_order, c.applies_to, c.description
FROM codes v
JOIN messages m USING (log_partition, log_offset)
JOIN violation_codes c ON c.code = v.code
