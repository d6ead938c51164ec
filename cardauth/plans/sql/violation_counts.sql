-- Verdicts per code (every code, even at zero) plus NONE for empty verdicts.
-- Runs over `verdicts` (the flagship statement) and the codes table.
SELECT c.code, CAST(c.rule_order AS INTEGER) AS rule_order,
       CAST(count(v.log_offset) AS BIGINT) AS events
FROM violation_codes c
LEFT JOIN verdicts v ON list_contains(v.violations, c.code)
GROUP BY c.code, c.rule_order
UNION ALL
SELECT 'NONE', 0, CAST(count(*) FILTER (WHERE len(violations) = 0) AS BIGINT)
FROM verdicts
