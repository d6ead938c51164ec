-- Pairs of codes (earlier rule first) carried together by one verdict.
SELECT a.code AS code_a, b.code AS code_b, CAST(count(*) AS BIGINT) AS events
FROM verdicts v
JOIN violation_codes a ON list_contains(v.violations, a.code)
JOIN violation_codes b ON list_contains(v.violations, b.code) AND a.rule_order < b.rule_order
GROUP BY a.code, b.code
