-- Messages whose codes differ between 120 s / 3 and 300 s / 5.
SELECT d.log_partition, d.log_offset, d.account_id,
       d.violations AS default_violations,
       c.violations AS custom_violations,
       list_filter(c.violations, lambda x: NOT list_contains(d.violations, x)) AS added,
       list_filter(d.violations, lambda x: NOT list_contains(c.violations, x)) AS removed
FROM verdicts d JOIN verdicts_300_5 c USING (log_partition, log_offset)
WHERE d.violations <> c.violations
