-- The text line of every verdict.
SELECT c.log_partition, c.log_offset,
       'ValidationResult(' ||
       CASE WHEN c.has_account THEN
              'account=Account(accountId=' || c.account_id || ', activeCard=' ||
              CASE WHEN c.a_active THEN 'true' ELSE 'false' END ||
              ', availableLimit=' || CAST(c.a_limit AS VARCHAR) || ')'
            WHEN c.prior IS NOT NULL THEN
              'account=Account(accountId=' || c.account_id || ', activeCard=' ||
              CASE WHEN c.prior.active_card THEN 'true' ELSE 'false' END ||
              ', availableLimit=' || CAST(c.prior.available_limit AS VARCHAR) || ')'
            ELSE 'account=null' END ||
       ', violations=[' || array_to_string(v.violations, ', ') || '])' AS line
FROM context c JOIN verdicts v USING (log_partition, log_offset)
