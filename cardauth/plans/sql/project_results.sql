-- Each verdict as a result record: incoming account, else stored, else null.
SELECT c.log_partition, c.log_offset,
       CASE WHEN c.has_account
            THEN {'account_id': c.account_id, 'active_card': c.a_active, 'available_limit': c.a_limit}
            WHEN c.prior IS NOT NULL
            THEN {'account_id': c.account_id, 'active_card': c.prior.active_card,
                  'available_limit': c.prior.available_limit}
       END AS account,
       v.violations
FROM context c JOIN verdicts v USING (log_partition, log_offset)
