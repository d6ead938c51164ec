-- Distinct messages flattened, defaults filled only inside present members.
SELECT log_partition, log_offset,
       account IS NOT NULL AS has_account,
       "transaction" IS NOT NULL AS has_txn,
       CASE WHEN account IS NOT NULL THEN coalesce(account.account_id, 'default-account-id') END AS account_id,
       CASE WHEN account IS NOT NULL THEN coalesce(account.active_card, false) END AS active_card,
       CASE WHEN account IS NOT NULL THEN coalesce(account.available_limit, 0) END AS available_limit,
       CASE WHEN "transaction" IS NOT NULL
            THEN coalesce("transaction".transaction_id, 'default-transaction-id') END AS transaction_id,
       CASE WHEN "transaction" IS NOT NULL
            THEN coalesce("transaction".account_id, 'default-account-id') END AS txn_account_id,
       "transaction".merchant AS merchant,
       CASE WHEN "transaction" IS NOT NULL THEN coalesce("transaction".amount, 0) END AS amount,
       "transaction"."time" AS "time"
FROM messages
