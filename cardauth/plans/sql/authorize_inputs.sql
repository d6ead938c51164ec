-- Verdicts of the typed message log, written for DuckDB over a view named
-- auth_inputs. Independent statement of the batch job: the anchored window is
-- a recursive walk over each key's transactions in arrival order.
-- ${interval_us} and ${max_txns} are the interval (microseconds) and burst
-- size (120 s and 3 by default); ${account_key} and ${key_order} are the key
-- of an account record and the order within a key. The statement loader
-- fills them in.
WITH RECURSIVE msg AS (
  SELECT DISTINCT ON (log_partition, log_offset) * FROM auth_inputs
), flat AS (
  SELECT log_partition, log_offset,
         account IS NOT NULL AS has_account,
         "transaction" IS NOT NULL AS has_txn,
         CASE WHEN account IS NOT NULL THEN ${account_key} END AS acct_id,
         CASE WHEN account IS NOT NULL THEN coalesce(account.active_card, false) END AS active_card,
         CASE WHEN account IS NOT NULL THEN coalesce(account.available_limit, 0) END AS available_limit,
         CASE WHEN "transaction" IS NOT NULL THEN coalesce("transaction".transaction_id, 'default-transaction-id') END AS transaction_id,
         CASE WHEN "transaction" IS NOT NULL THEN coalesce("transaction".account_id, 'default-account-id') END AS txn_account_id,
         "transaction".merchant AS merchant,
         CASE WHEN "transaction" IS NOT NULL THEN coalesce("transaction".amount, 0) END AS amount,
         epoch_us("transaction"."time") AS time_us
  FROM msg
  WHERE (account IS NOT NULL OR "transaction" IS NOT NULL)
    AND NOT ("transaction" IS NOT NULL AND "transaction"."time" IS NULL)
), ev AS (
  SELECT *, coalesce(acct_id, txn_account_id) AS account_id,
         row_number() OVER (PARTITION BY coalesce(acct_id, txn_account_id)
                            ORDER BY ${key_order}) AS rn
  FROM flat
), tx AS (
  SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY rn) AS tn
  FROM ev WHERE has_txn
), win AS (
  SELECT account_id, tn, rn, time_us AS anchor_us, 1 AS pos FROM tx WHERE tn = 1
  UNION ALL
  SELECT t.account_id, t.tn, t.rn,
         CASE WHEN t.time_us < w.anchor_us + ${interval_us} THEN w.anchor_us ELSE t.time_us END,
         CASE WHEN t.time_us < w.anchor_us + ${interval_us} THEN w.pos + 1 ELSE 1 END
  FROM win w JOIN tx t ON t.account_id = w.account_id AND t.tn = w.tn + 1
), dbl AS (
  SELECT t.account_id, t.rn FROM tx t
  JOIN tx p ON p.account_id = t.account_id AND p.tn = t.tn - 1
  WHERE t.time_us < p.time_us + ${interval_us}
    AND t.amount = p.amount
    AND t.transaction_id = p.transaction_id
    AND t.txn_account_id = p.txn_account_id
    AND t.merchant IS NOT DISTINCT FROM p.merchant
), acct AS (
  SELECT account_id, rn, active_card, available_limit FROM ev WHERE has_account
  QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY rn) = 1
)
SELECT e.log_partition, e.log_offset, e.account_id,
       CASE WHEN e.has_account THEN e.active_card ELSE a.active_card END AS active_card,
       CASE WHEN e.has_account THEN e.available_limit ELSE a.available_limit END AS available_limit,
       list_filter([
         CASE WHEN e.has_account AND a.rn IS NOT NULL THEN 'ACCOUNT_ALREADY_INITIALIZED' END,
         CASE WHEN e.has_txn AND a.rn IS NULL THEN 'ACCOUNT_NOT_INITIALIZED' END,
         CASE WHEN e.has_txn AND NOT a.active_card THEN 'CARD_NOT_ACTIVE' END,
         CASE WHEN e.has_txn AND e.amount > a.available_limit THEN 'INSUFFICIENT_LIMIT' END,
         CASE WHEN w.pos > ${max_txns} THEN 'HIGH_FREQUENCY_SMALL_INTERVAL' END,
         CASE WHEN d.rn IS NOT NULL THEN 'DOUBLED_TRANSACTION' END], lambda x: x IS NOT NULL) AS violations
FROM ev e
LEFT JOIN acct a ON a.account_id = e.account_id AND a.rn < e.rn
LEFT JOIN win w ON w.account_id = e.account_id AND w.rn = e.rn
LEFT JOIN dbl d ON d.account_id = e.account_id AND d.rn = e.rn
