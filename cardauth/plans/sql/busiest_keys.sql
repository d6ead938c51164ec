-- The 20 routing keys with the most distinct messages, and their share.
WITH keyed AS (
  SELECT CASE WHEN account IS NOT NULL THEN coalesce(account.account_id, 'default-account-id')
              ELSE coalesce("transaction".account_id, 'default-account-id') END AS account_id
  FROM messages
  WHERE account IS NOT NULL OR "transaction" IS NOT NULL
), per_key AS (
  SELECT account_id, count(*) AS n FROM keyed GROUP BY account_id
), ranked AS (
  SELECT CAST(row_number() OVER (ORDER BY n DESC, account_id) AS INTEGER) AS rank,
         account_id, CAST(n AS BIGINT) AS messages,
         CAST(n AS DOUBLE) / (SELECT count(*) FROM keyed) AS share
  FROM per_key
)
SELECT * FROM ranked WHERE rank <= 20
