-- Merchant texts that become equal once white space is trimmed and
-- collapsed and case is folded.
WITH t AS (
  SELECT "transaction".merchant AS merchant
  FROM messages
  WHERE "transaction" IS NOT NULL
    AND "transaction"."time" IS NOT NULL
    AND "transaction".merchant IS NOT NULL
), n AS (
  SELECT merchant, lower(trim(regexp_replace(merchant, '\s+', ' ', 'g'))) AS normalized FROM t
)
SELECT normalized, list_sort(list(DISTINCT merchant)) AS variants,
       CAST(count(*) AS BIGINT) AS transactions
FROM n
GROUP BY normalized
HAVING count(DISTINCT merchant) >= 2
