-- Per producer: distinct messages, extra copies, invalid and late messages.
WITH delivered AS (
  SELECT producer, count(*) AS n FROM auth_inputs GROUP BY producer
)
SELECT m.producer,
       CAST(count(*) AS BIGINT) AS messages,
       CAST(any_value(d.n) - count(*) AS BIGINT) AS copies,
       CAST(count(*) FILTER (WHERE (m.account IS NULL AND m."transaction" IS NULL)
                                OR (m."transaction" IS NOT NULL AND m."transaction"."time" IS NULL))
            AS BIGINT) AS invalid,
       CAST(count(*) FILTER (WHERE m."transaction"."time" IS NOT NULL
                                AND epoch_us(m.ingested_at) - epoch_us(m."transaction"."time") > 300000000)
            AS BIGINT) AS late
FROM messages m JOIN delivered d ON d.producer = m.producer
GROUP BY m.producer
