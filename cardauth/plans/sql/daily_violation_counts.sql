-- Verdicts per UTC ingestion date and code (NONE for empty), with the share
-- of that date's verdicts.
WITH v AS (
  SELECT CAST(timezone('UTC', m.ingested_at) AS DATE) AS ingest_date, v.violations
  FROM verdicts v JOIN messages m USING (log_partition, log_offset)
), codes AS (
  SELECT ingest_date,
         unnest(CASE WHEN len(violations) > 0 THEN violations ELSE ['NONE'] END) AS code
  FROM v
), totals AS (
  SELECT ingest_date, count(*) AS n FROM v GROUP BY ingest_date
)
SELECT c.ingest_date, c.code, CAST(count(*) AS BIGINT) AS events,
       CAST(count(*) AS DOUBLE) / t.n AS share
FROM codes c JOIN totals t USING (ingest_date)
GROUP BY c.ingest_date, c.code, t.n
