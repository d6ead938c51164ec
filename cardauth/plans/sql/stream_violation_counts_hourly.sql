-- Verdicts per UTC ingestion hour and code (NONE for empty).
WITH v AS (
  SELECT timezone('UTC', date_trunc('hour', timezone('UTC', m.ingested_at))) AS ingest_hour,
         v.violations
  FROM verdicts v JOIN messages m USING (log_partition, log_offset)
), codes AS (
  SELECT ingest_hour,
         unnest(CASE WHEN len(violations) > 0 THEN violations ELSE ['NONE'] END) AS code
  FROM v
)
SELECT ingest_hour, code, CAST(count(*) AS BIGINT) AS events
FROM codes
GROUP BY ingest_hour, code
