-- Verdicts and rejected verdicts per UTC ingestion date.
SELECT CAST(timezone('UTC', m.ingested_at) AS DATE) AS ingest_date,
       CAST(count(*) AS BIGINT) AS verdicts,
       CAST(count(*) FILTER (WHERE len(v.violations) > 0) AS BIGINT) AS rejected
FROM verdicts v JOIN messages m USING (log_partition, log_offset)
GROUP BY 1
