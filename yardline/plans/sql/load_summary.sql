SELECT source, max(fetched_at) AS last_loaded, CAST(sum(rows) AS BIGINT) AS total_rows, count(*) AS loads
FROM ingest_log GROUP BY source
