SELECT 'row_count' AS "check", 'plays' AS table_name, CAST(NULL AS VARCHAR) AS column_name, CAST(CASE WHEN count(*) BETWEEN 1 AND 1000000000000 THEN 0 ELSE 1 END AS BIGINT) AS failures, CASE WHEN CAST(CASE WHEN count(*) BETWEEN 1 AND 1000000000000 THEN 0 ELSE 1 END AS BIGINT) = 0 THEN 'pass' ELSE 'fail' END AS status FROM plays
UNION ALL
SELECT 'row_count' AS "check", 'games' AS table_name, CAST(NULL AS VARCHAR) AS column_name, CAST(CASE WHEN count(*) BETWEEN 1 AND 1000000000 THEN 0 ELSE 1 END AS BIGINT) AS failures, CASE WHEN CAST(CASE WHEN count(*) BETWEEN 1 AND 1000000000 THEN 0 ELSE 1 END AS BIGINT) = 0 THEN 'pass' ELSE 'fail' END AS status FROM games
