SELECT 'accepted_values' AS "check", 'games' AS table_name, 'season_type' AS column_name, count(*) FILTER (WHERE season_type IS NOT NULL AND season_type NOT IN ('regular', 'postseason')) AS failures, CASE WHEN count(*) FILTER (WHERE season_type IS NOT NULL AND season_type NOT IN ('regular', 'postseason')) = 0 THEN 'pass' ELSE 'fail' END AS status FROM games
UNION ALL
SELECT 'accepted_values' AS "check", 'team_seasons' AS table_name, 'classification' AS column_name, count(*) FILTER (WHERE classification IS NOT NULL AND classification NOT IN ('fbs', 'fcs', 'ii', 'iii')) AS failures, CASE WHEN count(*) FILTER (WHERE classification IS NOT NULL AND classification NOT IN ('fbs', 'fcs', 'ii', 'iii')) = 0 THEN 'pass' ELSE 'fail' END AS status FROM team_seasons
UNION ALL
SELECT 'accepted_values' AS "check", 'plays' AS table_name, 'success' AS column_name, count(*) FILTER (WHERE success IS NOT NULL AND success NOT IN (0, 1)) AS failures, CASE WHEN count(*) FILTER (WHERE success IS NOT NULL AND success NOT IN (0, 1)) = 0 THEN 'pass' ELSE 'fail' END AS status FROM plays
UNION ALL
SELECT 'accepted_values' AS "check", 'plays' AS table_name, 'down' AS column_name, count(*) FILTER (WHERE down IS NOT NULL AND down NOT IN (1, 2, 3, 4)) AS failures, CASE WHEN count(*) FILTER (WHERE down IS NOT NULL AND down NOT IN (1, 2, 3, 4)) = 0 THEN 'pass' ELSE 'fail' END AS status FROM plays
