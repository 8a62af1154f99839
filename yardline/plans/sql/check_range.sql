SELECT 'range' AS "check", 'games' AS table_name, 'season' AS column_name, count(*) FILTER (WHERE season IS NOT NULL AND (season < 2023 OR season > 2025)) AS failures, CASE WHEN count(*) FILTER (WHERE season IS NOT NULL AND (season < 2023 OR season > 2025)) = 0 THEN 'pass' ELSE 'fail' END AS status FROM games
UNION ALL
SELECT 'range' AS "check", 'games' AS table_name, 'home_points' AS column_name, count(*) FILTER (WHERE home_points IS NOT NULL AND (home_points < 0)) AS failures, CASE WHEN count(*) FILTER (WHERE home_points IS NOT NULL AND (home_points < 0)) = 0 THEN 'pass' ELSE 'fail' END AS status FROM games
UNION ALL
SELECT 'range' AS "check", 'plays' AS table_name, 'year' AS column_name, count(*) FILTER (WHERE year IS NOT NULL AND (year < 2023 OR year > 2025)) AS failures, CASE WHEN count(*) FILTER (WHERE year IS NOT NULL AND (year < 2023 OR year > 2025)) = 0 THEN 'pass' ELSE 'fail' END AS status FROM plays
UNION ALL
SELECT 'range' AS "check", 'plays' AS table_name, 'yards_to_goal' AS column_name, count(*) FILTER (WHERE yards_to_goal IS NOT NULL AND (yards_to_goal < 0 OR yards_to_goal > 100)) AS failures, CASE WHEN count(*) FILTER (WHERE yards_to_goal IS NOT NULL AND (yards_to_goal < 0 OR yards_to_goal > 100)) = 0 THEN 'pass' ELSE 'fail' END AS status FROM plays
UNION ALL
SELECT 'range' AS "check", 'sp_ratings' AS table_name, 'year' AS column_name, count(*) FILTER (WHERE year IS NOT NULL AND (year < 2023 OR year > 2025)) AS failures, CASE WHEN count(*) FILTER (WHERE year IS NOT NULL AND (year < 2023 OR year > 2025)) = 0 THEN 'pass' ELSE 'fail' END AS status FROM sp_ratings
