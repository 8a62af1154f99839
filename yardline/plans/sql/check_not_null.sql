SELECT 'not_null' AS "check", 'games' AS table_name, 'id' AS column_name, count(*) FILTER (WHERE id IS NULL) AS failures, CASE WHEN count(*) FILTER (WHERE id IS NULL) = 0 THEN 'pass' ELSE 'fail' END AS status FROM games
UNION ALL
SELECT 'not_null' AS "check", 'games' AS table_name, 'season' AS column_name, count(*) FILTER (WHERE season IS NULL) AS failures, CASE WHEN count(*) FILTER (WHERE season IS NULL) = 0 THEN 'pass' ELSE 'fail' END AS status FROM games
UNION ALL
SELECT 'not_null' AS "check", 'games' AS table_name, 'home_id' AS column_name, count(*) FILTER (WHERE home_id IS NULL) AS failures, CASE WHEN count(*) FILTER (WHERE home_id IS NULL) = 0 THEN 'pass' ELSE 'fail' END AS status FROM games
UNION ALL
SELECT 'not_null' AS "check", 'games' AS table_name, 'away_id' AS column_name, count(*) FILTER (WHERE away_id IS NULL) AS failures, CASE WHEN count(*) FILTER (WHERE away_id IS NULL) = 0 THEN 'pass' ELSE 'fail' END AS status FROM games
UNION ALL
SELECT 'not_null' AS "check", 'plays' AS table_name, 'game_id' AS column_name, count(*) FILTER (WHERE game_id IS NULL) AS failures, CASE WHEN count(*) FILTER (WHERE game_id IS NULL) = 0 THEN 'pass' ELSE 'fail' END AS status FROM plays
UNION ALL
SELECT 'not_null' AS "check", 'plays' AS table_name, 'year' AS column_name, count(*) FILTER (WHERE year IS NULL) AS failures, CASE WHEN count(*) FILTER (WHERE year IS NULL) = 0 THEN 'pass' ELSE 'fail' END AS status FROM plays
UNION ALL
SELECT 'not_null' AS "check", 'plays' AS table_name, 'game_play_number' AS column_name, count(*) FILTER (WHERE game_play_number IS NULL) AS failures, CASE WHEN count(*) FILTER (WHERE game_play_number IS NULL) = 0 THEN 'pass' ELSE 'fail' END AS status FROM plays
UNION ALL
SELECT 'not_null' AS "check", 'betting_lines' AS table_name, 'game_id' AS column_name, count(*) FILTER (WHERE game_id IS NULL) AS failures, CASE WHEN count(*) FILTER (WHERE game_id IS NULL) = 0 THEN 'pass' ELSE 'fail' END AS status FROM betting_lines
UNION ALL
SELECT 'not_null' AS "check", 'betting_lines' AS table_name, 'provider' AS column_name, count(*) FILTER (WHERE provider IS NULL) AS failures, CASE WHEN count(*) FILTER (WHERE provider IS NULL) = 0 THEN 'pass' ELSE 'fail' END AS status FROM betting_lines
UNION ALL
SELECT 'not_null' AS "check", 'sp_ratings' AS table_name, 'year' AS column_name, count(*) FILTER (WHERE year IS NULL) AS failures, CASE WHEN count(*) FILTER (WHERE year IS NULL) = 0 THEN 'pass' ELSE 'fail' END AS status FROM sp_ratings
UNION ALL
SELECT 'not_null' AS "check", 'sp_ratings' AS table_name, 'team' AS column_name, count(*) FILTER (WHERE team IS NULL) AS failures, CASE WHEN count(*) FILTER (WHERE team IS NULL) = 0 THEN 'pass' ELSE 'fail' END AS status FROM sp_ratings
UNION ALL
SELECT 'not_null' AS "check", 'sp_ratings' AS table_name, 'rating' AS column_name, count(*) FILTER (WHERE rating IS NULL) AS failures, CASE WHEN count(*) FILTER (WHERE rating IS NULL) = 0 THEN 'pass' ELSE 'fail' END AS status FROM sp_ratings
UNION ALL
SELECT 'not_null' AS "check", 'team_seasons' AS table_name, 'team_id' AS column_name, count(*) FILTER (WHERE team_id IS NULL) AS failures, CASE WHEN count(*) FILTER (WHERE team_id IS NULL) = 0 THEN 'pass' ELSE 'fail' END AS status FROM team_seasons
UNION ALL
SELECT 'not_null' AS "check", 'team_seasons' AS table_name, 'feed_season' AS column_name, count(*) FILTER (WHERE feed_season IS NULL) AS failures, CASE WHEN count(*) FILTER (WHERE feed_season IS NULL) = 0 THEN 'pass' ELSE 'fail' END AS status FROM team_seasons
UNION ALL
SELECT 'not_null' AS "check", 'team_seasons' AS table_name, 'school' AS column_name, count(*) FILTER (WHERE school IS NULL) AS failures, CASE WHEN count(*) FILTER (WHERE school IS NULL) = 0 THEN 'pass' ELSE 'fail' END AS status FROM team_seasons
