WITH r AS ((SELECT 'not_null' AS "check", 'games' AS table_name, 'id' AS column_name, count(*) FILTER (WHERE id IS NULL) AS failures, CASE WHEN count(*) FILTER (WHERE id IS NULL) = 0 THEN 'pass' ELSE 'fail' END AS status FROM games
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
SELECT 'not_null' AS "check", 'team_seasons' AS table_name, 'school' AS column_name, count(*) FILTER (WHERE school IS NULL) AS failures, CASE WHEN count(*) FILTER (WHERE school IS NULL) = 0 THEN 'pass' ELSE 'fail' END AS status FROM team_seasons)
UNION ALL
(SELECT 'unique' AS "check", 'games' AS table_name, 'id' AS column_name, (SELECT count(*) FROM (SELECT id FROM games WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)) AS failures, CASE WHEN (SELECT count(*) FROM (SELECT id FROM games WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)) = 0 THEN 'pass' ELSE 'fail' END AS status
UNION ALL
SELECT 'unique' AS "check", 'betting_lines' AS table_name, 'game_id,provider' AS column_name, (SELECT count(*) FROM (SELECT game_id, provider FROM betting_lines WHERE game_id IS NOT NULL AND provider IS NOT NULL GROUP BY game_id, provider HAVING count(*) > 1)) AS failures, CASE WHEN (SELECT count(*) FROM (SELECT game_id, provider FROM betting_lines WHERE game_id IS NOT NULL AND provider IS NOT NULL GROUP BY game_id, provider HAVING count(*) > 1)) = 0 THEN 'pass' ELSE 'fail' END AS status
UNION ALL
SELECT 'unique' AS "check", 'sp_ratings' AS table_name, 'year,team' AS column_name, (SELECT count(*) FROM (SELECT year, team FROM sp_ratings WHERE year IS NOT NULL AND team IS NOT NULL GROUP BY year, team HAVING count(*) > 1)) AS failures, CASE WHEN (SELECT count(*) FROM (SELECT year, team FROM sp_ratings WHERE year IS NOT NULL AND team IS NOT NULL GROUP BY year, team HAVING count(*) > 1)) = 0 THEN 'pass' ELSE 'fail' END AS status
UNION ALL
SELECT 'unique' AS "check", 'team_seasons' AS table_name, 'team_id,feed_season' AS column_name, (SELECT count(*) FROM (SELECT team_id, feed_season FROM team_seasons WHERE team_id IS NOT NULL AND feed_season IS NOT NULL GROUP BY team_id, feed_season HAVING count(*) > 1)) AS failures, CASE WHEN (SELECT count(*) FROM (SELECT team_id, feed_season FROM team_seasons WHERE team_id IS NOT NULL AND feed_season IS NOT NULL GROUP BY team_id, feed_season HAVING count(*) > 1)) = 0 THEN 'pass' ELSE 'fail' END AS status
UNION ALL
SELECT 'unique' AS "check", 'calendar_weeks' AS table_name, 'season,week,season_type' AS column_name, (SELECT count(*) FROM (SELECT season, week, season_type FROM calendar_weeks WHERE season IS NOT NULL AND week IS NOT NULL AND season_type IS NOT NULL GROUP BY season, week, season_type HAVING count(*) > 1)) AS failures, CASE WHEN (SELECT count(*) FROM (SELECT season, week, season_type FROM calendar_weeks WHERE season IS NOT NULL AND week IS NOT NULL AND season_type IS NOT NULL GROUP BY season, week, season_type HAVING count(*) > 1)) = 0 THEN 'pass' ELSE 'fail' END AS status)
UNION ALL
(SELECT 'accepted_values' AS "check", 'games' AS table_name, 'season_type' AS column_name, count(*) FILTER (WHERE season_type IS NOT NULL AND season_type NOT IN ('regular', 'postseason')) AS failures, CASE WHEN count(*) FILTER (WHERE season_type IS NOT NULL AND season_type NOT IN ('regular', 'postseason')) = 0 THEN 'pass' ELSE 'fail' END AS status FROM games
UNION ALL
SELECT 'accepted_values' AS "check", 'team_seasons' AS table_name, 'classification' AS column_name, count(*) FILTER (WHERE classification IS NOT NULL AND classification NOT IN ('fbs', 'fcs', 'ii', 'iii')) AS failures, CASE WHEN count(*) FILTER (WHERE classification IS NOT NULL AND classification NOT IN ('fbs', 'fcs', 'ii', 'iii')) = 0 THEN 'pass' ELSE 'fail' END AS status FROM team_seasons
UNION ALL
SELECT 'accepted_values' AS "check", 'plays' AS table_name, 'success' AS column_name, count(*) FILTER (WHERE success IS NOT NULL AND success NOT IN (0, 1)) AS failures, CASE WHEN count(*) FILTER (WHERE success IS NOT NULL AND success NOT IN (0, 1)) = 0 THEN 'pass' ELSE 'fail' END AS status FROM plays
UNION ALL
SELECT 'accepted_values' AS "check", 'plays' AS table_name, 'down' AS column_name, count(*) FILTER (WHERE down IS NOT NULL AND down NOT IN (1, 2, 3, 4)) AS failures, CASE WHEN count(*) FILTER (WHERE down IS NOT NULL AND down NOT IN (1, 2, 3, 4)) = 0 THEN 'pass' ELSE 'fail' END AS status FROM plays)
UNION ALL
(SELECT 'range' AS "check", 'games' AS table_name, 'season' AS column_name, count(*) FILTER (WHERE season IS NOT NULL AND (season < 2023 OR season > 2025)) AS failures, CASE WHEN count(*) FILTER (WHERE season IS NOT NULL AND (season < 2023 OR season > 2025)) = 0 THEN 'pass' ELSE 'fail' END AS status FROM games
UNION ALL
SELECT 'range' AS "check", 'games' AS table_name, 'home_points' AS column_name, count(*) FILTER (WHERE home_points IS NOT NULL AND (home_points < 0)) AS failures, CASE WHEN count(*) FILTER (WHERE home_points IS NOT NULL AND (home_points < 0)) = 0 THEN 'pass' ELSE 'fail' END AS status FROM games
UNION ALL
SELECT 'range' AS "check", 'plays' AS table_name, 'year' AS column_name, count(*) FILTER (WHERE year IS NOT NULL AND (year < 2023 OR year > 2025)) AS failures, CASE WHEN count(*) FILTER (WHERE year IS NOT NULL AND (year < 2023 OR year > 2025)) = 0 THEN 'pass' ELSE 'fail' END AS status FROM plays
UNION ALL
SELECT 'range' AS "check", 'plays' AS table_name, 'yards_to_goal' AS column_name, count(*) FILTER (WHERE yards_to_goal IS NOT NULL AND (yards_to_goal < 0 OR yards_to_goal > 100)) AS failures, CASE WHEN count(*) FILTER (WHERE yards_to_goal IS NOT NULL AND (yards_to_goal < 0 OR yards_to_goal > 100)) = 0 THEN 'pass' ELSE 'fail' END AS status FROM plays
UNION ALL
SELECT 'range' AS "check", 'sp_ratings' AS table_name, 'year' AS column_name, count(*) FILTER (WHERE year IS NOT NULL AND (year < 2023 OR year > 2025)) AS failures, CASE WHEN count(*) FILTER (WHERE year IS NOT NULL AND (year < 2023 OR year > 2025)) = 0 THEN 'pass' ELSE 'fail' END AS status FROM sp_ratings)
UNION ALL
(SELECT 'relationship' AS "check", 'plays' AS table_name, 'game_id' AS column_name, count(*) FILTER (WHERE game_id IS NOT NULL AND game_id NOT IN (SELECT id FROM games WHERE id IS NOT NULL)) AS failures, CASE WHEN count(*) FILTER (WHERE game_id IS NOT NULL AND game_id NOT IN (SELECT id FROM games WHERE id IS NOT NULL)) = 0 THEN 'pass' ELSE 'fail' END AS status FROM plays
UNION ALL
SELECT 'relationship' AS "check", 'betting_lines' AS table_name, 'game_id' AS column_name, count(*) FILTER (WHERE game_id IS NOT NULL AND game_id NOT IN (SELECT id FROM games WHERE id IS NOT NULL)) AS failures, CASE WHEN count(*) FILTER (WHERE game_id IS NOT NULL AND game_id NOT IN (SELECT id FROM games WHERE id IS NOT NULL)) = 0 THEN 'pass' ELSE 'fail' END AS status FROM betting_lines
UNION ALL
SELECT 'relationship' AS "check", 'games' AS table_name, 'home_id' AS column_name, count(*) FILTER (WHERE home_id IS NOT NULL AND home_id NOT IN (SELECT team_id FROM team_seasons WHERE team_id IS NOT NULL)) AS failures, CASE WHEN count(*) FILTER (WHERE home_id IS NOT NULL AND home_id NOT IN (SELECT team_id FROM team_seasons WHERE team_id IS NOT NULL)) = 0 THEN 'pass' ELSE 'fail' END AS status FROM games
UNION ALL
SELECT 'relationship' AS "check", 'games' AS table_name, 'away_id' AS column_name, count(*) FILTER (WHERE away_id IS NOT NULL AND away_id NOT IN (SELECT team_id FROM team_seasons WHERE team_id IS NOT NULL)) AS failures, CASE WHEN count(*) FILTER (WHERE away_id IS NOT NULL AND away_id NOT IN (SELECT team_id FROM team_seasons WHERE team_id IS NOT NULL)) = 0 THEN 'pass' ELSE 'fail' END AS status FROM games)
UNION ALL
(SELECT 'row_count' AS "check", 'plays' AS table_name, CAST(NULL AS VARCHAR) AS column_name, CAST(CASE WHEN count(*) BETWEEN 1 AND 1000000000000 THEN 0 ELSE 1 END AS BIGINT) AS failures, CASE WHEN CAST(CASE WHEN count(*) BETWEEN 1 AND 1000000000000 THEN 0 ELSE 1 END AS BIGINT) = 0 THEN 'pass' ELSE 'fail' END AS status FROM plays
UNION ALL
SELECT 'row_count' AS "check", 'games' AS table_name, CAST(NULL AS VARCHAR) AS column_name, CAST(CASE WHEN count(*) BETWEEN 1 AND 1000000000 THEN 0 ELSE 1 END AS BIGINT) AS failures, CASE WHEN CAST(CASE WHEN count(*) BETWEEN 1 AND 1000000000 THEN 0 ELSE 1 END AS BIGINT) = 0 THEN 'pass' ELSE 'fail' END AS status FROM games))
SELECT status, count(*) AS checks FROM r GROUP BY status
UNION ALL
SELECT 'failed_total', count(*) FILTER (WHERE status IN ('fail', 'error')) FROM r
