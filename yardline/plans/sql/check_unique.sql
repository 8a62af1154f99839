SELECT 'unique' AS "check", 'games' AS table_name, 'id' AS column_name, (SELECT count(*) FROM (SELECT id FROM games WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)) AS failures, CASE WHEN (SELECT count(*) FROM (SELECT id FROM games WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)) = 0 THEN 'pass' ELSE 'fail' END AS status
UNION ALL
SELECT 'unique' AS "check", 'betting_lines' AS table_name, 'game_id,provider' AS column_name, (SELECT count(*) FROM (SELECT game_id, provider FROM betting_lines WHERE game_id IS NOT NULL AND provider IS NOT NULL GROUP BY game_id, provider HAVING count(*) > 1)) AS failures, CASE WHEN (SELECT count(*) FROM (SELECT game_id, provider FROM betting_lines WHERE game_id IS NOT NULL AND provider IS NOT NULL GROUP BY game_id, provider HAVING count(*) > 1)) = 0 THEN 'pass' ELSE 'fail' END AS status
UNION ALL
SELECT 'unique' AS "check", 'sp_ratings' AS table_name, 'year,team' AS column_name, (SELECT count(*) FROM (SELECT year, team FROM sp_ratings WHERE year IS NOT NULL AND team IS NOT NULL GROUP BY year, team HAVING count(*) > 1)) AS failures, CASE WHEN (SELECT count(*) FROM (SELECT year, team FROM sp_ratings WHERE year IS NOT NULL AND team IS NOT NULL GROUP BY year, team HAVING count(*) > 1)) = 0 THEN 'pass' ELSE 'fail' END AS status
UNION ALL
SELECT 'unique' AS "check", 'team_seasons' AS table_name, 'team_id,feed_season' AS column_name, (SELECT count(*) FROM (SELECT team_id, feed_season FROM team_seasons WHERE team_id IS NOT NULL AND feed_season IS NOT NULL GROUP BY team_id, feed_season HAVING count(*) > 1)) AS failures, CASE WHEN (SELECT count(*) FROM (SELECT team_id, feed_season FROM team_seasons WHERE team_id IS NOT NULL AND feed_season IS NOT NULL GROUP BY team_id, feed_season HAVING count(*) > 1)) = 0 THEN 'pass' ELSE 'fail' END AS status
UNION ALL
SELECT 'unique' AS "check", 'calendar_weeks' AS table_name, 'season,week,season_type' AS column_name, (SELECT count(*) FROM (SELECT season, week, season_type FROM calendar_weeks WHERE season IS NOT NULL AND week IS NOT NULL AND season_type IS NOT NULL GROUP BY season, week, season_type HAVING count(*) > 1)) AS failures, CASE WHEN (SELECT count(*) FROM (SELECT season, week, season_type FROM calendar_weeks WHERE season IS NOT NULL AND week IS NOT NULL AND season_type IS NOT NULL GROUP BY season, week, season_type HAVING count(*) > 1)) = 0 THEN 'pass' ELSE 'fail' END AS status
