SELECT 'relationship' AS "check", 'plays' AS table_name, 'game_id' AS column_name, count(*) FILTER (WHERE game_id IS NOT NULL AND game_id NOT IN (SELECT id FROM games WHERE id IS NOT NULL)) AS failures, CASE WHEN count(*) FILTER (WHERE game_id IS NOT NULL AND game_id NOT IN (SELECT id FROM games WHERE id IS NOT NULL)) = 0 THEN 'pass' ELSE 'fail' END AS status FROM plays
UNION ALL
SELECT 'relationship' AS "check", 'betting_lines' AS table_name, 'game_id' AS column_name, count(*) FILTER (WHERE game_id IS NOT NULL AND game_id NOT IN (SELECT id FROM games WHERE id IS NOT NULL)) AS failures, CASE WHEN count(*) FILTER (WHERE game_id IS NOT NULL AND game_id NOT IN (SELECT id FROM games WHERE id IS NOT NULL)) = 0 THEN 'pass' ELSE 'fail' END AS status FROM betting_lines
UNION ALL
SELECT 'relationship' AS "check", 'games' AS table_name, 'home_id' AS column_name, count(*) FILTER (WHERE home_id IS NOT NULL AND home_id NOT IN (SELECT team_id FROM team_seasons WHERE team_id IS NOT NULL)) AS failures, CASE WHEN count(*) FILTER (WHERE home_id IS NOT NULL AND home_id NOT IN (SELECT team_id FROM team_seasons WHERE team_id IS NOT NULL)) = 0 THEN 'pass' ELSE 'fail' END AS status FROM games
UNION ALL
SELECT 'relationship' AS "check", 'games' AS table_name, 'away_id' AS column_name, count(*) FILTER (WHERE away_id IS NOT NULL AND away_id NOT IN (SELECT team_id FROM team_seasons WHERE team_id IS NOT NULL)) AS failures, CASE WHEN count(*) FILTER (WHERE away_id IS NOT NULL AND away_id NOT IN (SELECT team_id FROM team_seasons WHERE team_id IS NOT NULL)) = 0 THEN 'pass' ELSE 'fail' END AS status FROM games
