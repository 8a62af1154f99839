WITH ids AS (SELECT DISTINCT id FROM games WHERE id IS NOT NULL),
checked AS (
  SELECT 'games' AS table_name, CASE WHEN id IS NULL THEN 'null_key'
         WHEN row_number() OVER (PARTITION BY id) > 1 THEN 'repeated_key' ELSE 'accepted' END AS reason FROM games
  UNION ALL
  SELECT 'betting_lines', CASE WHEN game_id IS NULL OR provider IS NULL THEN 'null_key'
         WHEN game_id NOT IN (FROM ids) THEN 'orphan'
         WHEN row_number() OVER (PARTITION BY game_id, provider) > 1 THEN 'repeated_key' ELSE 'accepted' END FROM betting_lines
  UNION ALL
  SELECT 'sp_ratings', CASE WHEN year IS NULL OR team IS NULL THEN 'null_key'
         WHEN row_number() OVER (PARTITION BY year, team) > 1 THEN 'repeated_key' ELSE 'accepted' END FROM sp_ratings
  UNION ALL
  SELECT 'team_seasons', CASE WHEN team_id IS NULL OR feed_season IS NULL THEN 'null_key'
         WHEN row_number() OVER (PARTITION BY team_id, feed_season) > 1 THEN 'repeated_key' ELSE 'accepted' END FROM team_seasons
  UNION ALL
  SELECT 'plays', CASE WHEN game_id IS NULL OR year IS NULL OR game_play_number IS NULL THEN 'null_key'
         WHEN game_id NOT IN (FROM ids) THEN 'orphan'
         WHEN row_number() OVER (PARTITION BY plays) > 1 THEN 'repeated_key' ELSE 'accepted' END FROM plays)
SELECT table_name, reason, count(*) AS rows FROM checked GROUP BY ALL
