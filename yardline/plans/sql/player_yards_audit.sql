WITH clean AS (SELECT DISTINCT * FROM plays WHERE game_id IS NOT NULL),
named AS (
  SELECT year AS season, pos_team AS team, 'rushing' AS category, rusher_player_name AS name, yards_gained FROM clean WHERE rush = 1
  UNION ALL
  SELECT year, pos_team, 'passing', passer_player_name, yards_gained FROM clean WHERE completion = 1
  UNION ALL
  SELECT year, pos_team, 'receiving', receiver_player_name, yards_gained FROM clean WHERE completion = 1),
played AS (
  SELECT season, team, category, player, CAST(sum(coalesce(yards_gained, 0)) AS BIGINT) AS played_yards
  FROM (SELECT *, lower(regexp_replace(name, '^\s+|\s+$', '', 'g')) AS player FROM named) WHERE player != '' GROUP BY ALL),
stats AS (
  SELECT season, team, category, lower(regexp_replace(player, '^\s+|\s+$', '', 'g')) AS name, replace(stat, ',', '') AS yards
  FROM player_stats WHERE stat_type = 'YDS' AND category IN ('rushing', 'passing', 'receiving')),
served AS (
  SELECT season, team, category, name AS player, max(CAST(yards AS BIGINT)) AS served_yards
  FROM (FROM stats WHERE name != '' AND regexp_matches(yards, '^[+-]?[0-9]+$')) GROUP BY ALL)
SELECT season, team, category, player, played_yards, served_yards,
       CASE WHEN served_yards IS NULL THEN 'plays_only' WHEN played_yards IS NULL THEN 'stats_only'
            WHEN played_yards = served_yards THEN 'match' ELSE 'differs' END AS status
FROM played FULL JOIN served USING (season, team, category, player)
