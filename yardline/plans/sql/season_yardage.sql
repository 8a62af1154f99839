WITH clean AS (SELECT *, coalesce((period = 2 AND abs(pos_score_diff_start) > 38) OR (period = 3 AND abs(pos_score_diff_start) > 28) OR (period = 4 AND abs(pos_score_diff_start) > 22), false) AS is_garbage_time FROM (SELECT DISTINCT * FROM plays WHERE game_id IS NOT NULL)),
roles AS (
  SELECT year AS season, game_id, pos_team AS team, true AS off, yards_gained AS yards,
         NOT is_garbage_time AND (rush = 1 OR pass = 1) AS scrim FROM clean
  UNION ALL
  SELECT year, game_id, def_pos_team, false, yards_gained,
         NOT is_garbage_time AND (rush = 1 OR pass = 1) FROM clean),
agg AS (
  SELECT team, season, count(DISTINCT game_id) FILTER (WHERE off) AS games,
         CAST(sum(yards) FILTER (WHERE off) AS BIGINT) AS yards_for,
         CAST(sum(yards) FILTER (WHERE NOT off) AS BIGINT) AS yards_allowed,
         count(*) FILTER (WHERE off AND scrim) AS n_scrim,
         count(*) FILTER (WHERE off AND scrim AND yards >= 15) AS n_big
  FROM roles GROUP BY team, season)
SELECT team, season, games, yards_for, yards_allowed, CAST(yards_for AS DOUBLE) / nullif(games, 0) AS yards_per_game,
       CAST(n_big AS DOUBLE) / nullif(n_scrim, 0) AS big_play_rate
FROM agg
