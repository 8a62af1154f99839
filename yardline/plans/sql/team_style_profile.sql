WITH clean AS (SELECT *, coalesce((period = 2 AND abs(pos_score_diff_start) > 38) OR (period = 3 AND abs(pos_score_diff_start) > 28) OR (period = 4 AND abs(pos_score_diff_start) > 22), false) AS is_garbage_time FROM (SELECT DISTINCT * FROM plays WHERE game_id IS NOT NULL)), members AS (SELECT DISTINCT school AS member FROM team_seasons WHERE classification = 'fbs'),
e AS (SELECT * FROM clean WHERE NOT is_garbage_time AND (rush = 1 OR pass_attempt = 1) AND EPA IS NOT NULL),
roles AS (
  SELECT year AS season, game_id, pos_team AS team, true AS off, EPA AS epa, coalesce(success = 1, false) AS ok, rush = 1 AS is_rush FROM e
  UNION ALL
  SELECT year, game_id, def_pos_team, false, EPA, coalesce(success = 1, false), rush = 1 FROM e),
agg AS (
  SELECT team, season, count(DISTINCT game_id) FILTER (WHERE off) AS games, count(*) FILTER (WHERE off) AS n_off,
         avg(epa) FILTER (WHERE off) AS off_epa_play, count(*) FILTER (WHERE off AND ok) AS ok_off,
         avg(epa) FILTER (WHERE off AND ok) AS off_explosiveness, count(*) FILTER (WHERE off AND is_rush) AS rush_off,
         avg(epa) FILTER (WHERE NOT off) AS def_epa_play, count(*) FILTER (WHERE NOT off) AS n_def,
         count(*) FILTER (WHERE NOT off AND ok) AS ok_def
  FROM roles WHERE team IN (SELECT member FROM members) GROUP BY team, season)
SELECT team, season, games, off_epa_play, CAST(ok_off AS DOUBLE) / nullif(n_off, 0) AS off_success_rate,
       off_explosiveness, CAST(rush_off AS DOUBLE) / nullif(n_off, 0) AS rush_rate,
       CAST(n_off AS DOUBLE) / nullif(games, 0) AS off_pace, def_epa_play,
       CAST(ok_def AS DOUBLE) / nullif(n_def, 0) AS def_success_rate
FROM agg WHERE games >= 8
