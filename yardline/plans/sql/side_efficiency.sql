WITH clean AS (SELECT *, coalesce((period = 2 AND abs(pos_score_diff_start) > 38) OR (period = 3 AND abs(pos_score_diff_start) > 28) OR (period = 4 AND abs(pos_score_diff_start) > 22), false) AS is_garbage_time FROM (SELECT DISTINCT * FROM plays WHERE game_id IS NOT NULL)),
elig AS (SELECT * FROM clean WHERE NOT is_garbage_time AND (rush = 1 OR pass = 1) AND EPA IS NOT NULL),
roles AS (
  SELECT game_id, pos_team AS team, true AS off, EPA AS epa, coalesce(success = 1, false) AS ok FROM elig
  UNION ALL
  SELECT game_id, def_pos_team, false, EPA, coalesce(success = 1, false) FROM elig),
eff AS (
  SELECT game_id, team,
    count(*) FILTER (WHERE off) AS off_plays,
    sum(epa) FILTER (WHERE off) AS off_epa_total,
    avg(epa) FILTER (WHERE off) AS off_epa_per_play,
    CAST(count(*) FILTER (WHERE off AND ok) AS DOUBLE) / nullif(count(*) FILTER (WHERE off), 0) AS off_success_rate,
    count(*) FILTER (WHERE NOT off) AS def_plays,
    avg(epa) FILTER (WHERE NOT off) AS def_epa_per_play,
    CAST(count(*) FILTER (WHERE NOT off AND ok) AS DOUBLE) / nullif(count(*) FILTER (WHERE NOT off), 0) AS def_success_rate
  FROM roles GROUP BY game_id, team)
SELECT * FROM eff
