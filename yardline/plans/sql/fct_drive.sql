WITH used AS (
  SELECT *, (CASE WHEN period > 2 THEN 1 ELSE 0 END) + (CASE WHEN period > 4 THEN 1 ELSE 0 END) AS part
  FROM (SELECT DISTINCT * FROM plays WHERE game_id IS NOT NULL) AS p
  WHERE rush = 1 OR pass = 1),
marked AS (
  SELECT *, CASE WHEN row_number() OVER g > 1 AND pos_team IS NOT DISTINCT FROM lag(pos_team) OVER g
                  AND part = lag(part) OVER g THEN 0 ELSE 1 END AS starts
  FROM used
  WINDOW g AS (PARTITION BY game_id ORDER BY game_play_number NULLS FIRST, id_play NULLS FIRST,
                                             pos_team NULLS FIRST, period NULLS FIRST)),
numbered AS (
  SELECT *, CAST(sum(starts) OVER (PARTITION BY game_id
                 ORDER BY game_play_number NULLS FIRST, id_play NULLS FIRST, pos_team NULLS FIRST, period NULLS FIRST
                 ROWS UNBOUNDED PRECEDING) AS INTEGER) AS drive_number
  FROM marked),
placed AS (
  SELECT *, rank() OVER (PARTITION BY game_id, drive_number
                         ORDER BY game_play_number NULLS FIRST, id_play NULLS FIRST) AS place
  FROM numbered)
SELECT game_id, drive_number, min(pos_team) AS offense, min(period) AS first_period,
       max(yards_to_goal) FILTER (WHERE place = 1) AS start_yards_to_goal, count(*) AS plays,
       CAST(sum(yards_gained) AS BIGINT) AS yards, sum(EPA) AS epa_total,
       bool_or(coalesce(rush_td = 1, false) OR coalesce(pass_td = 1, false)) AS touchdown
FROM placed GROUP BY game_id, drive_number
