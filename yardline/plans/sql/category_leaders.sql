WITH s AS (
  SELECT *, coalesce(TRY_CAST(replace(trim(stat), ',', '') AS BIGINT), 0) AS v
  FROM player_stats WHERE season = (SELECT max(season) FROM player_stats)),
pp AS (
  SELECT team, category, player, coalesce(max(v) FILTER (WHERE stat_type = 'YDS'), 0) AS yards,
         coalesce(max(v) FILTER (WHERE stat_type = 'TD'), 0) AS touchdowns
  FROM s GROUP BY team, category, player),
r AS (SELECT *, row_number() OVER (PARTITION BY team, category ORDER BY yards DESC, player) AS rn FROM pp)
SELECT team, category, player AS leader, yards, touchdowns FROM r WHERE rn = 1
