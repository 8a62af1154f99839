WITH cal AS (
  SELECT season, week, season_type, min(first_game_start) AS first_game_start, max(last_game_start) AS last_game_start
  FROM calendar_weeks WHERE season IS NOT NULL AND week IS NOT NULL GROUP BY season, week, season_type),
played AS (SELECT DISTINCT season, week, season_type FROM games WHERE season IS NOT NULL AND week IS NOT NULL),
u AS (
  SELECT coalesce(c.season, p.season) AS season, coalesce(c.week, p.week) AS week,
         CASE WHEN c.season IS NOT NULL THEN c.season_type ELSE p.season_type END AS season_type,
         c.first_game_start, c.last_game_start, p.season IS NOT NULL AS has_games
  FROM cal c FULL OUTER JOIN played p
    ON c.season = p.season AND c.week = p.week AND c.season_type = p.season_type)
SELECT md5(concat_ws('-', CAST(season AS VARCHAR), CAST(week AS VARCHAR), coalesce(season_type, '_null_'))) AS week_key,
       season, week, season_type, first_game_start, last_game_start, has_games,
       coalesce(season_type = 'postseason', false) AS is_postseason
FROM u
