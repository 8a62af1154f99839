WITH clean AS (SELECT *, coalesce((period = 2 AND abs(pos_score_diff_start) > 38) OR (period = 3 AND abs(pos_score_diff_start) > 28) OR (period = 4 AND abs(pos_score_diff_start) > 22), false) AS is_garbage_time FROM (SELECT DISTINCT * FROM plays WHERE game_id IS NOT NULL)), members AS (SELECT DISTINCT school AS member FROM team_seasons WHERE classification = 'fbs'), ratings AS (
  SELECT year AS season, team, conference, rating AS sp_rating, ranking AS sp_ranking, offense_rating,
         defense_rating, special_teams_rating, sos
  FROM (SELECT *, row_number() OVER (PARTITION BY year, team ORDER BY feed_fetched_at DESC NULLS LAST,
        rating DESC NULLS LAST, feed_pull_id DESC NULLS LAST, ranking DESC NULLS LAST) AS rn
        FROM sp_ratings WHERE year IS NOT NULL AND team IS NOT NULL)
  WHERE rn = 1 AND rating IS NOT NULL),
agg AS (
  SELECT game_id, pos_team AS offense, min(year) AS season, min(week) AS week, min(def_pos_team) AS defense,
         count(*) AS pass_attempts, count(*) FILTER (WHERE completion = 1) AS completions,
         count(*) FILTER (WHERE touchdown = 1) AS passing_tds, avg(EPA) AS pass_epa_per_attempt
  FROM clean WHERE NOT is_garbage_time AND pass_attempt = 1 AND pos_team IN (SELECT member FROM members)
  GROUP BY game_id, pos_team)
SELECT a.*, r.defense_rating AS opponent_defense_rating
FROM agg a LEFT JOIN ratings r ON r.season = a.season AND r.team = a.defense
