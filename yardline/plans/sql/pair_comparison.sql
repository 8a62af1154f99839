WITH ratings AS (
  SELECT year AS season, team, rating AS sp_rating, offense_rating, defense_rating
  FROM sp_ratings WHERE year IS NOT NULL AND team IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY year, team ORDER BY feed_fetched_at DESC NULLS LAST,
          rating DESC NULLS LAST, feed_pull_id DESC NULLS LAST, ranking DESC NULLS LAST) = 1),
settled AS (SELECT * FROM games WHERE completed AND home_points IS NOT NULL AND away_points IS NOT NULL),
sides AS (
  SELECT season, home_team AS team, home_points AS points_for, away_points AS points_against FROM settled
  UNION ALL
  SELECT season, away_team, away_points, home_points FROM settled),
scoring AS (
  SELECT season, team, avg(points_for) AS points_for_avg, avg(points_against) AS points_against_avg FROM sides GROUP BY ALL),
profile AS (
  SELECT team, unnest([
           {'metric': 'sp_rating', 'value': sp_rating, 'high': true},
           {'metric': 'offense_rating', 'value': offense_rating, 'high': true},
           {'metric': 'points_for_avg', 'value': points_for_avg, 'high': true},
           {'metric': 'defense_rating', 'value': defense_rating, 'high': false},
           {'metric': 'points_against_avg', 'value': points_against_avg, 'high': false}], recursive := true)
  FROM ratings JOIN scoring USING (season, team)
  WHERE sp_rating IS NOT NULL AND season = (SELECT max(season) FROM ratings WHERE sp_rating IS NOT NULL))
SELECT a.team AS team_a, b.team AS team_b, metric, a.value AS value_a, b.value AS value_b, a.value - b.value AS gap,
       CASE WHEN a.value IS NULL OR b.value IS NULL THEN NULL
            WHEN a.value = b.value OR (a.value > b.value) = a.high THEN 'A' ELSE 'B' END AS better
FROM profile AS a JOIN profile AS b USING (metric)
WHERE a.team < b.team
