WITH results AS (
  SELECT id AS game_id, season, home_points - away_points AS margin, home_points + away_points AS total
  FROM games WHERE completed AND home_points IS NOT NULL AND away_points IS NOT NULL),
forecasts AS (
  SELECT game_id, provider, avg(spread) AS spread, avg(spread_open) AS spread_open, avg(over_under) AS over_under,
         avg(over_under_open) AS over_under_open FROM betting_lines WHERE provider IS NOT NULL GROUP BY ALL
  UNION ALL
  SELECT game_id, NULL, median(spread), median(spread_open), median(over_under), median(over_under_open)
  FROM betting_lines GROUP BY game_id),
errors AS (
  SELECT season, provider, unnest([{'kind': 'spread', 'error': margin + spread}, {'kind': 'spread_open', 'error': margin + spread_open},
                                   {'kind': 'over_under', 'error': total - over_under},
                                   {'kind': 'over_under_open', 'error': total - over_under_open}], recursive := true)
  FROM forecasts JOIN results USING (game_id))
SELECT season, provider, kind, count(*) AS games, avg(error) AS bias, avg(abs(error)) AS mae, sqrt(avg(error * error)) AS rmse
FROM errors WHERE error IS NOT NULL GROUP BY ALL
