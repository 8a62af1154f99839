WITH cons AS (
  SELECT game_id, min(season) AS season, min(week) AS week, median(spread) AS spread,
         median(spread_open) AS spread_open, median(over_under) AS over_under,
         median(over_under_open) AS over_under_open, count(*) AS provider_count,
         max(feed_fetched_at) AS fetched_at
  FROM betting_lines WHERE game_id IS NOT NULL GROUP BY game_id)
SELECT * FROM cons
