WITH cons AS (
  SELECT game_id, min(season) AS season, min(week) AS week, median(spread) AS spread,
         median(spread_open) AS spread_open, median(over_under) AS over_under,
         median(over_under_open) AS over_under_open, count(*) AS provider_count,
         max(feed_fetched_at) AS fetched_at
  FROM betting_lines WHERE game_id IS NOT NULL GROUP BY game_id)
SELECT game_id, spread, (CASE WHEN (-spread / 13.5) IS NULL THEN NULL WHEN (-spread / 13.5) > 0 THEN 1.0 - (CASE WHEN abs(-spread / 13.5) > 37 THEN 0.0
 WHEN abs(-spread / 13.5) < 7.07106781186547 THEN exp(-abs(-spread / 13.5) * abs(-spread / 13.5) / 2.0) *
  (((((((0.0352624965998911 * abs(-spread / 13.5) + 0.700383064443688) * abs(-spread / 13.5) + 6.37396220353165) * abs(-spread / 13.5) + 33.912866078383) * abs(-spread / 13.5) + 112.079291497871) * abs(-spread / 13.5) + 221.213596169931) * abs(-spread / 13.5) + 220.206867912376))
  / ((((((((0.0883883476483184 * abs(-spread / 13.5) + 1.75566716318264) * abs(-spread / 13.5) + 16.064177579207) * abs(-spread / 13.5) + 86.7807322029461) * abs(-spread / 13.5) + 296.564248779674) * abs(-spread / 13.5) + 637.333633378831) * abs(-spread / 13.5) + 793.826512519948) * abs(-spread / 13.5) + 440.413735824752))
 ELSE exp(-abs(-spread / 13.5) * abs(-spread / 13.5) / 2.0) / (abs(-spread / 13.5) + 1.0 / (abs(-spread / 13.5) + 2.0 / (abs(-spread / 13.5) + 3.0 / (abs(-spread / 13.5) + 4.0 / (abs(-spread / 13.5) + 0.65))))) / 2.506628274631 END) ELSE (CASE WHEN abs(-spread / 13.5) > 37 THEN 0.0
 WHEN abs(-spread / 13.5) < 7.07106781186547 THEN exp(-abs(-spread / 13.5) * abs(-spread / 13.5) / 2.0) *
  (((((((0.0352624965998911 * abs(-spread / 13.5) + 0.700383064443688) * abs(-spread / 13.5) + 6.37396220353165) * abs(-spread / 13.5) + 33.912866078383) * abs(-spread / 13.5) + 112.079291497871) * abs(-spread / 13.5) + 221.213596169931) * abs(-spread / 13.5) + 220.206867912376))
  / ((((((((0.0883883476483184 * abs(-spread / 13.5) + 1.75566716318264) * abs(-spread / 13.5) + 16.064177579207) * abs(-spread / 13.5) + 86.7807322029461) * abs(-spread / 13.5) + 296.564248779674) * abs(-spread / 13.5) + 637.333633378831) * abs(-spread / 13.5) + 793.826512519948) * abs(-spread / 13.5) + 440.413735824752))
 ELSE exp(-abs(-spread / 13.5) * abs(-spread / 13.5) / 2.0) / (abs(-spread / 13.5) + 1.0 / (abs(-spread / 13.5) + 2.0 / (abs(-spread / 13.5) + 3.0 / (abs(-spread / 13.5) + 4.0 / (abs(-spread / 13.5) + 0.65))))) / 2.506628274631 END) END) AS market_win_prob FROM cons
