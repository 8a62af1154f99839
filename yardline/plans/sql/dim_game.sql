WITH settled AS (SELECT * FROM games WHERE completed AND home_points IS NOT NULL AND away_points IS NOT NULL), cons AS (
  SELECT game_id, min(season) AS season, min(week) AS week, median(spread) AS spread,
         median(spread_open) AS spread_open, median(over_under) AS over_under,
         median(over_under_open) AS over_under_open, count(*) AS provider_count,
         max(feed_fetched_at) AS fetched_at
  FROM betting_lines WHERE game_id IS NOT NULL GROUP BY game_id)
SELECT s.id AS game_id, s.season, s.week, s.season_type, s.home_id AS home_team_id, s.away_id AS away_team_id,
       s.neutral_site AS is_neutral_site, s.conference_game AS is_conference_game, s.start_date,
       c.spread AS home_spread_consensus, c.over_under AS over_under_consensus,
       coalesce(c.provider_count, 0) AS provider_count, c.provider_count IS NOT NULL AS has_betting_line
FROM settled s LEFT JOIN cons c ON s.id = c.game_id
