WITH loads AS (
  SELECT 'games' AS table_name, max(feed_fetched_at) AS newest FROM games
  UNION ALL
  SELECT 'plays' AS table_name, max(feed_fetched_at) AS newest FROM plays
  UNION ALL
  SELECT 'betting_lines' AS table_name, max(feed_fetched_at) AS newest FROM betting_lines
  UNION ALL
  SELECT 'sp_ratings' AS table_name, max(feed_fetched_at) AS newest FROM sp_ratings
  UNION ALL
  SELECT 'team_seasons' AS table_name, max(feed_fetched_at) AS newest FROM team_seasons
  UNION ALL
  SELECT 'calendar_weeks' AS table_name, max(feed_fetched_at) AS newest FROM calendar_weeks),
aged AS (
  SELECT *, CAST(floor(date_diff('second', newest, now() AT TIME ZONE 'UTC') / 86400.0) AS BIGINT) AS age_days FROM loads)
SELECT *, CASE WHEN age_days > 120 THEN 'error' WHEN age_days > 30 THEN 'warn' ELSE 'pass' END AS status FROM aged
