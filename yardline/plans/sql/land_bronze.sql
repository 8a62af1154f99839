SELECT 'plays' AS table_name, feed_season AS season, count(*) AS rows FROM plays GROUP BY feed_season
UNION ALL
SELECT 'games' AS table_name, feed_season AS season, count(*) AS rows FROM games GROUP BY feed_season
UNION ALL
SELECT 'betting_lines' AS table_name, feed_season AS season, count(*) AS rows FROM betting_lines GROUP BY feed_season
UNION ALL
SELECT 'sp_ratings' AS table_name, feed_season AS season, count(*) AS rows FROM sp_ratings GROUP BY feed_season
UNION ALL
SELECT 'team_seasons' AS table_name, feed_season AS season, count(*) AS rows FROM team_seasons GROUP BY feed_season
UNION ALL
SELECT 'calendar_weeks' AS table_name, feed_season AS season, count(*) AS rows FROM calendar_weeks GROUP BY feed_season
