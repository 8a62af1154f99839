SELECT 'plays' AS table_name, feed_season AS season, feed_pull_id AS pull_id, count(*) AS rows, 'feed-api' AS source, max(feed_fetched_at) AS fetched_at FROM plays GROUP BY feed_season, feed_pull_id
UNION ALL
SELECT 'games' AS table_name, feed_season AS season, feed_pull_id AS pull_id, count(*) AS rows, 'feed-api' AS source, max(feed_fetched_at) AS fetched_at FROM games GROUP BY feed_season, feed_pull_id
UNION ALL
SELECT 'betting_lines' AS table_name, feed_season AS season, feed_pull_id AS pull_id, count(*) AS rows, 'feed-api' AS source, max(feed_fetched_at) AS fetched_at FROM betting_lines GROUP BY feed_season, feed_pull_id
UNION ALL
SELECT 'sp_ratings' AS table_name, feed_season AS season, feed_pull_id AS pull_id, count(*) AS rows, 'feed-api' AS source, max(feed_fetched_at) AS fetched_at FROM sp_ratings GROUP BY feed_season, feed_pull_id
UNION ALL
SELECT 'team_seasons' AS table_name, feed_season AS season, feed_pull_id AS pull_id, count(*) AS rows, 'feed-api' AS source, max(feed_fetched_at) AS fetched_at FROM team_seasons GROUP BY feed_season, feed_pull_id
