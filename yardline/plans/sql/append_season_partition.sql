SELECT feed_season AS season, 1 AS attempt, count(*) AS rows_written FROM games
WHERE feed_season IS NOT NULL GROUP BY feed_season
UNION ALL
SELECT feed_season, 2, CAST(0 AS BIGINT) FROM games WHERE feed_season IS NOT NULL GROUP BY feed_season
