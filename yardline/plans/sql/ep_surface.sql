WITH clean AS (SELECT *, coalesce((period = 2 AND abs(pos_score_diff_start) > 38) OR (period = 3 AND abs(pos_score_diff_start) > 28) OR (period = 4 AND abs(pos_score_diff_start) > 22), false) AS is_garbage_time FROM (SELECT DISTINCT * FROM plays WHERE game_id IS NOT NULL))
SELECT down, yards_to_goal, avg(ep_before) AS expected_points, count(*) AS n_plays
FROM clean WHERE NOT is_garbage_time AND down BETWEEN 1 AND 4 AND yards_to_goal BETWEEN 1 AND 99
  AND ep_before IS NOT NULL
GROUP BY down, yards_to_goal HAVING count(*) >= 20
