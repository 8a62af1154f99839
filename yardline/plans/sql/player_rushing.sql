WITH clean AS (SELECT *, coalesce((period = 2 AND abs(pos_score_diff_start) > 38) OR (period = 3 AND abs(pos_score_diff_start) > 28) OR (period = 4 AND abs(pos_score_diff_start) > 22), false) AS is_garbage_time FROM (SELECT DISTINCT * FROM plays WHERE game_id IS NOT NULL)), members AS (SELECT DISTINCT school AS member FROM team_seasons WHERE classification = 'fbs')
SELECT rusher_player_name AS rusher, year AS season, pos_team AS team, count(*) AS rush_attempts,
       CAST(sum(yards_gained) AS BIGINT) AS rush_yards, count(*) FILTER (WHERE touchdown = 1) AS rush_tds,
       avg(CAST(yards_gained AS DOUBLE)) AS yards_per_carry, avg(EPA) AS rush_epa_per_attempt,
       sum(EPA) AS rush_epa_total,
       CAST(count(*) FILTER (WHERE success = 1) AS DOUBLE) / count(*) AS rush_success_rate,
       count(*) FILTER (WHERE game_play_number % 2 <> 0) AS attempts_odd,
       count(*) FILTER (WHERE game_play_number % 2 = 0) AS attempts_even,
       avg(CAST(yards_gained AS DOUBLE)) FILTER (WHERE game_play_number % 2 <> 0) AS ypc_odd,
       avg(CAST(yards_gained AS DOUBLE)) FILTER (WHERE game_play_number % 2 = 0) AS ypc_even
FROM clean WHERE rush = 1 AND NOT is_garbage_time AND rusher_player_name IS NOT NULL AND yards_gained IS NOT NULL
  AND pos_team IN (SELECT member FROM members)
GROUP BY rusher_player_name, year, pos_team
