WITH clean AS (SELECT *, coalesce((period = 2 AND abs(pos_score_diff_start) > 38) OR (period = 3 AND abs(pos_score_diff_start) > 28) OR (period = 4 AND abs(pos_score_diff_start) > 22), false) AS is_garbage_time FROM (SELECT DISTINCT * FROM plays WHERE game_id IS NOT NULL)),
keyed AS (
  SELECT *, md5(concat_ws('-', CAST(game_id AS VARCHAR), CAST(game_play_number AS VARCHAR),
         CAST(row_number() OVER (PARTITION BY game_id, game_play_number ORDER BY "id_play" ASC NULLS LAST, "year" ASC NULLS LAST, "week" ASC NULLS LAST, "season_type" ASC NULLS LAST, "pos_team" ASC NULLS LAST, "def_pos_team" ASC NULLS LAST, "home" ASC NULLS LAST, "away" ASC NULLS LAST, "neutral_site" ASC NULLS LAST, "conference_game" ASC NULLS LAST, "pos_team_score" ASC NULLS LAST, "def_pos_team_score" ASC NULLS LAST, "pos_score_diff_start" ASC NULLS LAST, "half" ASC NULLS LAST, "period" ASC NULLS LAST, "clock_minutes" ASC NULLS LAST, "clock_seconds" ASC NULLS LAST, "TimeSecsRem" ASC NULLS LAST, "down" ASC NULLS LAST, "distance" ASC NULLS LAST, "yards_to_goal" ASC NULLS LAST, "yards_gained" ASC NULLS LAST, "play_type" ASC NULLS LAST, "Goal_To_Go" ASC NULLS LAST, "EPA" ASC NULLS LAST, "ep_before" ASC NULLS LAST, "ep_after" ASC NULLS LAST, "success" ASC NULLS LAST, "wp_before" ASC NULLS LAST, "wp_after" ASC NULLS LAST, "rush" ASC NULLS LAST, "rush_td" ASC NULLS LAST, "pass" ASC NULLS LAST, "pass_td" ASC NULLS LAST, "completion" ASC NULLS LAST, "pass_attempt" ASC NULLS LAST, "target" ASC NULLS LAST, "sack" ASC NULLS LAST, "td_play" ASC NULLS LAST, "touchdown" ASC NULLS LAST, "fg_made" ASC NULLS LAST, "rusher_player_name" ASC NULLS LAST, "yds_rushed" ASC NULLS LAST, "passer_player_name" ASC NULLS LAST, "receiver_player_name" ASC NULLS LAST, "yds_receiving" ASC NULLS LAST, "feed_season" ASC NULLS LAST, "feed_pull_id" ASC NULLS LAST, "feed_fetched_at" ASC NULLS LAST) AS VARCHAR))) AS play_key
  FROM clean)
SELECT play_key, game_id, game_play_number, year AS season, week, pos_team AS offense, def_pos_team AS defense,
       period, down, distance, yards_to_goal, yards_gained, EPA AS epa,
       CASE WHEN success = 1 THEN true WHEN success = 0 THEN false END AS is_success,
       coalesce(rush = 1, false) AS is_rush, coalesce(pass = 1, false) AS is_pass,
       coalesce(pass_attempt = 1, false) AS is_pass_attempt, coalesce(completion = 1, false) AS is_completion,
       coalesce(touchdown = 1, false) AS is_touchdown, rusher_player_name AS rusher, is_garbage_time
FROM keyed
