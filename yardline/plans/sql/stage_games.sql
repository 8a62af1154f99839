SELECT game_id, season, week, season_type, start_date, is_completed, is_neutral_site,
       is_conference_game, home_team_id, home_team, home_conference, home_points, away_team_id, away_team,
       away_conference, away_points, fetched_at
FROM (SELECT id AS game_id, season, week, season_type, start_date, completed AS is_completed,
             neutral_site AS is_neutral_site, conference_game AS is_conference_game, home_id AS home_team_id,
             home_team, home_conference, home_points, away_id AS away_team_id, away_team, away_conference,
             away_points, feed_fetched_at AS fetched_at,
             row_number() OVER (PARTITION BY id ORDER BY feed_fetched_at DESC NULLS LAST,
                                feed_pull_id DESC NULLS LAST, home_points DESC NULLS LAST,
                                away_points DESC NULLS LAST) AS rn
      FROM games WHERE id IS NOT NULL)
WHERE rn = 1
