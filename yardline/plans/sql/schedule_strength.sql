WITH settled AS (SELECT * FROM games WHERE completed AND home_points IS NOT NULL AND away_points IS NOT NULL),
sides AS (
  SELECT id AS game_id, season, week, season_type, start_date, home_id AS team_id, home_team AS team,
         away_id AS opponent_id, away_team AS opponent,
         CASE WHEN NOT coalesce(neutral_site, false) THEN true END AS is_home,
         home_points AS points_for, away_points AS points_against, true AS listed_home
  FROM settled
  UNION ALL
  SELECT id, season, week, season_type, start_date, away_id, away_team, home_id, home_team,
         CASE WHEN NOT coalesce(neutral_site, false) THEN false END,
         away_points, home_points, false
  FROM settled),
sides2 AS (SELECT *, points_for - points_against AS margin, points_for - points_against > 0 AS won FROM sides), ratings AS (
  SELECT year AS season, team, conference, rating AS sp_rating, ranking AS sp_ranking, offense_rating,
         defense_rating, special_teams_rating, sos
  FROM (SELECT *, row_number() OVER (PARTITION BY year, team ORDER BY feed_fetched_at DESC NULLS LAST,
        rating DESC NULLS LAST, feed_pull_id DESC NULLS LAST, ranking DESC NULLS LAST) AS rn
        FROM sp_ratings WHERE year IS NOT NULL AND team IS NOT NULL)
  WHERE rn = 1 AND rating IS NOT NULL)
SELECT s.team, s.season, count(*) AS games_rated, avg(r.sp_rating) AS sos
FROM sides2 s JOIN ratings r ON r.season = s.season AND r.team = s.opponent
GROUP BY s.team, s.season
