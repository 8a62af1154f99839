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
sides2 AS (SELECT *, points_for - points_against AS margin, points_for - points_against > 0 AS won FROM sides)
SELECT team, season, CAST(count(*) AS INTEGER) AS games, list(margin ORDER BY week, game_id) AS margins
FROM sides2 GROUP BY team, season
