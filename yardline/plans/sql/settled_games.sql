WITH settled AS (SELECT * FROM games WHERE completed AND home_points IS NOT NULL AND away_points IS NOT NULL)
SELECT id AS game_id, season, week, season_type, home_id AS home_team_id, away_id AS away_team_id,
       home_points, away_points, home_points - away_points AS margin, home_points + away_points AS total,
       CASE WHEN home_points <> away_points THEN home_points > away_points END AS home_won
FROM settled
