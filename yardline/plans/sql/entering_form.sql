WITH ratings AS (
  SELECT year AS season, team, conference, rating AS sp_rating, ranking AS sp_ranking, offense_rating,
         defense_rating, special_teams_rating, sos
  FROM (SELECT *, row_number() OVER (PARTITION BY year, team ORDER BY feed_fetched_at DESC NULLS LAST,
        rating DESC NULLS LAST, feed_pull_id DESC NULLS LAST, ranking DESC NULLS LAST) AS rn
        FROM sp_ratings WHERE year IS NOT NULL AND team IS NOT NULL)
  WHERE rn = 1 AND rating IS NOT NULL), settled AS (SELECT * FROM games WHERE completed AND home_points IS NOT NULL AND away_points IS NOT NULL),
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
sides2 AS (SELECT *, points_for - points_against AS margin, points_for - points_against > 0 AS won FROM sides),
members AS (SELECT DISTINCT school AS member FROM team_seasons WHERE classification = 'fbs'),
clean AS (SELECT *, coalesce((period = 2 AND abs(pos_score_diff_start) > 38) OR (period = 3 AND abs(pos_score_diff_start) > 28) OR (period = 4 AND abs(pos_score_diff_start) > 22), false) AS is_garbage_time FROM (SELECT DISTINCT * FROM plays WHERE game_id IS NOT NULL)),
elig AS (SELECT * FROM clean WHERE NOT is_garbage_time AND (rush = 1 OR pass = 1) AND EPA IS NOT NULL),
roles AS (
  SELECT game_id, pos_team AS team, true AS off, EPA AS epa, coalesce(success = 1, false) AS ok FROM elig
  UNION ALL
  SELECT game_id, def_pos_team, false, EPA, coalesce(success = 1, false) FROM elig),
eff AS (
  SELECT game_id, team,
    count(*) FILTER (WHERE off) AS off_plays,
    sum(epa) FILTER (WHERE off) AS off_epa_total,
    avg(epa) FILTER (WHERE off) AS off_epa_per_play,
    CAST(count(*) FILTER (WHERE off AND ok) AS DOUBLE) / nullif(count(*) FILTER (WHERE off), 0) AS off_success_rate,
    count(*) FILTER (WHERE NOT off) AS def_plays,
    avg(epa) FILTER (WHERE NOT off) AS def_epa_per_play,
    CAST(count(*) FILTER (WHERE NOT off AND ok) AS DOUBLE) / nullif(count(*) FILTER (WHERE NOT off), 0) AS def_success_rate
  FROM roles GROUP BY game_id, team),
msides AS (
  SELECT s.*, e.off_epa_per_play, e.def_epa_per_play, e.off_success_rate, e.def_success_rate,
         e.off_epa_per_play - e.def_epa_per_play AS net_epa
  FROM sides2 s JOIN members m ON s.team = m.member
  LEFT JOIN eff e ON s.game_id = e.game_id AND s.team = e.team), mrated AS (
  SELECT m.*, o.sp_rating AS opponent_sp_rating, t.sp_rating AS team_sp_rating
  FROM msides m LEFT JOIN ratings o ON o.season = m.season AND o.team = m.opponent
  LEFT JOIN ratings t ON t.season = m.season AND t.team = m.team), form AS (
  SELECT *,
    count(*) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS games_entering,
    avg(net_epa) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS entering_net_epa,
    avg(off_epa_per_play) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS entering_off_epa,
    avg(def_epa_per_play) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS entering_def_epa,
    avg(CAST(won AS DOUBLE)) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS entering_win_pct,
    avg(net_epa) OVER (w ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS roll3_net_epa,
    avg(net_epa) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS net_epa_to_date,
    avg(opponent_sp_rating) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS entering_opp_rating
  FROM mrated WINDOW w AS (PARTITION BY team, season ORDER BY week, game_id))
SELECT game_id, team, season, week, net_epa, won, games_entering, entering_net_epa, entering_win_pct,
       roll3_net_epa, net_epa_to_date FROM form
