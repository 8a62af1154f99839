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
sides2 AS (SELECT *, points_for - points_against AS margin, points_for - points_against > 0 AS won FROM sides), members AS (SELECT DISTINCT school AS member FROM team_seasons WHERE classification = 'fbs'), clean AS (SELECT *, coalesce((period = 2 AND abs(pos_score_diff_start) > 38) OR (period = 3 AND abs(pos_score_diff_start) > 28) OR (period = 4 AND abs(pos_score_diff_start) > 22), false) AS is_garbage_time FROM (SELECT DISTINCT * FROM plays WHERE game_id IS NOT NULL)),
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
  FROM roles GROUP BY game_id, team), cons AS (
  SELECT game_id, min(season) AS season, min(week) AS week, median(spread) AS spread,
         median(spread_open) AS spread_open, median(over_under) AS over_under,
         median(over_under_open) AS over_under_open, count(*) AS provider_count,
         max(feed_fetched_at) AS fetched_at
  FROM betting_lines WHERE game_id IS NOT NULL GROUP BY game_id), snap AS (
  SELECT team_id, feed_season AS season, conference, division, classification, school
  FROM (SELECT *, row_number() OVER (PARTITION BY team_id, feed_season ORDER BY feed_fetched_at DESC NULLS LAST,
        feed_pull_id DESC NULLS LAST, school DESC NULLS LAST, conference DESC NULLS LAST,
        division DESC NULLS LAST, classification DESC NULLS LAST) AS rn
        FROM team_seasons WHERE team_id IS NOT NULL AND feed_season IS NOT NULL) WHERE rn = 1),
idx AS (SELECT season, dense_rank() OVER (ORDER BY season) AS i FROM (SELECT DISTINCT season FROM snap)),
flagged AS (
  SELECT s.*, CASE WHEN lag(i) OVER w IS NULL OR lag(i) OVER w <> i - 1
                     OR lag(conference) OVER w IS DISTINCT FROM conference
                     OR lag(division) OVER w IS DISTINCT FROM division
                     OR lag(classification) OVER w IS DISTINCT FROM classification
                     OR lag(school) OVER w IS DISTINCT FROM school THEN 1 ELSE 0 END AS new
  FROM snap s JOIN idx USING (season) WINDOW w AS (PARTITION BY team_id ORDER BY season)),
versioned AS (SELECT *, sum(new) OVER (PARTITION BY team_id ORDER BY season ROWS UNBOUNDED PRECEDING) AS ver FROM flagged),
hist AS (
  SELECT team_id, min(season) AS valid_from, max(season) AS held_to,
         arg_min(school, season) AS school, arg_min(conference, season) AS conference,
         arg_min(division, season) AS division, arg_min(classification, season) AS classification
  FROM versioned GROUP BY team_id, ver),
dim AS (SELECT md5(concat_ws('-', CAST(team_id AS VARCHAR), CAST(valid_from AS VARCHAR))) AS team_key, team_id, valid_from,
               coalesce(lead(valid_from) OVER (PARTITION BY team_id ORDER BY valid_from) - 1, 9999) AS valid_to FROM hist),
kept AS (SELECT * FROM sides2 WHERE team IN (SELECT member FROM members) OR opponent IN (SELECT member FROM members))
SELECT k.game_id, k.team_id, k.team, k.opponent_id, k.season, k.week, k.points_for, k.points_against, k.margin, k.won,
       CASE WHEN k.listed_home THEN c.spread ELSE -c.spread END AS team_spread,
       k.margin + CASE WHEN k.listed_home THEN c.spread ELSE -c.spread END > 0 AS covered,
       e.off_epa_per_play, e.def_epa_per_play, e.off_success_rate,
       coalesce(dt.team_key, '-1') AS team_key, coalesce(dop.team_key, '-1') AS opponent_key
FROM kept k LEFT JOIN cons c ON c.game_id = k.game_id
LEFT JOIN eff e ON e.game_id = k.game_id AND e.team = k.team
LEFT JOIN dim dt ON dt.team_id = k.team_id AND k.season BETWEEN dt.valid_from AND dt.valid_to
LEFT JOIN dim dop ON dop.team_id = k.opponent_id AND k.season BETWEEN dop.valid_from AND dop.valid_to
