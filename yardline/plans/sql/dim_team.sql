WITH snap AS (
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
ranged AS (SELECT *, coalesce(lead(valid_from) OVER (PARTITION BY team_id ORDER BY valid_from) - 1, 9999) AS valid_to FROM hist)
SELECT md5(concat_ws('-', CAST(team_id AS VARCHAR), CAST(valid_from AS VARCHAR))) AS team_key, team_id, school,
       conference, classification, valid_from, CAST(valid_to AS INTEGER) AS valid_to, valid_to = 9999 AS is_current
FROM ranged
UNION ALL
SELECT '-1', -1, 'Unknown', NULL, NULL, 0, 9999, true
