WITH ratings AS (
  SELECT year AS season, team, conference, rating AS sp_rating, ranking AS sp_ranking, offense_rating,
         defense_rating, special_teams_rating, sos
  FROM (SELECT *, row_number() OVER (PARTITION BY year, team ORDER BY feed_fetched_at DESC NULLS LAST,
        rating DESC NULLS LAST, feed_pull_id DESC NULLS LAST, ranking DESC NULLS LAST) AS rn
        FROM sp_ratings WHERE year IS NOT NULL AND team IS NOT NULL)
  WHERE rn = 1 AND rating IS NOT NULL)
SELECT team, season, CASE WHEN sp_rating IS NOT NULL THEN 100.0 * ((rank() OVER (PARTITION BY season ORDER BY sp_rating ASC NULLS LAST) + (count(*) OVER (PARTITION BY season, sp_rating) - 1) / 2.0) / count(sp_rating) OVER (PARTITION BY season)) END AS pct_rating, CASE WHEN offense_rating IS NOT NULL THEN 100.0 * ((rank() OVER (PARTITION BY season ORDER BY offense_rating ASC NULLS LAST) + (count(*) OVER (PARTITION BY season, offense_rating) - 1) / 2.0) / count(offense_rating) OVER (PARTITION BY season)) END AS pct_offense,
       CASE WHEN defense_rating IS NOT NULL THEN 100.0 * (1.0 - ((rank() OVER (PARTITION BY season ORDER BY defense_rating ASC NULLS LAST) + (count(*) OVER (PARTITION BY season, defense_rating) - 1) / 2.0) / count(defense_rating) OVER (PARTITION BY season))) END AS pct_defense, CASE WHEN sos IS NOT NULL THEN 100.0 * ((rank() OVER (PARTITION BY season ORDER BY sos ASC NULLS LAST) + (count(*) OVER (PARTITION BY season, sos) - 1) / 2.0) / count(sos) OVER (PARTITION BY season)) END AS pct_sos
FROM ratings
