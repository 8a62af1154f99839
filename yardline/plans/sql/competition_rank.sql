WITH ratings AS (
  SELECT year AS season, team, conference, rating AS sp_rating, ranking AS sp_ranking, offense_rating,
         defense_rating, special_teams_rating, sos
  FROM (SELECT *, row_number() OVER (PARTITION BY year, team ORDER BY feed_fetched_at DESC NULLS LAST,
        rating DESC NULLS LAST, feed_pull_id DESC NULLS LAST, ranking DESC NULLS LAST) AS rn
        FROM sp_ratings WHERE year IS NOT NULL AND team IS NOT NULL)
  WHERE rn = 1 AND rating IS NOT NULL)
SELECT season, team, sp_rating,
       CAST(CASE WHEN sp_rating IS NOT NULL THEN rank() OVER (PARTITION BY season ORDER BY sp_rating DESC NULLS LAST) END AS INTEGER) AS rank
FROM ratings
