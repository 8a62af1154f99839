SELECT payload_id, CAST(g.id AS BIGINT) AS game_id, season, CAST(g.week AS INTEGER) AS week,
       g.startDate AS start_date, CAST(g.neutralSite AS BOOLEAN) AS neutral_site, g.homeTeam AS home_team,
       g.awayTeam AS away_team
FROM (SELECT payload_id, season,
             unnest(from_json(payload, '[{"id":"BIGINT","week":"INTEGER","startDate":"VARCHAR","neutralSite":"BOOLEAN","homeTeam":"VARCHAR","awayTeam":"VARCHAR"}]')) AS g
      FROM schedule_payloads)
