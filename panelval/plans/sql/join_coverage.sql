-- Per year: players with statistics, standard contracts, and those that match a season by exact name.
WITH parsed AS (
    SELECT Player, Start, Yrs,
           CASE WHEN regexp_full_match(Value, '\$?[0-9,]*[0-9][0-9,]*') THEN TRY_CAST(replace(replace(Value, '$', ''), ',', '') AS BIGINT) END AS v,
           CASE WHEN regexp_full_match(AAV, '\$?[0-9,]*[0-9][0-9,]*') THEN TRY_CAST(replace(replace(AAV, '$', ''), ',', '') AS BIGINT) END AS a
    FROM deals
), contracts AS (
    SELECT Player, CAST(Start AS INTEGER) AS year FROM parsed WHERE Yrs < 10 AND v > 1000000 AND a IS NOT NULL
), seasons AS (
    SELECT DISTINCT PLAYER_ID, PLAYER, 2000 + CAST(right(year, 2) AS INTEGER) AS year FROM season_stats
), per_deal AS (
    SELECT year, count(*) AS deals,
           count(*) FILTER (WHERE EXISTS (SELECT 1 FROM seasons s WHERE s.PLAYER = c.Player AND s.year = c.year)) AS matched
    FROM contracts c GROUP BY year
), per_player AS (
    SELECT year, count(DISTINCT PLAYER_ID) AS players FROM seasons GROUP BY year
)
SELECT coalesce(p.year, d.year) AS year, coalesce(players, 0) AS players, coalesce(deals, 0) AS deals,
       coalesce(matched, 0) AS matched, CAST(matched AS DOUBLE) / nullif(deals, 0) AS match_share
FROM per_player p FULL JOIN per_deal d ON p.year = d.year
