-- Offending-row counts of each check of the raw statistics.
WITH copies AS (
    SELECT year, Season_type, PLAYER_ID, RANK, PLAYER, TEAM_ID, TEAM, GP, MIN, FGM, FGA, FG_PCT, FG3M, FG3A, FG3_PCT, FTM, FTA, FT_PCT, OREB, DREB, REB, AST, STL, BLK, TOV, PF, PTS, EFF, AST_TOV, STL_TOV, count(*) AS copies FROM season_stats GROUP BY ALL
),
tagged AS (
    SELECT s.*,
           s.TEAM IS NOT NULL AND s.TEAM <> 'TOT' AND t.TEAM IS NULL AS unknown_team,
           coalesce(s.Season_type NOT IN ('Regular%20Season', 'Playoffs'), false) AS bad_season_type,
           s.year IS NOT NULL AND NOT coalesce(
               regexp_full_match(s.year, '[0-9]{4}-[0-9]{2}')
               AND (TRY_CAST(substr(s.year, 1, 4) AS INTEGER) + 1) % 100 = TRY_CAST(substr(s.year, 6, 2) AS INTEGER),
               false) AS bad_year,
           coalesce(s.FG_PCT < 0 OR s.FG_PCT > 1, false) OR coalesce(s.FG3_PCT < 0 OR s.FG3_PCT > 1, false)
               OR coalesce(s.FT_PCT < 0 OR s.FT_PCT > 1, false) AS pct_out_of_range,
           coalesce(s.FGM > s.FGA, false) OR coalesce(s.FG3M > s.FG3A, false)
               OR coalesce(s.FTM > s.FTA, false) AS made_over_attempted
    FROM season_stats s LEFT JOIN team_codes t ON s.TEAM = t.TEAM
)
SELECT 'exact_repeats' AS "check", CAST(coalesce(sum(copies - 1), 0) AS BIGINT) AS rows FROM copies
UNION ALL
SELECT 'conflicting_keys', CAST(count(*) AS BIGINT) FROM (
    SELECT PLAYER_ID, year, Season_type FROM copies GROUP BY ALL HAVING count(*) > 1)
UNION ALL SELECT 'unknown_team', CAST(count(*) FILTER (WHERE unknown_team) AS BIGINT) FROM tagged
UNION ALL SELECT 'bad_season_type', CAST(count(*) FILTER (WHERE bad_season_type) AS BIGINT) FROM tagged
UNION ALL SELECT 'bad_year', CAST(count(*) FILTER (WHERE bad_year) AS BIGINT) FROM tagged
UNION ALL SELECT 'pct_out_of_range', CAST(count(*) FILTER (WHERE pct_out_of_range) AS BIGINT) FROM tagged
UNION ALL SELECT 'made_over_attempted', CAST(count(*) FILTER (WHERE made_over_attempted) AS BIGINT) FROM tagged
