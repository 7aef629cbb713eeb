-- Missing values per column of the standard deals before and after the age fill.
WITH parsed AS (
    SELECT Player, Pos, Team_Signed_With AS Team, Age_At_Signing AS Age_text,
           CASE WHEN regexp_full_match(trim(Age_At_Signing), '[0-9]+') THEN TRY_CAST(trim(Age_At_Signing) AS DOUBLE) END AS Age,
           Start, "End", Yrs, Value AS Value_text, AAV AS AAV_text,
           CASE WHEN regexp_full_match(Value, '\$?[0-9,]*[0-9][0-9,]*') THEN TRY_CAST(replace(replace(Value, '$', ''), ',', '') AS BIGINT) END AS Value,
           CASE WHEN regexp_full_match(AAV, '\$?[0-9,]*[0-9][0-9,]*') THEN TRY_CAST(replace(replace(AAV, '$', ''), ',', '') AS BIGINT) END AS AAV
    FROM deals
),
kept AS (
    SELECT * FROM parsed
    WHERE Value IS NOT NULL AND AAV IS NOT NULL AND Yrs < 10 AND Value > 1000000
),
clean AS (
    SELECT Player, Pos, coalesce(Age, (SELECT quantile_cont(Age, 0.5) FROM kept)) AS Age,
           Start, "End", Yrs, Value, AAV
    FROM kept
),
before AS (SELECT Player, Pos, Team, Age, Start, "End", Yrs, Value, AAV FROM parsed WHERE Yrs < 10 AND Value > 1000000)
SELECT stage, "column", CAST(nulls AS BIGINT) AS nulls FROM (
SELECT 'before' AS stage, 'Player' AS "column", count(*) FILTER (WHERE "Player" IS NULL) AS nulls FROM before
UNION ALL
SELECT 'before' AS stage, 'Pos' AS "column", count(*) FILTER (WHERE "Pos" IS NULL) AS nulls FROM before
UNION ALL
SELECT 'before' AS stage, 'Team' AS "column", count(*) FILTER (WHERE "Team" IS NULL) AS nulls FROM before
UNION ALL
SELECT 'before' AS stage, 'Age' AS "column", count(*) FILTER (WHERE "Age" IS NULL) AS nulls FROM before
UNION ALL
SELECT 'before' AS stage, 'Start' AS "column", count(*) FILTER (WHERE "Start" IS NULL) AS nulls FROM before
UNION ALL
SELECT 'before' AS stage, 'End' AS "column", count(*) FILTER (WHERE "End" IS NULL) AS nulls FROM before
UNION ALL
SELECT 'before' AS stage, 'Yrs' AS "column", count(*) FILTER (WHERE "Yrs" IS NULL) AS nulls FROM before
UNION ALL
SELECT 'before' AS stage, 'Value' AS "column", count(*) FILTER (WHERE "Value" IS NULL) AS nulls FROM before
UNION ALL
SELECT 'before' AS stage, 'AAV' AS "column", count(*) FILTER (WHERE "AAV" IS NULL) AS nulls FROM before
UNION ALL
SELECT 'after' AS stage, 'Player' AS "column", count(*) FILTER (WHERE "Player" IS NULL) AS nulls FROM clean
UNION ALL
SELECT 'after' AS stage, 'Pos' AS "column", count(*) FILTER (WHERE "Pos" IS NULL) AS nulls FROM clean
UNION ALL
SELECT 'after' AS stage, 'Age' AS "column", count(*) FILTER (WHERE "Age" IS NULL) AS nulls FROM clean
UNION ALL
SELECT 'after' AS stage, 'Start' AS "column", count(*) FILTER (WHERE "Start" IS NULL) AS nulls FROM clean
UNION ALL
SELECT 'after' AS stage, 'End' AS "column", count(*) FILTER (WHERE "End" IS NULL) AS nulls FROM clean
UNION ALL
SELECT 'after' AS stage, 'Yrs' AS "column", count(*) FILTER (WHERE "Yrs" IS NULL) AS nulls FROM clean
UNION ALL
SELECT 'after' AS stage, 'Value' AS "column", count(*) FILTER (WHERE "Value" IS NULL) AS nulls FROM clean
UNION ALL
SELECT 'after' AS stage, 'AAV' AS "column", count(*) FILTER (WHERE "AAV" IS NULL) AS nulls FROM clean
)
ORDER BY stage, nulls DESC, "column"
