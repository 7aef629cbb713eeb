-- Standard deals: malformed amounts set aside, then the standard filter, then the age median fill.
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
)
SELECT * FROM clean
