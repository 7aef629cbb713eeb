-- Amount text next to its whole-dollar parse; NULL and a false flag when malformed.
WITH parsed AS (
    SELECT Player, Pos, Team_Signed_With AS Team, Age_At_Signing AS Age_text,
           CASE WHEN regexp_full_match(trim(Age_At_Signing), '[0-9]+') THEN TRY_CAST(trim(Age_At_Signing) AS DOUBLE) END AS Age,
           Start, "End", Yrs, Value AS Value_text, AAV AS AAV_text,
           CASE WHEN regexp_full_match(Value, '\$?[0-9,]*[0-9][0-9,]*') THEN TRY_CAST(replace(replace(Value, '$', ''), ',', '') AS BIGINT) END AS Value,
           CASE WHEN regexp_full_match(AAV, '\$?[0-9,]*[0-9][0-9,]*') THEN TRY_CAST(replace(replace(AAV, '$', ''), ',', '') AS BIGINT) END AS AAV
    FROM deals
)
SELECT Player, Start, Value_text, AAV_text, Value, AAV,
       Value IS NOT NULL AS value_ok, AAV IS NOT NULL AS aav_ok
FROM parsed
