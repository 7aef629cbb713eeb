-- Deal rows whose Value or AAV is NULL or malformed, with the first bad column as reason.
WITH parsed AS (
    SELECT Player, Pos, Team_Signed_With AS Team, Age_At_Signing AS Age_text,
           CASE WHEN regexp_full_match(trim(Age_At_Signing), '[0-9]+') THEN TRY_CAST(trim(Age_At_Signing) AS DOUBLE) END AS Age,
           Start, "End", Yrs, Value AS Value_text, AAV AS AAV_text,
           CASE WHEN regexp_full_match(Value, '\$?[0-9,]*[0-9][0-9,]*') THEN TRY_CAST(replace(replace(Value, '$', ''), ',', '') AS BIGINT) END AS Value,
           CASE WHEN regexp_full_match(AAV, '\$?[0-9,]*[0-9][0-9,]*') THEN TRY_CAST(replace(replace(AAV, '$', ''), ',', '') AS BIGINT) END AS AAV
    FROM deals
)
SELECT Player, Pos, Team, Age_text AS Age, Start, "End", Yrs, Value_text AS Value, AAV_text AS AAV,
       CASE WHEN Value IS NULL THEN 'value' ELSE 'aav' END AS reason
FROM parsed
WHERE Value IS NULL OR AAV IS NULL
