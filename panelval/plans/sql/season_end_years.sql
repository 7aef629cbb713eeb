-- Each season label and the year it ended (2000 plus the digits after the hyphen).
SELECT year,
       CASE WHEN contains(year, '-') AND regexp_full_match(split_part(year, '-', -1), '[0-9]+')
            THEN CAST(TRY_CAST(split_part(year, '-', -1) AS INTEGER) + 2000 AS INTEGER) END AS end_year
FROM (SELECT DISTINCT year FROM season_stats)
