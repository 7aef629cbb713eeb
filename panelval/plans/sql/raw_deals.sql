-- Scraped contracts with the two signing headers renamed.
SELECT Player, Pos, Team_Signed_With AS Team, Age_At_Signing AS Age, Start, "End", Yrs, Value, AAV
FROM deals
