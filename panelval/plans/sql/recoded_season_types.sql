-- Phase labels with the URL-encoded regular-season label renamed.
SELECT PLAYER_ID, year,
       CASE WHEN Season_type = 'Regular%20Season' THEN 'RegularSeason' ELSE Season_type END AS Season_type
FROM season_stats
