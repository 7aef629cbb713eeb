-- The first five statistics rows in player-id order.
SELECT PLAYER_ID, year, Season_type, PLAYER, TEAM, PTS
FROM season_stats
ORDER BY PLAYER_ID, year, Season_type
LIMIT 5
