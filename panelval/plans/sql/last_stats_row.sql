-- The last statistics row in player-id order.
SELECT PLAYER_ID, year, Season_type, PLAYER, TEAM, PTS
FROM season_stats
ORDER BY PLAYER_ID DESC, year DESC, Season_type DESC
LIMIT 1
