-- All statistics rows by player id, season and phase.
SELECT PLAYER_ID, year, Season_type, PLAYER, TEAM, PTS
FROM season_stats
ORDER BY PLAYER_ID, year, Season_type
