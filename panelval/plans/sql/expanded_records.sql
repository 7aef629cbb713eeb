-- One column per carried entry of each sparse record; NULL when absent.
SELECT record_id,
       CAST(map_extract_value(record, 'GP_RegularSeason') AS DOUBLE) AS GP_RegularSeason,
       CAST(map_extract_value(record, 'GP_Playoffs') AS DOUBLE) AS GP_Playoffs,
       CAST(map_extract_value(record, 'MIN_RegularSeason') AS DOUBLE) AS MIN_RegularSeason,
       CAST(map_extract_value(record, 'MIN_Playoffs') AS DOUBLE) AS MIN_Playoffs,
       CAST(map_extract_value(record, 'FGM_RegularSeason') AS DOUBLE) AS FGM_RegularSeason,
       CAST(map_extract_value(record, 'FGM_Playoffs') AS DOUBLE) AS FGM_Playoffs,
       CAST(map_extract_value(record, 'FGA_RegularSeason') AS DOUBLE) AS FGA_RegularSeason,
       CAST(map_extract_value(record, 'FGA_Playoffs') AS DOUBLE) AS FGA_Playoffs,
       CAST(map_extract_value(record, 'FG_PCT_RegularSeason') AS DOUBLE) AS FG_PCT_RegularSeason,
       CAST(map_extract_value(record, 'FG_PCT_Playoffs') AS DOUBLE) AS FG_PCT_Playoffs,
       CAST(map_extract_value(record, 'FG3M_RegularSeason') AS DOUBLE) AS FG3M_RegularSeason,
       CAST(map_extract_value(record, 'FG3M_Playoffs') AS DOUBLE) AS FG3M_Playoffs,
       CAST(map_extract_value(record, 'FG3A_RegularSeason') AS DOUBLE) AS FG3A_RegularSeason,
       CAST(map_extract_value(record, 'FG3A_Playoffs') AS DOUBLE) AS FG3A_Playoffs,
       CAST(map_extract_value(record, 'FG3_PCT_RegularSeason') AS DOUBLE) AS FG3_PCT_RegularSeason,
       CAST(map_extract_value(record, 'FG3_PCT_Playoffs') AS DOUBLE) AS FG3_PCT_Playoffs,
       CAST(map_extract_value(record, 'FTM_RegularSeason') AS DOUBLE) AS FTM_RegularSeason,
       CAST(map_extract_value(record, 'FTM_Playoffs') AS DOUBLE) AS FTM_Playoffs,
       CAST(map_extract_value(record, 'FTA_RegularSeason') AS DOUBLE) AS FTA_RegularSeason,
       CAST(map_extract_value(record, 'FTA_Playoffs') AS DOUBLE) AS FTA_Playoffs,
       CAST(map_extract_value(record, 'FT_PCT_RegularSeason') AS DOUBLE) AS FT_PCT_RegularSeason,
       CAST(map_extract_value(record, 'FT_PCT_Playoffs') AS DOUBLE) AS FT_PCT_Playoffs,
       CAST(map_extract_value(record, 'OREB_RegularSeason') AS DOUBLE) AS OREB_RegularSeason,
       CAST(map_extract_value(record, 'OREB_Playoffs') AS DOUBLE) AS OREB_Playoffs,
       CAST(map_extract_value(record, 'DREB_RegularSeason') AS DOUBLE) AS DREB_RegularSeason,
       CAST(map_extract_value(record, 'DREB_Playoffs') AS DOUBLE) AS DREB_Playoffs,
       CAST(map_extract_value(record, 'REB_RegularSeason') AS DOUBLE) AS REB_RegularSeason,
       CAST(map_extract_value(record, 'REB_Playoffs') AS DOUBLE) AS REB_Playoffs,
       CAST(map_extract_value(record, 'AST_RegularSeason') AS DOUBLE) AS AST_RegularSeason,
       CAST(map_extract_value(record, 'AST_Playoffs') AS DOUBLE) AS AST_Playoffs,
       CAST(map_extract_value(record, 'STL_RegularSeason') AS DOUBLE) AS STL_RegularSeason,
       CAST(map_extract_value(record, 'STL_Playoffs') AS DOUBLE) AS STL_Playoffs,
       CAST(map_extract_value(record, 'BLK_RegularSeason') AS DOUBLE) AS BLK_RegularSeason,
       CAST(map_extract_value(record, 'BLK_Playoffs') AS DOUBLE) AS BLK_Playoffs,
       CAST(map_extract_value(record, 'TOV_RegularSeason') AS DOUBLE) AS TOV_RegularSeason,
       CAST(map_extract_value(record, 'TOV_Playoffs') AS DOUBLE) AS TOV_Playoffs,
       CAST(map_extract_value(record, 'PF_RegularSeason') AS DOUBLE) AS PF_RegularSeason,
       CAST(map_extract_value(record, 'PF_Playoffs') AS DOUBLE) AS PF_Playoffs,
       CAST(map_extract_value(record, 'PTS_RegularSeason') AS DOUBLE) AS PTS_RegularSeason,
       CAST(map_extract_value(record, 'PTS_Playoffs') AS DOUBLE) AS PTS_Playoffs,
       CAST(map_extract_value(record, 'EFF_RegularSeason') AS DOUBLE) AS EFF_RegularSeason,
       CAST(map_extract_value(record, 'EFF_Playoffs') AS DOUBLE) AS EFF_Playoffs,
       CAST(map_extract_value(record, 'AST_TOV_RegularSeason') AS DOUBLE) AS AST_TOV_RegularSeason,
       CAST(map_extract_value(record, 'AST_TOV_Playoffs') AS DOUBLE) AS AST_TOV_Playoffs,
       CAST(map_extract_value(record, 'STL_TOV_RegularSeason') AS DOUBLE) AS STL_TOV_RegularSeason,
       CAST(map_extract_value(record, 'STL_TOV_Playoffs') AS DOUBLE) AS STL_TOV_Playoffs,
       CAST(map_extract_value(record, 'Age') AS DOUBLE) AS Age
FROM new_records
