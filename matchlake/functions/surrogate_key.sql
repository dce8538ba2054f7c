-- Stable key of each distinct player name.
SELECT DISTINCT player_name, md5(player_name) AS player_key FROM raw_player_games WHERE player_name IS NOT NULL
