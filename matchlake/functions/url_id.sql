-- Player ids of player statistics links.
SELECT input, TRY_CAST(NULLIF(regexp_extract(input, 'player-stats/([0-9]+)/', 1), '') AS INTEGER) AS output
FROM (SELECT DISTINCT link AS input FROM raw_players)
