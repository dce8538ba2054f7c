-- Strict decimal parsing of the players' KDA column.
SELECT input, CASE WHEN regexp_full_match(input, '-?[0-9]+\.?[0-9]*') THEN TRY_CAST(input AS DOUBLE) END AS output
FROM (SELECT DISTINCT kda AS input FROM raw_players)
