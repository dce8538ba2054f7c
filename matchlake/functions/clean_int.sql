-- Strict integer parsing of the players' game counts.
SELECT input, CASE WHEN regexp_full_match(input, '-?[0-9]+') THEN TRY_CAST(input AS INTEGER) END AS output
FROM (SELECT DISTINCT games AS input FROM raw_players)
