-- Percentage text as fractions.
SELECT input, CASE WHEN regexp_full_match(replace(input, '%', ''), '-?[0-9]+\.?[0-9]*') THEN TRY_CAST(replace(input, '%', '') AS DOUBLE) / 100 END AS output
FROM (SELECT DISTINCT winrate AS input FROM raw_players)
