-- Tournament first-game dates.
SELECT input, CASE WHEN regexp_full_match(input, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(input AS DATE) END AS output
FROM (SELECT DISTINCT firstgame AS input FROM raw_tournaments)
