-- Three-valued first-blood flags.
SELECT input, CASE WHEN input NOT IN ('', 'None') THEN input IN ('True', 'true') END AS output
FROM (SELECT DISTINCT first_blood AS input FROM raw_games)
