-- Average game times as m:ss.
SELECT input, CASE WHEN regexp_full_match(input, '[0-9]+') THEN CAST(CAST(input AS BIGINT) // 60 AS VARCHAR) || ':' || lpad(CAST(CAST(input AS BIGINT) % 60 AS VARCHAR), 2, '0') END AS output
FROM (SELECT DISTINCT avgtime AS input FROM raw_tournaments)
