-- Pick list text as string arrays.
SELECT input, CASE WHEN regexp_full_match(trim(input), '\[\s*((''[^'']*''|"[^"]*")(\s*,\s*(''[^'']*''|"[^"]*"))*)?\s*\]') THEN list_transform(regexp_extract_all(input, '''[^'']*''|"[^"]*"'), lambda x: replace(substring(x, 2, length(x) - 2), '\xa0', chr(160))) END AS output
FROM (SELECT DISTINCT picks AS input FROM raw_games)
