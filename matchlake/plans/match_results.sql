-- Decided matches.
WITH dated_matches AS (
    SELECT *, CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(date AS DATE) END AS date_key FROM raw_matches WHERE match_name IS NOT NULL AND match_name <> ''
),
typed_matches AS (
    SELECT match_name, tournament, match_url, team1, team2, CASE WHEN winner NOT IN ('', 'None') THEN winner END AS winner, CASE WHEN loser NOT IN ('', 'None') THEN loser END AS loser,
           score, match_type, patch, date_key AS date, CASE WHEN regexp_full_match(BO, '-?[0-9]+') THEN TRY_CAST(BO AS INTEGER) END AS bo, CASE WHEN regexp_full_match(trim(game_urls), '\[\s*((''[^'']*''|"[^"]*")(\s*,\s*(''[^'']*''|"[^"]*"))*)?\s*\]') THEN list_transform(regexp_extract_all(game_urls, '''[^'']*''|"[^"]*"'), lambda x: replace(substring(x, 2, length(x) - 2), '\xa0', chr(160))) END AS game_urls
    FROM dated_matches
    QUALIFY row_number() OVER (PARTITION BY match_name, tournament, date_key
        ORDER BY dated_matches.match_url NULLS FIRST, dated_matches.team1 NULLS FIRST, dated_matches.team2 NULLS FIRST, dated_matches.winner NULLS FIRST,
                 dated_matches.loser NULLS FIRST, dated_matches.score NULLS FIRST, dated_matches.match_type NULLS FIRST, dated_matches.patch NULLS FIRST,
                 dated_matches.BO NULLS FIRST, dated_matches.game_urls NULLS FIRST, dated_matches.extras NULLS FIRST) = 1
)
SELECT match_name, tournament, team1, team2, winner, loser, score, match_type, patch, date, bo FROM typed_matches WHERE winner IS NOT NULL
