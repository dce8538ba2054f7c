-- Listed game URLs not yet landed as team-game rows.
WITH items AS (SELECT unnest(CASE WHEN regexp_full_match(trim(game_urls), '\[\s*((''[^'']*''|"[^"]*")(\s*,\s*(''[^'']*''|"[^"]*"))*)?\s*\]') THEN list_transform(regexp_extract_all(game_urls, '''[^'']*''|"[^"]*"'), lambda x: replace(substring(x, 2, length(x) - 2), '\xa0', chr(160))) END) AS game_url FROM raw_matches)
SELECT DISTINCT game_url FROM items WHERE game_url IS NOT NULL AND game_url NOT IN (SELECT game_url FROM raw_games WHERE game_url IS NOT NULL)
