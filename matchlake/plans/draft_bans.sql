-- One row per banned champion of each team-game.
WITH typed_games AS (
    SELECT team, game_url, result, CASE WHEN regexp_full_match(kills, '-?[0-9]+') THEN TRY_CAST(kills AS INTEGER) END AS kills, CASE WHEN regexp_full_match(towers, '-?[0-9]+') THEN TRY_CAST(towers AS INTEGER) END AS towers,
           CASE WHEN regexp_full_match(dragons, '-?[0-9]+') THEN TRY_CAST(dragons AS INTEGER) END AS dragons, CASE WHEN regexp_full_match(barons, '-?[0-9]+') THEN TRY_CAST(barons AS INTEGER) END AS barons,
           CASE WHEN gold LIKE '%k' AND regexp_full_match(substring(gold, 1, length(gold) - 1), '-?([0-9]+\.?[0-9]*|\.[0-9]+)')
                THEN TRY_CAST(TRY_CAST(substring(gold, 1, length(gold) - 1) AS DECIMAL(30, 10)) * 1000 AS INTEGER)
                WHEN gold LIKE '%k' THEN NULL ELSE CASE WHEN regexp_full_match(gold, '-?[0-9]+') THEN TRY_CAST(gold AS INTEGER) END END AS gold,
           CASE WHEN first_blood NOT IN ('', 'None') THEN first_blood IN ('True', 'true') END AS first_blood,
           CASE WHEN first_tower NOT IN ('', 'None') THEN first_tower IN ('True', 'true') END AS first_tower,
           CASE WHEN regexp_full_match(trim(dragon_types), '\[\s*((''[^'']*''|"[^"]*")(\s*,\s*(''[^'']*''|"[^"]*"))*)?\s*\]') THEN list_transform(regexp_extract_all(dragon_types, '''[^'']*''|"[^"]*"'), lambda x: replace(substring(x, 2, length(x) - 2), '\xa0', chr(160))) END AS dragon_types, CASE WHEN regexp_full_match(trim(bans), '\[\s*((''[^'']*''|"[^"]*")(\s*,\s*(''[^'']*''|"[^"]*"))*)?\s*\]') THEN list_transform(regexp_extract_all(bans, '''[^'']*''|"[^"]*"'), lambda x: replace(substring(x, 2, length(x) - 2), '\xa0', chr(160))) END AS bans, CASE WHEN regexp_full_match(trim(picks), '\[\s*((''[^'']*''|"[^"]*")(\s*,\s*(''[^'']*''|"[^"]*"))*)?\s*\]') THEN list_transform(regexp_extract_all(picks, '''[^'']*''|"[^"]*"'), lambda x: replace(substring(x, 2, length(x) - 2), '\xa0', chr(160))) END AS picks
    FROM raw_games
    WHERE game_url IS NOT NULL AND game_url <> '' AND team IS NOT NULL AND team <> ''
    QUALIFY row_number() OVER (PARTITION BY team, game_url
        ORDER BY raw_games.result NULLS FIRST, raw_games.kills NULLS FIRST, raw_games.towers NULLS FIRST, raw_games.dragons NULLS FIRST,
                 raw_games.barons NULLS FIRST, raw_games.gold NULLS FIRST, raw_games.first_blood NULLS FIRST, raw_games.first_tower NULLS FIRST,
                 raw_games.dragon_types NULLS FIRST, raw_games.bans NULLS FIRST, raw_games.picks NULLS FIRST,
                 raw_games.extras NULLS FIRST) = 1
),
bans_items AS (
    SELECT game_url, team, result, unnest(bans) AS item, unnest(range(1, len(bans) + 1)) AS pos
    FROM typed_games WHERE bans IS NOT NULL
),
draft_bans AS (
    SELECT game_url, team, result, regexp_replace(item, '^\s+|\s+$', '', 'g') AS champion,
           CAST(pos AS INTEGER) AS ban_order
    FROM bans_items
    WHERE item IS NOT NULL AND regexp_replace(item, '^\s+|\s+$', '', 'g') NOT IN ('', 'Noban', 'No ban')
)
SELECT * FROM draft_bans
