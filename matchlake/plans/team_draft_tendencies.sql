-- Per team and champion in S15-S16: own picks, bans and rates.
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
named_lines AS (
    SELECT game_url, CASE WHEN regexp_full_match(game_number, '-?[0-9]+') THEN TRY_CAST(game_number AS INTEGER) END AS game_number_key, CASE WHEN player_name NOT IN ('', 'None') THEN player_name END AS player_name, team,
           team_side, CASE WHEN champion NOT IN ('', 'None') THEN champion END AS champion, kills, deaths, assists, cs, extras
    FROM raw_player_games
),
typed_player_games AS (
    SELECT game_url, game_number_key AS game_number, player_name, team, team_side, champion,
           CASE WHEN regexp_full_match(kills, '-?[0-9]+') THEN TRY_CAST(kills AS INTEGER) END AS kills, CASE WHEN regexp_full_match(deaths, '-?[0-9]+') THEN TRY_CAST(deaths AS INTEGER) END AS deaths, CASE WHEN regexp_full_match(assists, '-?[0-9]+') THEN TRY_CAST(assists AS INTEGER) END AS assists, CASE WHEN regexp_full_match(cs, '-?[0-9]+') THEN TRY_CAST(cs AS INTEGER) END AS cs
    FROM named_lines
    WHERE game_url IS NOT NULL AND game_url <> '' AND player_name IS NOT NULL AND player_name <> ''
      AND team IS NOT NULL AND team <> ''
    QUALIFY row_number() OVER (PARTITION BY game_url, game_number_key, player_name, team
        ORDER BY named_lines.team_side NULLS FIRST, named_lines.champion NULLS FIRST, named_lines.kills NULLS FIRST,
                 named_lines.deaths NULLS FIRST, named_lines.assists NULLS FIRST,
                 named_lines.cs NULLS FIRST, named_lines.extras NULLS FIRST) = 1
),
dated_matches AS (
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
),
typed_tournaments AS (
    SELECT DISTINCT trname AS tournament_name, season, region
    FROM raw_tournaments WHERE trname IS NOT NULL AND trname <> ''
),
listed AS (
    SELECT match_name, tournament, date, patch, unnest(list_distinct(game_urls)) AS game_url
    FROM typed_matches
),
enriched AS (
    SELECT p.*, l.tournament, l.patch, l.date, t.season, t.region
    FROM typed_player_games p
    LEFT JOIN listed l ON p.game_url = l.game_url
    LEFT JOIN typed_tournaments t ON l.tournament = t.tournament_name
),
picks_items AS (
    SELECT game_url, team, result, unnest(picks) AS item, unnest(range(1, len(picks) + 1)) AS pos
    FROM typed_games WHERE picks IS NOT NULL
),
draft_picks AS (
    SELECT game_url, team, result, regexp_replace(item, '^\s+|\s+$', '', 'g') AS champion,
           CAST(pos AS INTEGER) AS pick_order, CASE WHEN result = 'WIN' THEN 1 ELSE 0 END AS win
    FROM picks_items
    WHERE item IS NOT NULL AND regexp_replace(item, '^\s+|\s+$', '', 'g') NOT IN ('', 'Noban', 'No ban')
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
),
ctx AS (SELECT DISTINCT game_url, team, season FROM enriched WHERE season IN ('S15', 'S16')),
totals AS (SELECT team, count(DISTINCT game_url) AS total_games FROM ctx GROUP BY team),
picks AS (SELECT p.team, p.champion, count(*) AS times_picked, sum(p.win) AS wins
          FROM draft_picks p JOIN ctx c ON p.game_url = c.game_url AND p.team = c.team GROUP BY ALL),
bans AS (SELECT b.team, b.champion, count(*) AS times_banned
         FROM draft_bans b JOIN ctx c ON b.game_url = c.game_url AND b.team = c.team GROUP BY ALL),
joined AS (SELECT coalesce(p.team, b.team) AS team, coalesce(p.champion, b.champion) AS champion,
                  CAST(coalesce(p.times_picked, 0) AS BIGINT) AS times_picked,
                  CAST(coalesce(b.times_banned, 0) AS BIGINT) AS times_banned, CAST(coalesce(p.wins, 0) AS BIGINT) AS wins
           FROM picks p FULL OUTER JOIN bans b ON p.team = b.team AND p.champion = b.champion)
SELECT j.team, j.champion, j.times_picked, j.times_banned,
       CASE WHEN j.times_picked = 0 THEN 0.0 ELSE CASE WHEN j.times_picked IS NOT NULL AND j.times_picked <> 0 THEN CAST((2 * CAST(j.wins AS BIGINT) * 1000 + j.times_picked) // (2 * j.times_picked) AS DOUBLE) / 1000 END END AS pick_win_rate,
       CAST(t.total_games AS BIGINT) AS total_games,
       CASE WHEN t.total_games IS NOT NULL AND t.total_games <> 0 THEN CAST((2 * CAST(j.times_picked AS BIGINT) * 1000 + t.total_games) // (2 * t.total_games) AS DOUBLE) / 1000 END AS pick_rate,
       CASE WHEN t.total_games IS NOT NULL AND t.total_games <> 0 THEN CAST((2 * CAST(j.times_banned AS BIGINT) * 1000 + t.total_games) // (2 * t.total_games) AS DOUBLE) / 1000 END AS ban_rate
FROM joined j JOIN totals t ON j.team = t.team
