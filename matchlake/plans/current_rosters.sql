-- Current S16 rosters.
WITH named_lines AS (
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
played AS (SELECT player_name, team, CAST(count(*) AS BIGINT) AS games_played, max(date) AS last_game
           FROM enriched WHERE season = 'S16' AND player_name IS NOT NULL AND team IS NOT NULL GROUP BY ALL),
latest AS (SELECT * FROM played QUALIFY row_number() OVER (PARTITION BY player_name
           ORDER BY last_game DESC NULLS LAST, games_played DESC, team) = 1)
SELECT team, player_name, games_played, last_game FROM latest
QUALIFY row_number() OVER (PARTITION BY team ORDER BY games_played DESC, player_name) <= 5
