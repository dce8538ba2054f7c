-- Typed player lines, one per game, game number, player and team.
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
)
SELECT * FROM typed_player_games
