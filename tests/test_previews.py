"""Previews against a count over all earlier matches, on made-up matches with odd rows."""

import datetime as dt
import random

from matchlake.plans.previews import match_previews

MATCH = "match_name string, tournament string, match_url string, team1 string, team2 string, winner string, date string, game_urls string"


def made_up_tables(seed=5):
    rng = random.Random(seed)
    teams = ["A", "B", "C", "D"]
    matches, lines = [], []
    for i in range(120):
        one, two = rng.sample(teams, 2)
        day = str(dt.date(2024, 1, 1) + dt.timedelta(days=rng.randrange(25)))
        games = [f"g{i}-{g}" for g in range(rng.randrange(3))]
        url = f"http://x/game/stats/{rng.randrange(200)}/{i}" if rng.random() < 0.8 else f"http://x/{i}"
        matches.append((f"m{i}", rng.choice("TU"), url, one, two, rng.choice([one, two, None, ""]), day, str(games)))
        lines += [(g, t, rng.choice("pqrstu")) for g in games for t in (one, two) for _ in range(3) if rng.random() < 0.6]
    odd = [("m", "T", "u1", "A", "A", "A", "2024-01-02", "[]"), ("m", "T", "u2", "A", "", "A", "2024-01-02", "[]"),
           ("m", "T", None, "A", "B", "A", "2024-01-02", "[]"), ("m", "T", "u3", "A", "B", "A", "soon", "[]"),
           ("m", "T", "u4", None, "B", "B", "2024-01-02", "[]"), ("late", "T", "u5", "A", "B", "A", "2024-03-01", None)]
    return matches + matches[:20] + odd, lines


def brute(matches, lines):
    sides = {}
    for _, tournament, url, one, two, winner, date, games in matches:
        if url and one and two and one != two and date != "soon":
            number = url.split("/game/stats/")[1].split("/")[0] if "/game/stats/" in url else -1
            for team, other in ((one, two), (two, one)):
                sides[tournament, url, team] = (date, int(number), url, tournament), other, winner == team, eval(games or "[]")
    out = []
    for (tournament, url, team), (place, other, _, _) in sides.items():
        past = sorted((s for k, s in sides.items() if k[2] == team and s[0][0] < place[0]), key=lambda s: s[0], reverse=True)
        lineups = [sorted({p for g, t, p in lines if t == team and g in s[3]}) for s in past]
        days = (dt.date.fromisoformat(place[0]) - dt.date.fromisoformat(past[0][0][0])).days if past else None
        met = [s for s in past if s[1] == other]
        out.append((tournament, url, team, other, dt.date.fromisoformat(place[0]), len(past), sum(s[2] for s in past),
                    sum(s[2] for s in past[:10]), days, len(met), sum(s[2] for s in met), next(filter(None, lineups), [])))
    return sorted(out, key=str)


def previews(spark, matches, lines):
    players = spark.createDataFrame([(*line, "Ahri") for line in lines], "game_url string, team string, player_name string, champion string")
    return sorted(map(tuple, match_previews(spark.createDataFrame(matches, MATCH), players).collect()), key=str)


def test_equals_a_count_over_all_earlier_matches(spark):
    matches, lines = made_up_tables()
    assert previews(spark, matches, lines) == brute(matches, lines)


def test_later_matches_change_no_preview(spark):
    matches, lines = made_up_tables(6)
    day = "2024-01-12"
    flipped = [(*m[:5], m[3] if m[6] >= day else m[5], *m[6:]) for m in matches if m[6] < "2024-01-20"]
    known = lambda rows: [r for r in rows if str(r[4]) <= day]
    assert known(previews(spark, matches, lines)) == known(previews(spark, flipped, lines))


def test_no_matches(spark):
    assert previews(spark, [], []) == []
