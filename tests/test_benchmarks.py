"""Role benchmarks against exact ranks, on made-up player lines."""

import bisect
import random

from matchlake import jobs
from matchlake.plans import benchmarks as B
from matchlake.sources.tables import Lake


def summaries(spark, lines, listed):
    games = spark.createDataFrame(lines, "game_url string, champion string, kills int, deaths int, assists int, cs int")
    matches = spark.createDataFrame([(f"T{season}", patch, None, [url]) for url, season, patch in listed],
                                    "tournament string, patch string, date date, game_urls array<string>")
    tournaments = spark.createDataFrame([(f"T{s}", s, "EU") for s in {s for _, s, _ in listed} if s],
                                        "tournament_name string, season string, region string")
    roles = spark.createDataFrame([("Ahri", "MID"), ("Jinx", "ADC"), ("Nobody", "")], "champion_name string, primary_role string")
    return B.role_summaries(games, matches, tournaments, roles)


def made_up_lines(season, n, seed):
    rng = random.Random(seed)
    lines = [(f"{season}-{i}", rng.choice(["Ahri", "Jinx", "Nobody", "Unknown", None]), int(rng.expovariate(0.2)),
              rng.choice([0, 1, 2, 5, None]), rng.randrange(20), rng.randrange(100, 400)) for i in range(n)]
    return lines, [(line[0], season, rng.choice(["14.1", "14.2", None])) for line in lines]


def expected(lines, listed):
    place = {url: (season, patch) for url, season, patch in listed}
    groups = {}
    for url, champion, k, d, a, cs in lines:
        role = {"Ahri": "MID", "Jinx": "ADC"}.get(champion)
        season, patch = place.get(url, (None, None))
        kda = None if d is None else (k + a) / (d or 1)
        for m, v in zip(B.MEASURES, (k, d, a, cs, kda)):
            for level in (("patch", season, patch), ("season", season, None), ("all", None, None)):
                if role and v is not None:
                    groups.setdefault((*level, role, m), []).append(v)
    return groups


def check(got, lines, listed):
    groups = expected(lines, listed)
    rows = {tuple(r)[:5]: r for r in got.collect()}
    assert rows.keys() == groups.keys()
    for key, values in groups.items():
        values.sort()
        assert rows[key]["items"] == len(values)
        for name, share in B.SHARES.items():
            v = rows[key][name]
            assert bisect.bisect_left(values, v) <= (share + 0.01) * len(values)
            assert bisect.bisect_right(values, v) >= (share - 0.01) * len(values)


def test_later_seasons_build_on_stored_summaries(spark, scratch_dir):
    lake = Lake(spark, scratch_dir)
    old, new, again = made_up_lines("S1", 30_000, 1), made_up_lines("S2", 9_000, 2), made_up_lines("S2", 12_000, 3)
    unlisted = [("nowhere", "Ahri", 3, 0, 4, 200)]
    check(jobs.role_benchmarks_into(lake, lambda: summaries(spark, old[0] + unlisted, old[1]), add=True), old[0] + unlisted, old[1])
    for season in (new, again):
        got = jobs.role_benchmarks_into(lake, lambda: summaries(spark, *season), add=True)
        check(got, old[0] + unlisted + season[0], old[1] + season[1])


def test_no_lines(spark, scratch_dir):
    assert jobs.role_benchmarks_into(Lake(spark, scratch_dir), lambda: summaries(spark, [], [])).count() == 0
