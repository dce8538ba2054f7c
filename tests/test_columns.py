"""Column parsers on the documented cases, including malformed text."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from matchlake.functions import columns as C


def one(spark, fn, values, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {dtype}")
    return [r[0] for r in df.select(fn(F.col("x"))).collect()]


def test_clean_int(spark):
    assert one(spark, C.clean_int, ["12", "-3", "+5", "1.0", "None", "-", "", "99999999999", None, " 5 "]) == \
        [12, -3, None, None, None, None, None, None, None, None]


def test_clean_float(spark):
    assert one(spark, C.clean_float, ["3.5", "5.", ".5", "1e3", "1,234", "NaN", ""]) == \
        [3.5, 5.0, None, None, None, None, None]


def test_parse_percent(spark):
    assert one(spark, C.parse_percent, ["62.5%", "50", "-", "NaN", "%"]) == [0.625, 0.5, None, None, None]


def test_parse_duration(spark):
    assert one(spark, C.parse_duration, ["32:15", "1935", "1:02:03", "-", "a:b", "None", None]) == \
        [1935, 1935, 62, None, None, None, None]


def test_parse_gold(spark):
    assert one(spark, C.parse_gold, ["69.5k", "64.1k", "900", "None", "k", "", "-"]) == \
        [69500, 64100, 900, None, None, None, None]


def test_parse_flag(spark):
    assert one(spark, C.parse_flag, ["True", "true", "False", "yes", "-", "None", "", None]) == \
        [True, True, False, False, False, None, None, None]


def test_parse_date(spark):
    assert one(spark, C.parse_date, ["2026-01-10", "2024-02-30", "", "None", "TBD"]) == \
        [dt.date(2026, 1, 10), None, None, None, None]


def test_url_id(spark):
    assert one(spark, C.url_id, ["./player-stats/48/season-S16/", "/other/", "player-stats/99999999999/"]) == \
        [48, None, None]


def test_parse_list(spark):
    # Names made up for the test.
    got = one(spark, C.parse_list, ["['Bru Eshak', \"Quo'Olt\"]", '["a","b"]', "[]", "None", "", None,
                                    "['a\\xa0b']", "['broken'", "['a'] x]", "['a']]", "[1, 2]", "['a' 'b']"])
    assert got == [["Bru Eshak", "Quo'Olt"], ["a", "b"], [], None, None, None, ["a b"], None, None, None, None, None]


def test_parse_long_list(spark):
    items = [f"name {i}" for i in range(20_000)]
    assert one(spark, C.parse_list, [str(items)]) == [items]


def test_list_text_round_trip(spark):
    items = [["Bru Eshak", "Quo'Olt", "a b", 'say "x"'], [], None]
    df = spark.createDataFrame([(v,) for v in items], "x array<string>")
    back = [r[0] for r in df.select(C.parse_list(C.list_text("x"))).collect()]
    assert back == items


def test_best_of(spark):
    assert one(spark, C.best_of, ["2 - 1", "3 - 0", "1 - 1", "0 - 0", "FF - 1", "vs", None, "99999999999 - 1"]) == \
        [3, 5, 1, -1, None, None, None, None]


def test_parse_score(spark):
    got = one(spark, C.parse_score, ["2 - 1", "2", "FF - 1", None, "vs"])
    assert [tuple(r) for r in got] == [(2, 1), (2, 0), (0, 0), (0, 0), (0, 0)]


def test_scoreline(spark):
    df = spark.createDataFrame([("3/0/4", "200 CS", "Game 2"), ("3/0", "", "Summary"), (None, None, None)],
                               "k string, c string, g string")
    got = [tuple(r[0]) for r in df.select(C.parse_scoreline("k", "c", "g")).collect()]
    assert got == [(3, 0, 4, 200, 2), (0, 0, 0, 0, 1), (0, 0, 0, 0, 1)]


def test_kda_ratio(spark):
    df = spark.createDataFrame([(3, 0, 4), (1, 2, 6), (1, None, 6)], "k int, d int, a int")
    assert [r[0] for r in df.select(C.kda_ratio("k", "d", "a")).collect()] == [7.0, 3.5, None]


def test_half_up_is_exact(spark):
    df = spark.createDataFrame([(201, 400), (1, 0), (2, 3), (1, None), (5, 8)], "n long, d long")
    assert [r[0] for r in df.select(C.safe_rate("n", "d", 3)).collect()] == [0.503, None, 0.667, None, 0.625]


def test_mean_kda(spark):
    df = spark.createDataFrame([(3, 0, 4), (1, 3, 1)], "k int, d int, a int")
    assert df.agg(C.mean_kda_half_up("k", "d", "a")).collect()[0][0] == 3.83
    # (8/17 + 9/17) / 8 is 0.125, and (18/41 + 23/41) / 8 too.
    for deaths, sums in ((17, (8, 9)), (41, (18, 23))):
        rows = [(n, deaths, 0) for n in sums] + [(0, 0, 0)] * 6 + [(None, 1, 1)]
        df = spark.createDataFrame(rows, "k int, d int, a int")
        assert df.agg(C.mean_kda_half_up("k", "d", "a")).collect()[0][0] == 0.13
    assert df.filter("k is null").agg(C.mean_kda_half_up("k", "d", "a")).collect()[0][0] is None


def test_format_duration(spark):
    assert one(spark, C.format_duration, ["1935", "65", "0", "x", "", "-"]) == ["32:15", "1:05", "0:00", None, None, None]


def test_clean_text(spark):
    assert one(spark, C.clean_text, ["é-a.b", "Fox & Hound", "한국_팀", None]) == ["éa.b", "Fox  Hound", "한국_팀", None]


def test_clean_value(spark):
    assert one(spark, C.clean_value_int, [" 7 ", "32:15", "1:2:3", "-", "None", "", None]) == \
        [7, 3215, None, None, None, None, None]


def test_surrogate_key(spark):
    import hashlib
    got = one(spark, C.surrogate_key, ["Ana", "ana", "한국"])
    assert got == [hashlib.md5(s.encode()).hexdigest() for s in ["Ana", "ana", "한국"]]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parsers_never_fail(spark, ansi):
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        junk = ["", "-", "None", "NaN", "1e999", "::", "k", "[", "9" * 40, " ", None]
        for fn in (C.clean_int, C.clean_float, C.parse_percent, C.parse_duration, C.parse_gold,
                   C.parse_date, C.url_id, C.parse_list, C.best_of, C.format_duration, C.clean_value_int):
            one(spark, fn, junk)
    finally:
        spark.conf.set("spark.sql.ansi.enabled", "true")
