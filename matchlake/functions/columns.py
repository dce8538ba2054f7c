"""Column expressions that parse and clean scraped text.

Every function maps ``Column -> Column`` with built-in Spark expressions, so
they stay inside whole-stage code generation and never fail on bad input:
unparsable text gives NULL (or the documented default), whatever the
session's ANSI setting.
"""

from __future__ import annotations

import math
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Spellings the scraped tables use for a missing value, besides NULL.
MISSING_SPELLINGS = ("", "-", "None")

#: Strict integer text: an optional minus and digits, nothing else.
INT_PATTERN = r"^-?[0-9]+\z"
#: Strict decimal text: optional minus, digits, an optional dot, optional digits.
FLOAT_PATTERN = r"^-?[0-9]+\.?[0-9]*\z"
#: Calendar date text.
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
#: One quoted list item; a backslash takes the next character with it.
_ITEM = r"""(?:'(?:[^'\\]++|\\.)*+'|"(?:[^"\\]++|\\.)*+")"""
#: A whole list of quoted items.
LIST_PATTERN = rf"(?s)^\s*\[\s*(?:{_ITEM}(?:\s*,\s*{_ITEM})*+)?\s*\]\s*\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_if_missing(c, spellings=MISSING_SPELLINGS) -> Column:
    """NULL for NULL or any of ``spellings``; the text otherwise."""
    c = _col(c)
    return F.when(~c.isin(*spellings), c)


def clean_int(c) -> Column:
    """Integer when the text is an optional minus and digits within 32 bits."""
    c = _col(c)
    return F.when(c.rlike(INT_PATTERN), c.try_cast("int"))


def clean_float(c) -> Column:
    """Double when the text is optional minus, digits, optional dot and digits.

    ``5.`` passes; ``.5``, ``1e3``, ``1,234`` and ``NaN`` give NULL.
    """
    c = _col(c)
    return F.when(c.rlike(FLOAT_PATTERN), c.try_cast("double"))


def parse_percent(c) -> Column:
    """Percentage text to a fraction: every ``%`` removed, then divided by 100."""
    return clean_float(F.regexp_replace(_col(c), "%", "")) / F.lit(100)


def parse_duration(c) -> Column:
    """``mm:ss`` text to seconds from its first two parts; bare integers pass."""
    c = _col(c)
    parts = F.split(c, ":")
    minutes = clean_int(F.get(parts, 0))
    seconds = clean_int(F.get(parts, 1))
    with_colon = F.try_add(F.try_multiply(minutes, F.lit(60)), seconds)
    return F.when(c.contains(":"), with_colon).otherwise(clean_int(c))


def parse_gold(c) -> Column:
    """Gold text to an amount: ``69.5k`` is 69500 by exact decimal arithmetic.

    The number before a final ``k`` is multiplied by 1000 and truncated; a
    bare integer passes; anything else is NULL.
    """
    c = _col(c)
    number = F.substring(c, F.lit(1), F.length(c) - F.lit(1))
    thousands = F.when(
        number.rlike(r"^-?([0-9]+\.?[0-9]*|\.[0-9]+)\z"),
        (number.try_cast("decimal(30,10)") * F.lit(1000)).try_cast("int"))
    return F.when(c.endswith("k"), thousands).otherwise(clean_int(c))


def parse_flag(c) -> Column:
    """Three-valued flag: NULL, ``""`` and ``None`` are NULL; ``True``/``true`` true."""
    c = _col(c)
    return F.when(~c.isin("", "None"), c.isin("True", "true"))


def parse_date(c) -> Column:
    """``yyyy-MM-dd`` text to a date; impossible dates and other text give NULL."""
    c = _col(c)
    return F.when(c.rlike(DATE_PATTERN), F.try_to_date(c, "yyyy-MM-dd"))


def url_id(c, marker: str = "player-stats/", as_int: bool = True) -> Column:
    """Digits right after ``marker`` and followed by ``/``; NULL when absent."""
    pattern = re.escape(marker) + "([0-9]+)/"
    digits = F.nullif(F.regexp_extract(_col(c), pattern, 1), F.lit(""))
    return digits.try_cast("int") if as_int else digits


def game_id(c) -> Column:
    """The numeric id in a ``/game/stats/N/`` URL, as text; NULL when absent."""
    return url_id(c, "/game/stats/", as_int=False)


def parse_list(c) -> Column:
    """Python list text to an array of strings.

    Items may be single- or double-quoted; names stay intact (spaces,
    apostrophes, accents).  A ``\\xNN`` escape, which Python writes for
    characters such as the no-break space, is read as that character.
    ``[]`` is empty; NULL, ``""``, ``None`` and unparsable text give NULL.
    """
    c = _col(c)
    json_text = F.regexp_replace(F.when(c.rlike(LIST_PATTERN), c), r"\\x([0-9a-fA-F]{2})", r"\\u00$1")
    return F.from_json(
        json_text, "array<string>",
        {"allowSingleQuotes": "true",
         "allowBackslashEscapingAnyCharacter": "true",
         "mode": "PERMISSIVE"})


def list_text(c) -> Column:
    """An array of strings rendered as Python list text, ``['a', "b'c"]``.

    Items holding a single quote and no double quote are double-quoted, as
    Python prints them; backslashes, quotes, tabs, line breaks and the
    no-break space are escaped.  NULL stays NULL.
    """
    def escape(x, quote):
        x = F.replace(x, F.lit("\\"), F.lit("\\\\"))
        if quote == "'":
            x = F.replace(x, F.lit("'"), F.lit("\\'"))
        for raw, esc in (("\n", "\\n"), ("\r", "\\r"), ("\t", "\\t"),
                         (" ", "\\xa0")):
            x = F.replace(x, F.lit(raw), F.lit(esc))
        return x

    def item(x):
        double = x.contains("'") & ~x.contains('"')
        return F.when(double, F.concat(F.lit('"'), escape(x, '"'), F.lit('"'))) \
            .otherwise(F.concat(F.lit("'"), escape(x, "'"), F.lit("'")))

    c = _col(c)
    return F.when(
        c.isNotNull(),
        F.concat(F.lit("["), F.array_join(F.transform(c, item), ", "), F.lit("]")))


def best_of(score) -> Column:
    """Series length ``2 * max - 1`` of a score such as ``2 - 1``.

    NULL unless the score splits at ``-`` into exactly two integer parts.  An
    undecided series is not corrected: ``1 - 1`` gives 1 and ``0 - 0`` -1.
    """
    parts = F.transform(F.split(_col(score), "-"), lambda p: F.trim(p))
    numbers = F.transform(parts, lambda p: p.try_cast("int"))
    valid = (F.size(parts) == 2) & F.forall(parts, lambda p: p.rlike(r"^\+?[0-9]+\z")) \
        & F.forall(numbers, lambda n: n.isNotNull())
    return F.when(valid, F.try_subtract(F.try_multiply(F.array_max(numbers), F.lit(2)), F.lit(1)))


def parse_score(score) -> Column:
    """``a - b`` to a struct ``(score1, score2)`` of game wins.

    A missing or empty part counts 0; any present part that is not an
    integer, or NULL text, gives ``(0, 0)``.
    """
    score = _col(score)
    parts = F.transform(F.split(score, "-"), lambda p: F.trim(p))
    first = F.get(parts, 0)
    second = F.get(parts, 1)

    def side(p):
        return F.when(p.isNull() | (p == ""), F.lit(0)).otherwise(
            F.when(p.rlike(r"^[+-]?[0-9]+\z"), p.try_cast("int")))

    s1, s2 = side(first), side(second)
    ok = score.isNotNull() & (score != "") & s1.isNotNull() & s2.isNotNull()
    return F.struct(F.when(ok, s1).otherwise(0).alias("score1"),
                    F.when(ok, s2).otherwise(0).alias("score2"))


def winner_loser(team1, team2, class1, class2) -> Column:
    """Struct ``(winner, loser)`` from which team cell has ``text_victory``.

    team1 is tested first; with neither marked both are NULL.
    """
    team1, team2, class1, class2 = map(_col, (team1, team2, class1, class2))
    first = F.coalesce(class1, F.lit("")).contains("text_victory")
    second = F.coalesce(class2, F.lit("")).contains("text_victory")
    winner = F.when(first, team1).when(second, team2)
    loser = F.when(first, team2).when(second, team1)
    return F.struct(winner.alias("winner"), loser.alias("loser"))


def canonical_match_url(href, base_url: str) -> Column:
    """Match links point at the series summary, as absolute URLs.

    ``page-game`` and ``page-preview`` become ``page-summary``; a relative
    link is rebased onto ``base_url/game/stats/`` using its part after the
    last ``/game/stats/``.
    """
    h = F.trim(_col(href))
    h = F.replace(F.replace(h, F.lit("page-game"), F.lit("page-summary")),
                  F.lit("page-preview"), F.lit("page-summary"))
    rebased = F.concat(F.lit(base_url.rstrip("/") + "/game/stats/"),
                       F.substring_index(h, "/game/stats/", -1))
    return F.when(h.startswith("http"), h).otherwise(rebased)


def canonical_game_url(href, base_url: str) -> Column:
    """Game links: ``..`` removed and the host prefixed."""
    return F.concat(F.lit(base_url.rstrip("/")), F.replace(_col(href), F.lit(".."), F.lit("")))


def _python_int(text: Column) -> Column:
    """Integer the way Python's ``int()`` reads trimmed decimal text."""
    t = F.trim(text)
    return F.when(t.rlike(r"^[+-]?[0-9]+\z"), t.try_cast("int"))


def parse_kda(kda_text) -> Column:
    """``k/d/a`` to a struct of three ints, all 0 unless three integers."""
    parts = F.split(_col(kda_text), "/")
    nums = F.transform(parts, _python_int)
    ok = (F.size(parts) == 3) & F.forall(nums, lambda x: x.isNotNull())
    return F.struct(*[F.when(ok, F.get(nums, i)).otherwise(0).alias(n)
                      for i, n in enumerate(("kills", "deaths", "assists"))])


def parse_cs(cs_text) -> Column:
    """cs is the first whitespace-separated token as an int, else 0."""
    tokens = F.split(F.trim(_col(cs_text)), r"\s+")
    return F.coalesce(_python_int(F.get(tokens, 0)), F.lit(0))


def parse_game_number(label) -> Column:
    """``Game N`` to N; anything else, or no label, gives 1."""
    label = F.coalesce(_col(label), F.lit(""))
    n = _python_int(F.replace(label, F.lit("Game"), F.lit("")))
    return F.when(label.contains("Game"), F.coalesce(n, F.lit(1))).otherwise(1)


def parse_scoreline(kda_text, cs_text, label) -> Column:
    """Kills, deaths, assists, cs and game number of one player line."""
    kda = parse_kda(kda_text)
    return F.struct(kda["kills"].alias("kills"), kda["deaths"].alias("deaths"),
                    kda["assists"].alias("assists"), parse_cs(cs_text).alias("cs"),
                    parse_game_number(label).alias("game_number"))


def kda_ratio(kills, deaths, assists) -> Column:
    """``k + a`` when deaths is 0, else ``(k + a) / d``; NULL if any is NULL."""
    k, d, a = map(_col, (kills, deaths, assists))
    total = (k + a).cast("double")
    return F.when(k.isNotNull() & d.isNotNull() & a.isNotNull(),
                  F.when(d == 0, total).otherwise(total / d))


def half_up(num, den, digits: int) -> Column:
    """``num / den`` rounded half away from zero, exactly, for integer inputs.

    NULL for a NULL or zero denominator.  Exact because it stays in integer
    arithmetic: ``(2 |n| 10^d + den) div (2 den)``.
    """
    n, d = _col(num).cast("long"), _col(den).cast("long")
    scale = 10 ** digits
    q = F.call_function("div", F.abs(n) * F.lit(2 * scale) + d, d * F.lit(2))
    return F.when(d.isNotNull() & (d != 0),
                  (F.signum(n) * q).cast("double") / F.lit(float(scale)))


def safe_rate(num, den, digits: int = 3) -> Column:
    """Rounded ratio of two counts; NULL for a zero or NULL denominator."""
    return half_up(num, den, digits)


def mean_half_up(c, digits: int) -> Column:
    """Aggregate: mean of an integer column, NULLs skipped, rounded half up."""
    c = _col(c)
    return half_up(F.sum(c), F.count(c), digits)


#: Parts that a fraction of a KDA ratio is counted in. Every death count up to
#: 42 divides it; the next multiple would not fit 64 bits.
KDA_PARTS = math.lcm(*range(1, 43))


def kda_terms(kills, deaths, assists) -> tuple[Column, Column]:
    """The whole part of a KDA ratio, NULL if an input is, and the fraction in ``KDA_PARTS``.

    A line of more than 42 deaths is off by less than its deaths over ``KDA_PARTS``.
    """
    k, d, a = (_col(c).cast("long") for c in (kills, deaths, assists))
    known = k.isNotNull() & d.isNotNull() & a.isNotNull()
    whole = F.when(known, F.when(d == 0, k + a).otherwise(F.call_function("div", k + a, d)))
    fraction = F.when(known & (d != 0), (k + a) % d * F.call_function("div", F.lit(KDA_PARTS), d)).otherwise(0)
    return whole, fraction.cast("decimal(18,0)")


def mean_of_terms(whole, fraction, count, digits: int = 2) -> Column:
    """The mean of ``count`` KDA ratios from the sums of their terms, rounded half up."""
    parts = F.lit(KDA_PARTS).cast("decimal(18,0)")
    s = _col(whole).cast("decimal(20,0)") * parts + _col(fraction)
    n = _col(count).cast("decimal(18,0)") * parts
    scale = 10 ** digits
    q = F.call_function("div", F.abs(s) * F.lit(2 * scale) + n, n * F.lit(2))
    return F.when(n > 0, (F.signum(s) * q).cast("double") / F.lit(float(scale)))


def mean_kda_half_up(kills, deaths, assists, digits: int = 2) -> Column:
    """Aggregate: mean of per-row KDA ratios, rounded half up to ``digits``.

    The ratios are summed as integers, so the sum does not depend on row order
    and the rounding is decided on the exact mean rather than on binary
    floating point.  Rows with a NULL input are skipped.
    """
    whole, fraction = kda_terms(kills, deaths, assists)
    return mean_of_terms(F.sum(whole), F.sum(fraction), F.count(whole), digits)


def surrogate_key(*cols) -> Column:
    """Stable key: lower-case hex MD5 of the UTF-8 text.

    One column hashes its text; several are joined with ``-`` after writing
    NULL as ``_null_``.
    """
    cols = [_col(c) for c in cols]
    if len(cols) == 1:
        return F.md5(cols[0].cast("binary"))
    text = F.concat_ws("-", *[F.coalesce(c.cast("string"), F.lit("_null_")) for c in cols])
    return F.md5(text.cast("binary"))


def format_duration(c) -> Column:
    """Seconds text to ``m:ss``; NULL unless a non-negative integer."""
    c = _col(c)
    n = F.when(c.rlike(r"^[0-9]+\z"), c.try_cast("long"))
    minutes = F.floor(n / F.lit(60)).cast("long").cast("string")
    seconds = F.lpad(F.pmod(n, F.lit(60)).cast("string"), 2, "0")
    return F.when(n.isNotNull(), F.concat(minutes, F.lit(":"), seconds))


def clean_text(c) -> Column:
    """Keeps Unicode letters, marks, digits, connectors, dots and white space."""
    return F.regexp_replace(_col(c), r"(?U)[^\w.\s]", "")


def clean_value_int(c) -> Column:
    """Lenient integer cleaning of a cell: trimmed, placeholders NULL.

    ``-`` and ``""`` are NULL; exactly one colon is deleted (``32:15`` gives
    3215) and more than one gives NULL; then an optional sign and digits
    within 32 bits, else NULL.
    """
    t = F.trim(_col(c))
    colons = F.size(F.split(t, ":")) - F.lit(1)
    joined = F.when(colons == 0, t).when(colons == 1, F.replace(t, F.lit(":"), F.lit("")))
    value = F.when(joined.rlike(r"^[+-]?[0-9]+\z"), joined.try_cast("int"))
    return F.when(t.isNotNull() & ~t.isin("", "-"), value)


def json_map(c) -> Column:
    """JSON object text to a string map; NULL when empty or unparsable."""
    c = _col(c)
    parsed = F.from_json(c, "map<string,string>", {"mode": "PERMISSIVE"})
    return F.when(F.trim(c).startswith("{"), parsed)
