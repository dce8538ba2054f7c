import random

from matchlake.llm.url_filter import ALLOW, BLOCK, Rule, judge_urls, learn, slot

RULES = [Rule(ALLOW, "org", "/"), Rule(BLOCK, "example.org", "/es/"), Rule(BLOCK, "spam.com", "/"), Rule(ALLOW, "com", "/fr/")]


def test_longest_rule_and_odd_urls(spark):
    cases = {
        "https://a.Example.ORG/es/1?x#y": ("a.example.org", "/es/1", "example.org/es/", BLOCK),
        "http://example.org/ES/": ("example.org", "/ES/", "org/", ALLOW),
        "x://badexample.org/es/": ("badexample.org", "/es/", "org/", ALLOW),
        "http://org": ("org", "", None, None),
        "http://a.com/fr/?q=http://b.org/": ("a.com", "/fr/", "com/fr/", ALLOW),
        "http://a.com?x/fr/": ("a.com", "", None, None),
        "a.org/es/": ("", "", None, None), "": ("", "", None, None), None: ("", "", None, None),
        "http://x.com/" + "y" * 50_000: ("x.com", "/" + "y" * 50_000, None, None),
    }
    df = spark.createDataFrame([(i, u, "z") for i, u in enumerate(cases)], "page_id long, url string, host string")
    got = {r.page_id: r for r in judge_urls(df, RULES).collect()}
    for i, (host, path, rule, verdict) in enumerate(cases.values()):
        assert (got[i].host, got[i].path, got[i].rule) == (host, path, rule)
        assert got[i].verdict == verdict or rule is None and got[i].verdict in (ALLOW, BLOCK)
    assert judge_urls(df.limit(0), RULES).count() == 0


def test_model_carries_over_to_hosts_without_rules(spark):
    rng = random.Random(6)
    good = lambda: "-".join(rng.choice(["news", "paper", "school", "river"]) for _ in range(3))
    bad = lambda: "".join(rng.choice(["x9", "casino", "w1n", "$$"]) for _ in range(4))
    rows = [(f"http://a.org/{good()}", None) for _ in range(400)] + [(f"http://a.spam.com/{bad()}", None) for _ in range(400)]
    rows += [(f"http://b.net/{good()}", ALLOW) for _ in range(100)] + [(f"http://b.net/{bad()}", BLOCK) for _ in range(100)]
    df = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "page_id long, url string, want string")
    got = {r.page_id: r.verdict for r in judge_urls(df, RULES).collect()}
    assert sum(got[i] == w for i, (_, w) in enumerate(rows) if w) >= 190


def test_every_judged_url_is_counted(spark):
    rows = [(f"http://a.org/{i}", ALLOW) for i in range(12_000)] + [("http://b.com/", BLOCK)] * 3
    model, _ = learn(spark.createDataFrame(rows, "url string, verdict string"))
    # A URL's end is counted once. A fifth of the URLs is set aside.
    assert 9_300 < model.counts[ALLOW][slot("\x03")] < 9_900
    assert model.counts[BLOCK][slot("\x03")] <= 1
