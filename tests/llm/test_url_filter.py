"""URL verdicts against trying every rule on every url, over random made-up rules and urls."""

from __future__ import annotations

import random
import re

from inspectra.llm.url_filter import RULES, RULES_SCHEMA, judge_urls, url_verdicts


def by_trial(url, rules, otherwise="allow"):
    m = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = (re.sub("[A-Z]", lambda c: c[0].lower(), m[1]), m[2]) if m else ("", "")
    fits = [
        (len(h) + len(p), len(h), v, h + p)
        for h, p, v in rules
        if None not in (h, p, v) and (host == h or host.endswith("." + h)) and path.startswith(p)
    ]
    best = max(fits, default=(0, 0, otherwise, None))
    return host, path, best[3], best[2]


def test_random_rules_and_urls(spark):
    rng = random.Random(4)
    label = lambda: rng.choice(["a", "b", "com", "net", "a-b", "x"])
    host = lambda: ".".join(label() for _ in range(rng.randint(1, 4)))
    path = lambda: "/" + "/".join(rng.choice(["en", "e", "fr", ""]) for _ in range(rng.randint(0, 3)))
    rules = [(host(), path(), rng.choice(["allow", "block"])) for _ in range(150)] + [("a", None, "block"), ("com", "", "block")]
    urls = [f"HTTP://{host().title()}{path()}{rng.choice(['', '?q=1', '#top'])}" for _ in range(3000)]
    urls += [None, "", "no scheme", "://", "http://", "http://a?x/://b", "http://com/" + "e/" * 5000] + ["http://hot.com/en/"] * 1500
    pages = spark.createDataFrame([(i % 4000, u, "x") for i, u in enumerate(urls)], "page_id long, url string, host string")
    got = judge_urls(pages, spark.createDataFrame(rules, RULES_SCHEMA), ranges=13).collect()
    key = lambda r: tuple(str(x) for x in r)
    assert sorted(map(tuple, got), key=key) == sorted(((i % 4000, *by_trial(u, rules)) for i, u in enumerate(urls)), key=key)


def test_no_pages_and_no_rules(spark):
    pages = spark.createDataFrame([(1, "http://a.com/")], "page_id long, url string")
    none = spark.createDataFrame([], RULES_SCHEMA)
    assert [tuple(r) for r in judge_urls(pages, none).collect()] == [(1, "a.com", "/", None, "allow")]
    assert judge_urls(pages.limit(0), none).count() == 0


def test_site_rules_on_the_small_table(spark, small):
    urls = {r.page_id: r.url for r in spark.read.parquet(f"{small}/pages.parquet").select("page_id", "url").collect()}
    rows = url_verdicts(spark, small).collect()
    assert len(rows) == len(urls)
    for r in rows:
        assert tuple(r)[1:] == by_trial(urls[r.page_id], RULES)
