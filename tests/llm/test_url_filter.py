"""Address rules against a plain version, and the trees against labels that they have not seen; all addresses are made up."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from rosterflow.llm.scratch import Scratch
from rosterflow.llm.url_filter import RULES, Rule, by_rules, judge

ODD = [None, "", "no address", "http://", "https://COM/", "http://example.com", "HTTP://A.Example.COM/en/x?u=http://b.net/es/", "x://www.example.com/en/",
       "http://x.www.example.com/en/a#b", "http://notexample.com/en/1", "http://a.net/es", "http://a.net/es/?a=1", "http://é.net/fr/\U0001f600", "://net/fr/",
       "http://a.com?/en/", "http://net/fr/" + "x/" * 50_000]


def plain(url: str | None) -> tuple:
    found = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host, path = found.groups() if found else ("", "")
    host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fitting = []
    for rule in RULES:
        own, rest = rule.where.split("/", 1)
        if (host == own or host.endswith("." + own)) and path.startswith("/" + rest):
            fitting.append((len(rule.where), rule.where, rule.verdict))
    return (host, path, *(max(fitting)[1:] if fitting else (None, None)))


def test_longest_fitting_rule_decides(spark):
    rows = by_rules(spark.createDataFrame([(u, "extra") for u in ODD], "url string, rule string"), RULES).collect()
    assert [(r.host, r.path, r.rule, r.ruling) for r in rows] == [plain(u) for u in ODD]


def test_trees_tell_unseen_addresses_apart(spark):
    draw = random.Random(2)
    shop = [f"http://s{draw.randint(0, 99999)}-x{draw.randint(0, 999)}.shop.example/buy/{draw.randint(0, 10 ** 9)}?a=1&b=2" for _ in range(900)]
    text = [f"http://{draw.choice(['news', 'blog', 'wiki'])}.site{draw.randint(0, 40)}.example/read/the-story-of-{draw.randint(0, 99)}" for _ in range(900)]
    rows = [(u, int(i < 900), i % 3 == 0, "extra", 5.0) for i, u in enumerate(shop + text)] + [(u, None, False, None, None) for u in ODD]
    urls = by_rules(spark.createDataFrame(rows, "url string, truth int, hidden boolean, tld string, length double"), [Rule("com/", "allow")])
    known = urls.withColumn("blocked", F.when(~F.col("hidden"), F.col("truth")))
    scored = judge(known, Scratch(spark)).collect()
    assert len(scored) == len(rows)
    assert all(0 <= r.block_score <= 1 for r in scored)
    hidden = [r for r in scored if r.hidden]
    assert sum((r.block_score >= 0.5) == bool(r.truth) for r in hidden) >= 0.98 * len(hidden)
    assert {r.tld for r in hidden} == {"extra"}


def test_without_labels_nothing_is_blocked(spark):
    urls = by_rules(spark.createDataFrame([(u,) for u in ODD], "url string"), RULES)
    assert {r.block_score for r in judge(urls.withColumn("blocked", F.lit(None).cast("int")), Scratch(spark)).collect()} == {0.0}
    one_kind = judge(urls.withColumn("blocked", F.lit(1)), Scratch(spark)).collect()
    assert {r.block_score for r in one_kind} == {1.0}
    assert judge(urls.where("false").withColumn("blocked", F.lit(1)), Scratch(spark)).collect() == []
