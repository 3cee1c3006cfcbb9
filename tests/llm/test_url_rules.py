"""Mined URL rules against all token combinations, and how they change verdicts. All URLs are made up."""

import random
import time
from itertools import combinations

from pyspark.sql import functions as F

from hirewright.llm import url_rules as U


def plain_rules(baskets, support, confidence):
    """Verdict and confidence of every combination of tokens that is frequent and sure enough."""
    rules = {}
    for size in range(1, 6):
        for tokens in combinations(sorted({t for b, _ in baskets for t in b}), size):
            inside = [v for b, v in baskets if set(tokens) <= set(b)]
            for verdict in set(inside):
                n = inside.count(verdict)
                if n >= support * len(baskets) and n >= confidence * len(inside):
                    rules[tokens] = verdict, round(n / len(inside), 9)
    return rules


def test_rules_match_all_combinations(spark):
    draw = random.Random(8)
    baskets = []
    for _ in range(120):
        tokens = [t for t in "abcd" if draw.random() < 0.5]
        tokens += ["x", "y"] if "a" in tokens else []  # always beside a, so one item with it
        baskets.append((tokens or ["e"], "block" if "b" in tokens and draw.random() < 0.95 else "allow"))
    labelled = spark.createDataFrame(baskets, "tokens array<string>, verdict string")
    items = U.merge_tokens(labelled, 0.1)
    item_of = dict(map(tuple, items.collect()))
    assert item_of["a"] == item_of["x"] == item_of["y"] and len(set(item_of.values())) == len(item_of) - 2
    found = {tuple(r["items"]): (r["verdict"], round(r["confidence"], 9)) for r in U.mine_rules(labelled, items, 0.1, 0.8).collect()}
    # A combination has the rule of its items.
    for tokens, rule in plain_rules(baskets, 0.1, 0.8).items():
        assert found.pop(tuple(sorted({item_of[t] for t in tokens})), rule) == rule
    assert not found


def test_mined_rules_change_verdicts_both_ways(spark):
    urls = [f"https://shop{i}.net/casino/win{i}" for i in range(50)] + [f"https://blog{i}.net/garden/{i}" for i in range(50)]
    urls += ["https://other.org/casino/win", "https://other.org/garden/rose", "https://other.org/plain"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    block = {r["page_id"]: r for r in U.judge_urls(pages, [("block", f"shop{i}.net", "/") for i in range(50)] + [("allow", "net", "/garden")]).collect()}
    assert [block[i]["verdict"] for i in (100, 101, 102)] == ["block", "allow", "allow"]
    assert block[100]["mined_rule"] == "path=casino" and block[102]["mined_rule"] is None and block[0]["mined_rule"] is None
    allow = {r["page_id"]: r for r in U.judge_urls(pages, [("allow", "net", "/garden"), ("block", "net", "/casino")], otherwise="block").collect()}
    assert [allow[i]["verdict"] for i in (100, 101, 102)] == ["block", "allow", "block"]


def test_long_shared_paths_are_one_item(spark):
    deep = "/".join(f"level{i}" for i in range(40))
    url = F.when(F.col("id") % 10 == 0, F.concat(F.lit(f"https://a.net/{deep}/"), "id")).otherwise(F.concat(F.lit("https://a.net/p"), "id"))
    pages = spark.range(500).select(F.col("id").alias("page_id"), url.alias("url"))
    began = time.monotonic()
    assert U.judge_urls(pages, [("block", "a.net", "/level0/")]).where("verdict = 'block'").count() == 50
    assert time.monotonic() - began < 60
