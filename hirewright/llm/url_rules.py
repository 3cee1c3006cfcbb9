"""Allow and block verdicts for URLs, from given rules and from rules mined out of them.

A given rule names a host and the start of a path. URLs on the hosts that given rules name
serve as labels: those that a rule fits have its verdict, the others were left out of the
rules and have the verdict of URLs without a rule. FP-growth finds combinations of URL
tokens (host labels and path segments) that go with one verdict often enough and surely
enough. Those association rules decide the URLs that no given rule fits. They are looked
up by their rarest token.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirewright.llm.scratch import saved

MIN_SUPPORT = 0.01
MIN_CONFIDENCE = 0.9
LABEL = "verdict="
_CAPITALS, _SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host in small letters and path of a URL; both empty without ``://``."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    url = F.coalesce(url, F.lit(""))
    return F.translate(F.regexp_extract(url, parts, 1), _CAPITALS, _SMALL), F.regexp_extract(url, parts, 2)


def given_rule(host: Column, path: Column, rules: Sequence[tuple[str, str, str]]) -> tuple[Column, Column]:
    """(rule, verdict) of the longest (verdict, host, path) rule that fits; null without one."""
    rule = verdict = F.lit(None).cast("string")
    for said, rule_host, rule_path in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((host == rule_host) | host.endswith(f".{rule_host}")) & path.startswith(rule_path)
        rule = F.when(fits, rule_host + rule_path).otherwise(rule)
        verdict = F.when(fits, said).otherwise(verdict)
    return rule, verdict


def on_named_host(host: Column, rules: Sequence[tuple[str, str, str]]) -> Column:
    """Whether a given rule names the host, whatever the path."""
    named = F.lit(False)
    for rule_host in sorted({r[1] for r in rules}):
        named = named | (host == rule_host) | host.endswith(f".{rule_host}")
    return named


def url_tokens(host: Column, path: Column) -> Column:
    """Distinct tokens: each label of the host and each segment of the path."""
    labels = F.transform(F.split(host, r"\."), lambda t: F.concat(F.lit("host="), t))
    segments = F.transform(F.split(path, "/"), lambda t: F.concat(F.lit("path="), t))
    return F.filter(F.array_distinct(F.concat(labels, segments)), lambda t: ~t.isin("host=", "path="))


def merge_tokens(labelled: DataFrame, min_support: float) -> DataFrame:
    """Frequent tokens and the item that each stands in: columns token and item.

    Tokens that always occur together form one item, so a long path that many URLs share does
    not have to be mined in all its subsets. Tokens are known to occur together by their count
    and the sum of their URLs' hashes.
    """
    each = labelled.select(F.xxhash64("tokens").cast("decimal(20,0)").alias("url"), F.explode("tokens").alias("token"))
    seen = each.groupBy("token").agg(F.count(F.lit(1)).alias("n"), F.sum("url").alias("urls"))
    seen = saved(seen.where(F.col("n") >= min_support * labelled.count()), "url-tokens")
    items = seen.groupBy("n", "urls").agg(F.min("token").alias("item"))
    return saved(seen.join(items, ["n", "urls"]).select("token", "item"), "url-items")


def with_items(rows: DataFrame, items: DataFrame) -> DataFrame:
    """Rows of ``tokens`` with their distinct ``items``; rows without any are left out.

    A row has an item if it has one of its tokens: each of them alone is as good a sign.
    """
    each = rows.withColumn("row", F.monotonically_increasing_id()).withColumn("token", F.explode("tokens")).drop("tokens")
    return each.join(items, "token").groupBy(*[c for c in each.columns if c != "token"]).agg(F.collect_set("item").alias("items")).drop("row")


def mine_rules(labelled: DataFrame, items: DataFrame, min_support: float = MIN_SUPPORT, min_confidence: float = MIN_CONFIDENCE) -> DataFrame:
    """Association rules from rows of ``tokens`` and ``verdict``: index_item, items, verdict, confidence, support.

    ``items`` comes from ``merge_tokens``. The number of rules is bounded by the support, not
    by the number of URLs.
    """
    said = F.array(F.concat(F.lit(LABEL), "verdict"))
    baskets = saved(with_items(labelled, items).select(F.concat("items", said).alias("items")), "url-baskets")
    # URLs without frequent tokens count towards the support as well.
    share = min(1.0, min_support * labelled.count() / max(1, baskets.count()))
    model = FPGrowth(minSupport=share, minConfidence=min_confidence).fit(baskets)
    rules = model.associationRules.where(F.col("consequent")[0].startswith(LABEL))
    rules = rules.select(
        F.array_sort("antecedent").alias("items"), F.substring(F.col("consequent")[0], len(LABEL) + 1, 100).alias("verdict"), "confidence", "support"
    )
    frequency = model.freqItemsets.where(F.size("items") == 1).select(F.col("items")[0].alias("item"), "freq")
    index = rules.select("items", F.explode("items").alias("item")).distinct().join(frequency, "item")
    index = index.groupBy("items").agg(F.min(F.struct("freq", "item"))["item"].alias("index_item"))
    return saved(rules.join(index, "items"), "url-rules")


def apply_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Per ``url`` of distinct rows with ``items``: the verdict (``mined``) and the items (``mined_rule``) of the surest rule.

    Among equally sure rules the one with more support wins, then the first in item order.
    """
    met = urls.select("url", F.col("items").alias("_own"), F.explode("items").alias("index_item")).join(rules, "index_item")
    met = met.where(F.size(F.array_except("items", "_own")) == 0)
    best = F.min(F.struct((-F.col("confidence")).alias("a"), (-F.col("support")).alias("b"), "items", "verdict"))
    best = met.groupBy("url").agg(best.alias("best"))
    return best.select("url", F.col("best.verdict").alias("mined"), F.array_join("best.items", " ").alias("mined_rule"))


def judge_urls(
    pages: DataFrame, rules: Sequence[tuple[str, str, str]], key: str = "page_id", url: str = "url", otherwise: str = "allow"
) -> DataFrame:
    """Per row: ``key``, host, path, rule (the given rule that decided, or null), verdict and
    mined_rule (the tokens of the mined rule that decided, or null).

    URLs that neither kind of rule fits, null ones included, get the verdict ``otherwise``.
    """
    host, path = host_and_path(F.col(url))
    rows = pages.select(key, F.coalesce(F.col(url), F.lit("")).alias("url"), host.alias("host"), path.alias("path"))
    rule, verdict = given_rule(F.col("host"), F.col("path"), rules)
    rows = saved(rows.withColumn("rule", rule).withColumn("given", verdict).withColumn("tokens", url_tokens(F.col("host"), F.col("path"))), "urls")
    # Without the pages that rules for a host leave out, a few blocked folders would block all of it.
    labelled = rows.where(on_named_host(F.col("host"), rules))
    labelled = labelled.select("tokens", F.coalesce("given", F.lit(otherwise)).alias("verdict"))
    items = merge_tokens(labelled, MIN_SUPPORT)
    unknown = rows.where(F.col("given").isNull()).select("url", "tokens").distinct()
    judged = saved(apply_rules(with_items(unknown, items), mine_rules(labelled, items)), "url-verdicts")
    decided = F.coalesce("given", "mined", F.lit(otherwise)).alias("verdict")
    return rows.join(judged, "url", "left").select(key, "host", "path", "rule", decided, F.when(F.col("given").isNull(), F.col("mined_rule")).alias("mined_rule"))
