"""Quality rules whose cutoffs limit how many good documents they reject.

Two fixed rules always reject: fewer than 50 words, or more than half of the words in
repeated phrases. Further rules compare a rate of the text with a cutoff. Their cutoffs
are learned per stratum (such as language) from labelled documents: a cutoff is used only
if an exact binomial test shows, for all strata, rules and cutoffs tried together, that
the rule rejects at most its share of good documents. Among those, the strictest is
taken. A stratum with too few labels gets no such rule, so its documents stay.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirewright.llm.columns import SPACES, let, packed, words_of
from hirewright.llm.scratch import saved

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
STATS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# A document breaks a rule when its rate lies above the cutoff. Cutoffs tried, strictest first.
CUTOFFS = {
    "symbols_per_word": (0.05, 0.1, 0.2, 0.4, 0.8),
    "repeated_share": (0.1, 0.2, 0.3, 0.4),
    "duplicate_lines_per_word": (0.02, 0.05, 0.1, 0.2),
    "chars_per_word": (8.0, 10.0, 12.0, 16.0, 24.0),
}


def repeated_words(words: Column) -> Column:
    """Words inside three-word phrases that the text holds twice or more, first ones included."""
    phrases = F.transform(
        F.slice(words, F.lit(1), F.greatest(F.size(words) - 2, F.lit(0))),
        lambda word, i: F.xxhash64(word, F.get(words, i + 1), F.get(words, i + 2)),
    )

    def starts(ordered: Column) -> Column:
        same = lambda p, k: F.coalesce(F.get(ordered, k)["phrase"] == p["phrase"], F.lit(False))
        twice = F.filter(ordered, lambda p, k: same(p, k - 1) | same(p, k + 1))
        return F.sort_array(F.transform(twice, lambda p: p["at"]))

    def covered(at: Column) -> Column:
        zero = F.struct(F.lit(0).alias("end"), F.lit(0).alias("n"))
        step = lambda s, a: F.struct((a + 3).alias("end"), (s["n"] + a + 3 - F.greatest(a, s["end"])).alias("n"))
        return F.aggregate(at, zero, step, lambda s: s["n"])

    def count(found: Column) -> Column:
        placed = F.transform(found, lambda p, i: F.struct(p.alias("phrase"), i.alias("at")))
        repeated = let(F.sort_array(placed), lambda ordered: covered(starts(ordered)))
        return F.when(F.size(F.array_distinct(found)) == F.size(found), F.lit(0)).otherwise(repeated)

    return let(phrases, count)


def text_stats(text: Column) -> Column:
    """Struct of the counts named in ``STATS`` (longs) for one whole text; null counts as empty."""
    content = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(content, "\n"), lambda line: F.btrim(line, F.lit(SPACES)) != "")
    return let(
        words_of(text),
        lambda words: F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            F.regexp_count(content, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
            let(lines, lambda found: F.size(found) - F.size(F.array_distinct(found))).cast("long").alias("n_dup_lines"),
            repeated_words(words).cast("long").alias("n_repeat_words"),
        ),
    )


def base_failed(stats: Column) -> Column:
    return (stats["n_words"] < MIN_WORDS) | (stats["n_repeat_words"] * 100 > stats["n_words"] * MAX_REPEAT_PERCENT)


def _rates(stats: Column) -> dict[str, Column]:
    words = F.greatest(stats["n_words"], F.lit(1))
    return {
        "symbols_per_word": stats["n_symbols"] / words,
        "repeated_share": stats["n_repeat_words"] / words,
        "duplicate_lines_per_word": stats["n_dup_lines"] / words,
        "chars_per_word": stats["word_chars"] / words,
    }


def _log_factorial(n: Column) -> Column:
    """ln n!, from the exact product up to 20 and Stirling's series (error under 1e-12) beyond."""
    x = n.cast("double")
    series = x * F.log(x) - x + 0.5 * F.log(2 * F.pi() * x) + 1 / (12 * x) - 1 / (360 * x**3) + 1 / (1260 * x**5)
    return F.when(n <= 20, F.log(F.factorial(F.least(n, F.lit(20)).cast("int")).cast("double"))).otherwise(series)


def binomial_tail(n: Column, k: Column, p: float) -> Column:
    """P(X <= k) for X ~ Binomial(n, p), summed from k down while terms matter.

    Below k < n * p the terms fall, and past 40 standard deviations they vanish in a
    double, so the sum has in the order of sqrt(n) terms.
    """
    log_top = (
        _log_factorial(n) - _log_factorial(k) - _log_factorial(n - k) + k * F.log(F.lit(p)) + (n - k) * F.log(F.lit(1 - p))
    )
    terms = F.least(k, F.ceil(40 * F.sqrt(n * p * (1 - p))) + 50).cast("int")
    down = F.sequence(F.lit(0), terms)
    zero = F.struct(F.lit(1.0).alias("term"), F.lit(0.0).alias("sum"))
    step = lambda s, i: F.struct(
        (s["term"] * (k - i) / (n - k + i + 1) * ((1 - p) / p)).alias("term"), (s["sum"] + s["term"]).alias("sum")
    )
    total = F.aggregate(down, zero, step, lambda s: s["sum"])
    return F.when(k >= n * p, F.lit(1.0)).otherwise(F.exp(log_top) * total)


def learn_cutoffs(labelled: DataFrame, false_rejection: float = 0.02, doubt: float = 0.05) -> DataFrame:
    """Per stratum and rule the strictest safe cutoff: columns stratum, rule, cutoff.

    ``labelled`` has stratum, stats and good (boolean); rows with null ``good`` are left
    out, and so are documents that the fixed rules reject. All rules together reject at
    most ``false_rejection`` of a stratum's good documents, with probability
    1 - ``doubt`` for all strata at once (Bonferroni over every test made).
    """
    share = false_rejection / len(CUTOFFS)
    rates = _rates(F.col("stats"))
    good = labelled.where(F.col("good") & ~base_failed(F.col("stats")))
    rejected = [F.count_if(rates[rule] > cutoff).alias(f"{rule}:{cutoff}") for rule, cutoffs in CUTOFFS.items() for cutoff in cutoffs]
    counts = good.groupBy("stratum").agg(F.count(F.lit(1)).alias("n"), *rejected)
    tests = F.array(
        *[
            F.struct(F.lit(rule).alias("rule"), F.lit(cutoff).alias("cutoff"), F.col(f"`{rule}:{cutoff}`").alias("k"))
            for rule, cutoffs in CUTOFFS.items()
            for cutoff in cutoffs
        ]
    )
    counts = saved(counts.select("stratum", "n", F.inline(tests)), "quality-counts")
    n_tests = max(1, counts.count())
    safe = counts.where(binomial_tail(F.col("n"), F.col("k"), share) <= doubt / n_tests)
    return safe.groupBy("stratum", "rule").agg(F.min("cutoff").alias("cutoff"))


def limits_by_stratum(cutoffs: DataFrame) -> DataFrame:
    """One row per stratum (``_stratum``) with each rule's cutoff in a column ``_<rule>``."""
    limits = cutoffs.groupBy(F.col("stratum").alias("_stratum")).agg(
        *[F.min(F.when(F.col("rule") == rule, F.col("cutoff"))).alias(f"_{rule}") for rule in CUTOFFS]
    )
    return saved(limits, "quality-cutoffs")  # its file size tells Spark how to join it


def passes(stats: Column) -> Column:
    """Whether text statistics break neither a fixed rule nor a cutoff in the row's limits."""
    breaks = base_failed(stats)
    for rule, rate in _rates(stats).items():
        breaks = breaks | F.coalesce(rate > F.col(f"_{rule}"), F.lit(False))
    return ~breaks


def _in_stratum(stratum: str) -> Column:
    return F.coalesce(F.col(stratum).cast("string"), F.lit("")) == F.col("_stratum")


def labelled_stats(stats: DataFrame, labels: DataFrame, key: str, stratum: str, label: str) -> DataFrame:
    """Statistics of the labelled documents, as ``learn_cutoffs`` takes them."""
    good = labels.select(F.col(key), (F.col(label) == 1).alias("good"))
    named = stats.select(key, F.coalesce(F.col(stratum).cast("string"), F.lit("")).alias("stratum"), "stats")
    return named.join(good, key)


def judge_documents(docs: DataFrame, labels: DataFrame, key="doc_id", text="text", stratum="lang", label="quality") -> DataFrame:
    """Per document: key, the counts in ``STATS``, base_failed and kept.

    Each row of ``docs`` gives one result row, repeated keys included. Labels of unknown
    documents have no effect; without labels only the fixed rules reject.
    """
    stats = saved(docs.select(key, stratum, text_stats(F.col(text)).alias("stats")), "quality-stats")
    limits = limits_by_stratum(learn_cutoffs(labelled_stats(stats, labels, key, stratum, label)))
    judged = stats.join(limits, _in_stratum(stratum), "left")
    counts = [F.col(f"stats.{name}").alias(name) for name in STATS]
    return judged.select(key, *counts, base_failed(F.col("stats")).alias("base_failed"), passes(F.col("stats")).alias("kept"))


def keep_good(docs: DataFrame, labels: DataFrame, key="doc_id", text="text", stratum="lang", label="quality") -> DataFrame:
    """The documents that pass, with their own columns.

    Cutoffs come from a first pass that keeps only counts. The second pass counts again
    instead of joining, so that texts are never shuffled; it needs the counts for one
    verdict only, so they are taken once for each text.
    """
    stats = saved(docs.select(key, stratum, text_stats(F.col(text)).alias("stats")), "quality-stats")
    limits = limits_by_stratum(learn_cutoffs(labelled_stats(stats, labels, key, stratum, label)))
    judged = packed(docs, stratum=F.col(stratum)).join(limits, _in_stratum("stratum"), "left")
    return judged.where(let(text_stats(F.col("row")[text]), passes)).select("row.*")
