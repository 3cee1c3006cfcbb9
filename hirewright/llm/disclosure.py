"""Personal data in texts, and the words that would still give it away.

Email addresses, IP addresses, card and phone numbers are found by pattern. Taking them
out is not always enough: a rare name next to one address in text after text identifies
its owner. So for every protected value the corpus tells how much each nearby word
reveals: the pointwise mutual information of word and value, as a share of the value's
own information content. A share of 1 means that the word never occurs without the value.
Words above a first threshold are generalised, those above a second are removed, wherever
they stand: far from the value and in texts without it, too.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirewright.llm.columns import let, packed, text_mark
from hirewright.llm.exact_copies import distinct_texts
from hirewright.llm.scratch import saved

KINDS = ("email", "ip", "card", "phone", "term")
# Possessive forms of the plain patterns: same matches, but no backtracking on long runs.
# A match may start after another character of its run only where the last one ended (\G).
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
# Cheap tests that a text must pass to hold such a match at all.
HINTS = {"email": "@", "ip": r"[0-9]\.[0-9]", "card": "[0-9]", "phone": r"\+[0-9]"}
IP_PARTS = r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[0-9]{1,2})(?:\.|$)){4}$"
# Stands for each character of a value that has been found: a noncharacter, which texts do not use.
HIDDEN = "\ufffe"
TERM = rf"[\p{{L}}\p{{N}}{HIDDEN}]++"

NEAR_CHARS = 100  # words this near to a value can reveal it
MIN_CONTEXTS = 3  # different passages in which word and value must meet
GENERALISE_AT = 0.8
REMOVE_AT = 0.95
# Positions summed in blocks, as appending to a long array copies it each time.
BLOCK = 512

SPAN = "struct<start: int, rank: int, kind: string, end: int, value: string>"


def running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """``combine`` of an int array's elements up to and including each one, starting from 0."""
    ints = F.array().cast("array<int>")

    def within(block: Column, start: Column) -> Column:
        zero = F.struct(start.alias("sum"), ints.alias("all"))
        step = lambda s, v: let(combine(s["sum"], v), lambda sum: F.struct(sum.alias("sum"), F.concat(s["all"], F.array(sum)).alias("all")))
        return F.aggregate(block, zero, step, lambda s: s["all"])

    blocks = F.transform(F.sequence(F.lit(0), F.floor((F.size(values) - 1) / BLOCK).cast("int")), lambda b: F.slice(values, b * BLOCK + 1, F.lit(BLOCK)))
    zero = F.struct(F.lit(0).alias("sum"), F.array().cast("array<array<int>>").alias("all"))

    def step(state: Column, block: Column) -> Column:
        return let(
            within(block, state["sum"]),
            lambda sums: F.struct(F.element_at(sums, -1).alias("sum"), F.concat(state["all"], F.array(sums)).alias("all")),
        )

    return F.when(F.size(values) == 0, ints).otherwise(F.flatten(F.aggregate(blocks, zero, step, lambda s: s["all"])))


def matches(text: Column, pattern: str) -> Column:
    """All matches of a pattern as structs of start, end (code points, exclusive) and value."""

    def placed(values: Column) -> Column:
        gaps = F.split(text, pattern, -1)
        steps = F.zip_with(F.slice(gaps, 1, F.size(values)), values, lambda gap, v: F.length(gap) + F.length(v))
        return F.zip_with(
            values, running(steps, lambda sum, v: sum + v), lambda v, end: F.struct((end - F.length(v)).alias("start"), end.alias("end"), v.alias("value"))
        )

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), placed)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """The check digit is right: every second digit from the right counts double, digits summed."""

    def total(reverse: Column) -> Column:
        doubled = F.translate(reverse, "0123456789", "0246813579")
        digit = lambda i: F.ascii(F.substring(F.when(i % 2 == 0, doubled).otherwise(reverse), i, F.lit(1))) - 48
        return F.aggregate(F.sequence(F.lit(1), F.length(reverse)), F.lit(0), lambda s, i: s + digit(i))

    return let(F.reverse(digits), total) % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    if kind == "ip":
        return F.rlike(value, F.lit(IP_PARTS))
    if kind == "card":
        return let(_digits(value), lambda d: F.when(F.length(d).between(12, 19), passes_luhn(d)).otherwise(False))
    if kind == "phone":
        return F.length(_digits(value)).between(9, 15)
    return F.lit(True)


def personal_spans(text: Column) -> Column:
    """All personal data of one text, sorted by start, then kind; none for a null text."""
    none = F.array().cast(f"array<{SPAN}>")
    found = []
    for rank, kind in enumerate(KINDS[:4]):
        valid = F.filter(matches(text, PATTERNS[kind]), lambda m: _valid(kind, m["value"]))
        spans = F.transform(
            valid,
            lambda m: F.struct(
                m["start"].alias("start"), F.lit(rank).alias("rank"), F.lit(kind).alias("kind"), m["end"].alias("end"), m["value"].alias("value")
            ),
        )
        found.append(F.when(F.rlike(text, F.lit(HINTS[kind])), spans).otherwise(none))
    return F.sort_array(F.concat(*found))


def replaced(text: Column, spans: Column, mark: Callable[[Column, Column], Column]) -> Column:
    """``text`` with each span of a list sorted by start replaced by ``mark(span, at)``.

    ``at`` is where the spans before it end, which is beyond the span's start if they overlap.
    """

    def joined(ends: Column) -> Column:
        at = lambda i: F.coalesce(F.get(ends, i - 1), F.lit(0))
        part = lambda s, at: F.concat(F.substring(text, at + 1, F.greatest(s["start"] - at, F.lit(0))), mark(s, at))
        parts = F.transform(spans, lambda s, i: let(at(i), lambda at: part(s, at)))
        return F.concat(F.array_join(parts, ""), F.substring(text, F.element_at(ends, -1) + 1, F.length(text)))

    ends = running(F.transform(spans, lambda s: s["end"]), F.greatest)
    return F.when(F.size(spans) > 0, let(ends, joined)).otherwise(text)


def hidden(text: Column, spans: Column) -> Column:
    """``text`` with every character of the spans replaced, so that all else keeps its place."""
    return replaced(text, spans, lambda s, at: F.repeat(F.lit(HIDDEN), F.greatest(s["end"] - F.greatest(at, s["start"]), F.lit(0))))


def free_terms(text: Column) -> Column:
    """Matches of words of a text in which values are hidden that do not touch any of them."""
    return F.filter(matches(text, TERM), lambda m: ~F.contains(m["value"], F.lit(HIDDEN)))


def nearby_terms(text: Column, spans: Column) -> Column:
    """Words around each personal value that are not part of any: entity, term, context.

    ``context`` identifies the passage's text, so that copies of a passage count once.
    """

    def around(span: Column, size: Column, rest: Column) -> Column:
        low = F.greatest(span["start"] - NEAR_CHARS, F.lit(0))
        passage = lambda source: F.substring(source, low + 1, span["end"] - low + NEAR_CHARS)
        cut = lambda part, m: ((m["start"] == 0) & (low > 0)) | ((m["end"] == F.length(part)) & (low + m["end"] < size))
        named = F.concat_ws(":", span["kind"], span["value"])
        return let(
            F.struct(passage(rest).alias("part"), F.xxhash64(passage(text)).alias("context")),
            lambda p: F.transform(
                F.filter(free_terms(p["part"]), lambda m: ~cut(p["part"], m)),
                lambda m: F.struct(named.alias("entity"), F.lower(m["value"]).alias("term"), p["context"].alias("context")),
            ),
        )

    both = F.struct(F.length(text).alias("size"), hidden(text, spans).alias("rest"))
    return let(both, lambda b: F.flatten(F.transform(spans, lambda span: around(span, b["size"], b["rest"]))))


def scan(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``_spans`` (personal data) and ``_text`` (a 128-bit fingerprint of the text)."""
    content = F.coalesce(F.col(text), F.lit(""))
    return docs.withColumn("_spans", personal_spans(content)).withColumn("_text", text_mark(content))


def revealing_terms(docs: DataFrame, nearby: DataFrame, text: str = "text") -> DataFrame:
    """Word and value pairs above the first threshold: entity, term, share.

    ``nearby`` has the words around personal values of all documents. Words that
    meet no value in ``MIN_CONTEXTS`` different passages reveal nothing; for the others
    all texts are counted. Copies of a text or passage count once everywhere.
    """
    each = nearby.select(F.inline("_terms")).select("entity", "term", "context").distinct()
    met = each.groupBy("entity", "term").agg(F.count(F.lit(1)).alias("both")).where(F.col("both") >= MIN_CONTEXTS)
    met = saved(met, "disclosure-met")
    values = each.select("entity", "context").distinct().groupBy("entity").agg(F.count(F.lit(1)).alias("n_entity"))
    # Words are counted before they meet the candidates: an inner join, as Spark moves a semi join
    # below the count, to every occurrence. The empty word stands in every text.
    words = F.concat(F.array(F.lit("")), F.split(F.lower("content"), r"[^\p{L}\p{N}]+"))
    counts = distinct_texts(docs, text).select(F.explode(F.array_distinct(words)).alias("term")).groupBy("term").agg(F.count(F.lit(1)).alias("n_term"))
    wanted = met.select("term").unionByName(met.sparkSession.range(1).select(F.lit("").alias("term"))).distinct()
    counts = saved(counts.join(wanted, "term"), "disclosure-counts")
    texts = counts.where("term = ''").first()
    total = F.lit(float(max(2, texts["n_term"] if texts else 0)))
    information = F.log(F.greatest(total / F.col("n_entity"), F.lit(1.0001)))
    mutual = F.log(F.col("both") * total / (F.col("n_entity") * F.greatest("n_term", "both")))
    pairs = met.join(counts, "term").join(values, "entity").withColumn("share", mutual / information)
    return pairs.where(F.col("share") >= GENERALISE_AT).select("entity", "term", "share")


def terms_by_text(docs: DataFrame, text: str = "text") -> DataFrame:
    """Per text fingerprint ``_text``: the revealing words in it, as arrays ``_terms`` (all) and ``_remove``.

    Texts without such words have no row.
    """
    found = scan(docs.select(text), text).where(F.size("_spans") > 0)
    nearby = saved(found.select(nearby_terms(F.col(text), F.col("_spans")).alias("_terms")), "disclosure-nearby")
    risky = revealing_terms(docs, nearby, text).groupBy("term").agg(F.max("share").alias("share"))
    risky = saved(risky, "disclosure-risky")
    words = docs.select(text_mark(F.col(text)).alias("_text"), F.explode(F.array_distinct(F.split(text, r"[^\p{L}\p{N}]+"))).alias("word"))
    placed = words.select("_text", F.lower("word").alias("term")).join(risky, "term")
    removed = F.when(F.col("share") >= REMOVE_AT, F.col("term"))
    terms = placed.groupBy("_text").agg(F.collect_set("term").alias("_terms"), F.collect_set(removed).alias("_remove"))
    return saved(terms, "disclosure-terms")


def with_terms(text: Column, spans: Column, terms: Column, remove: Column) -> Column:
    """``spans`` and every place of the words ``terms`` outside them, sorted; ``terms`` may be null."""
    listed = lambda m: F.array_contains(terms, F.lower(m["value"]))
    action = lambda m: F.when(F.array_contains(remove, F.lower(m["value"])), "remove").otherwise("generalise")
    places = F.transform(
        F.filter(free_terms(hidden(text, spans)), listed),
        lambda m: F.struct(m["start"].alias("start"), F.lit(4).alias("rank"), F.lit("term").alias("kind"), m["end"].alias("end"), action(m).alias("value")),
    )
    return F.when(terms.isNull(), spans).otherwise(F.sort_array(F.concat(spans, places)))


def find_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``spans``: start, rank, kind, end and value of personal data and revealing words.

    Each row keeps its place, repeated rows too; a null or empty text has no spans. For a
    revealing word, ``value`` says what is to be done with it: generalise or remove.
    """
    found = scan(docs, text).join(terms_by_text(docs, text), "_text", "left")
    spans = with_terms(F.col(text), F.col("_spans"), F.col("_terms"), F.col("_remove"))
    return found.withColumn("spans", spans).drop("_spans", "_text", "_terms", "_remove")


def redact(text: Column, spans: Column) -> Column:
    """``text`` with personal data replaced by its kind in brackets, and words generalised or removed.

    Spans that overlap are replaced once, by the first one's mark.
    """
    mark = lambda s: F.when(s["kind"] != "term", F.concat(F.lit("["), F.upper(s["kind"]), F.lit("]"))).otherwise(
        F.when(s["value"] == "remove", "").otherwise("[TERM]")
    )
    return replaced(text, spans, lambda s, at: F.when(s["start"] >= at, mark(s)).otherwise(""))


def sanitise(docs: DataFrame, text: str = "text") -> DataFrame:
    """The documents with personal data and revealing words taken out of ``text``."""
    found = packed(docs, _spans=personal_spans(F.coalesce(F.col(text), F.lit(""))), _text=text_mark(F.col(text)))
    found = found.join(terms_by_text(docs, text), "_text", "left")
    content = F.col("row")[text]
    clean = let(with_terms(content, F.col("_spans"), F.col("_terms"), F.col("_remove")), lambda spans: redact(content, spans))
    return found.select(*[(clean if c == text else F.col("row")[c]).alias(c) for c in docs.columns])


def listed(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data_digests(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Counts per kind, a digest of the pattern matches and the list of all spans, per row."""
    found = find_personal_data(docs.select(key, text), text)
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        key,
        *map(count, KINDS[:4]),
        F.sha2(listed(F.filter("spans", lambda s: s["kind"] != "term")), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
        count("term"),
    )
