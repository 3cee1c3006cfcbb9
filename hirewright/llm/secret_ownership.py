"""Credentials in texts, told from widely copied examples by who owns them.

Three exact patterns always count as secrets: assignments, cloud access keys and long
hexadecimal strings. Besides these, every long mixed string is a candidate. Candidates
are hashed and counted over the whole corpus by distinct repository and distinct owner: a
string that several owners carry in texts of their own is marked as a copied example, one
that a single owner carries looks live. Copies of one text count once, as a mirrored
document does not make its key public knowledge.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirewright.llm.columns import text_mark
from hirewright.llm.scratch import saved

ASSIGN = re.compile(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")  # the same matches as runs of any length, short ones dropped
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}")
KINDS = ("assign", "access", "hex", "candidate")

SPANS = "array<struct<kind: string, start: int, end: int, digest: string>>"


def base_spans(text: str) -> list[tuple[int, int, int, str]]:
    """(start, kind number, end, value) of the exact patterns, leftmost and not overlapping per kind."""
    found = [(m.start(), 0, m.end(), m[2]) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [(m.start(), 1, m.end(), m[0]) for m in ACCESS.finditer(text) if len(m[0]) >= 20]
    found += [(m.start(), 2, m.end(), m[0]) for m in HEX.finditer(text)]
    return sorted(found)


def candidate_spans(text: str, taken: list[tuple[int, int, int, str]]) -> list[tuple[int, int, int, str]]:
    """Long strings that mix digits, capitals and small letters and touch none of the sorted exact matches."""
    out, passed, reach = [], 0, 0
    for m in CANDIDATE.finditer(text):
        while passed < len(taken) and taken[passed][0] < m.end():
            reach = max(reach, taken[passed][2])
            passed += 1
        value = m[0]
        mixed = re.search("[0-9]", value) and re.search("[A-Z]", value) and re.search("[a-z]", value)
        if mixed and reach <= m.start():
            out.append((m.start(), 3, m.end(), value))
    return out


def find_spans(df: DataFrame, key: str = "doc_id", text: str = "text", keep: tuple[str, ...] = ()) -> DataFrame:
    """Per row: ``key``, the columns ``keep`` and ``spans`` (kind, start, end, digest), sorted.

    Positions count code points, ends are exclusive. A null or empty text has no spans.
    Secret values leave the worker only as SHA-256 digests.
    """
    rows = df.select(key, text, *keep)
    schema = ", ".join(f"`{c}` {rows.schema[c].dataType.simpleString()}" for c in (key, *keep)) + f", spans {SPANS}"
    kind_type = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("digest", pa.string())]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for value in batch.column(text):
                content = value.as_py() or ""
                base = base_spans(content)
                spans = sorted(base + candidate_spans(content, base))
                found.append([{"kind": KINDS[k], "start": s, "end": e, "digest": sha256(v.encode()).hexdigest()} for s, k, e, v in spans])
            columns = [batch.column(c) for c in (key, *keep)]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(found, kind_type)], [key, *keep, "spans"])

    return rows.mapInArrow(scan, schema)


def ownership(spans: DataFrame, repository: str, owner: str) -> DataFrame:
    """Per secret digest, the number of distinct repositories and owners that carry it.

    ``spans`` has the fingerprint of each text as ``_text``. Copies of a text all count for
    the first of their repositories and its owner. Rows are reduced to one per digest and
    text, then to one per digest and owner, before and after each shuffle. A null
    repository or owner counts as one of its own.
    """
    named = lambda c: F.coalesce(F.col(c).cast("string"), F.lit("\0"))
    each = spans.select(F.explode("spans.digest").alias("digest"), "_text", named(repository).alias("repo"), named(owner).alias("owner"))
    each = each.groupBy("digest", "_text").agg(F.min(F.struct("repo", "owner")).alias("first")).select("digest", "first.*")
    repos = each.groupBy("digest", "repo").agg(F.lit(1).alias("one")).groupBy("digest").agg(F.count("one").alias("n_repos"))
    owners = each.groupBy("digest", "owner").agg(F.lit(1).alias("one")).groupBy("digest").agg(F.count("one").alias("n_owners"))
    return repos.join(owners, "digest")


def find_secrets(
    df: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    repository: str = "source",
    owner: str = "source",
    shared_by: int = 2,
) -> DataFrame:
    """Per row: ``key`` and ``secrets``, an array of (start, kind, end, digest, n_repos, n_owners, live).

    ``live`` is true for every secret that fewer than ``shared_by`` owners carry; the others
    are copied examples, and stay in the result as such.
    Repeated rows and repeated keys each keep their own result row.
    """
    names = tuple(dict.fromkeys((repository, owner)))
    marked = df.withColumn("_text", text_mark(F.col(text)))
    spans = find_spans(marked, key, text, (*names, "_text")).withColumn("_row", F.monotonically_increasing_id())
    spans = saved(spans, "secret-spans")
    counts = saved(ownership(spans, repository, owner), "secret-owners")
    each = spans.where(F.size("spans") > 0).select("_row", F.explode("spans").alias("s"))
    each = each.select("_row", "s.*").join(counts, "digest")
    live = F.col("n_owners") < shared_by
    order = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind")).cast("int")
    secret = F.struct("start", order.alias("rank"), "kind", "end", "digest", "n_repos", "n_owners", live.alias("live"))
    found = each.groupBy("_row").agg(F.sort_array(F.collect_list(secret)).alias("secrets"))
    return spans.select("_row", key).join(found, "_row", "left").select(key, "secrets")


def listed(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secret_digests(found: DataFrame, key: str = "doc_id") -> DataFrame:
    """Counts per kind, a digest of the exact matches and the list of all spans, per row."""
    secrets = F.coalesce("secrets", F.array().cast(found.schema["secrets"].dataType))
    found = found.withColumn("secrets", secrets)
    count = lambda test: F.size(F.filter("secrets", test)).cast("long")
    return found.select(
        key,
        *[count(lambda s: s["kind"] == k).alias(f"n_{k}") for k in KINDS[:3]],
        F.sha2(listed(F.filter("secrets", lambda s: s["kind"] != "candidate")), 256).alias("base_sha256"),
        listed(F.col("secrets")).alias("spans"),
        count(lambda s: s["live"]).alias("n_live"),
        count(lambda s: ~s["live"]).alias("n_copied"),
    )
