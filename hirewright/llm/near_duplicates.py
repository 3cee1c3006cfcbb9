"""Near-duplicate documents by MinHash, banding and sequential Bayesian verification.

A document is the set of its five-word shingles. Documents with equal sets form a class
and are compared once. Class signatures are cut into bands; classes that agree on a band
are candidates. A candidate pair's signatures are compared in batches, and the pair is
dropped as soon as the posterior probability of reaching the wanted similarity falls
below a chosen miss probability. The others are confirmed on their full sets.

Buckets are never expanded into all pairs. First every member meets one member of its
bucket, a different one in each band; links found join classes to components. Only
buckets that still hold several components are then compared further, in blocks, and
only across components. So no link that could join two components is left out.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirewright.llm.columns import packed
from hirewright.llm.components import connect
from hirewright.llm.scratch import saved
from hirewright.llm.words import WordHasher, mix, runs, text_blocks

SHINGLE = 5
PERCENT = 75  # least similarity, as intersection of union
BANDS, ROWS = 32, 4
BATCH = 32  # signature values compared at a time
MISS = 1e-6  # probability of dropping a pair that is similar enough
BLOCK = 250  # members of one bucket on either side of a comparison

_SEEDS = np.random.default_rng(7).integers(0, 2**32, (2, BANDS * ROWS), dtype=np.uint32)


def shingle_sets(texts: pa.Array, hasher: WordHasher) -> Iterator[np.ndarray]:
    """Sorted distinct shingle hashes of each text; a shorter text is one shingle, an empty one has none."""
    for _, _, data, bounds in text_blocks(texts):
        words, first = hasher.words(data, bounds)
        shingles = runs(words, SHINGLE)
        for start, end in zip(first[:-1].tolist(), first[1:].tolist()):
            if end - start >= SHINGLE:
                yield np.unique(shingles[start : end - SHINGLE + 1])
            else:
                yield runs(words[start:end], end - start) if end > start else words[:0]


def signature(shingles: np.ndarray) -> np.ndarray:
    """The least value of the set under each of the hash functions."""
    values = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(BANDS * ROWS, 2**32 - 1, dtype=np.uint32)
    for at in range(0, len(values), 1024):
        part = values[at : at + 1024, None] * (_SEEDS[0] | np.uint32(1)) + _SEEDS[1]
        np.minimum(least, part.min(axis=0), out=least)
    return least


def sketch(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: key, n_shingles, set_a and set_b (the set's fingerprint), bands and signature.

    The signature keeps 16 bits of each value, enough for comparing; bands use all bits.
    """
    kind = docs.schema[key].dataType.simpleString()
    names = [key, "n_shingles", "set_a", "set_b", "bands", "signature"]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher(fold_case=True)
        band = np.arange(BANDS, dtype=np.uint64)
        for batch in batches:
            counts, sums, bands, signatures = [], [], [], []
            for shingles in shingle_sets(batch.column(text), hasher):
                counts.append(len(shingles))
                sums.append((shingles.sum(dtype=np.uint64), mix(shingles).sum(dtype=np.uint64)))
                least = signature(shingles)
                bands.append(runs_of_bands(least, band))
                signatures.append((least >> np.uint32(16)).astype(np.uint16).tobytes())
            both = np.array(sums, dtype=np.uint64).reshape(-1, 2).view(np.int64)
            flat = np.concatenate(bands) if bands else np.empty(0, dtype=np.int64)
            cuts = np.arange(0, len(flat) + 1, BANDS, dtype=np.int32)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(key), pa.array(counts, pa.int64()), pa.array(both[:, 0]), pa.array(both[:, 1]),
                    pa.ListArray.from_arrays(pa.array(cuts), pa.array(flat)), pa.array(signatures, pa.binary()),
                ],
                names,
            )

    schema = f"`{key}` {kind}, n_shingles long, set_a long, set_b long, bands array<long>, signature binary"
    return docs.select(key, text).mapInArrow(scan, schema)


def runs_of_bands(least: np.ndarray, band: np.ndarray) -> np.ndarray:
    """One hash for each band's values, different between bands."""
    rows = least.reshape(BANDS, ROWS).astype(np.uint64)
    out = band
    for k in range(ROWS):
        out = mix(out * np.uint64(0x9E3779B97F4A7C15) + rows[:, k])
    return out.view(np.int64)


def least_matches(compared: int) -> int:
    """Fewest equal values among ``compared`` for which a pair stays in question.

    With a uniform prior, the posterior of the similarity is a Beta distribution, and the
    chance that it reaches the wanted one is a binomial tail.
    """
    wanted, tail = PERCENT / 100, 0.0
    for equal in range(compared + 1):
        tail += comb(compared + 1, equal) * wanted**equal * (1 - wanted) ** (compared + 1 - equal)
        if tail >= MISS:
            return equal
    return compared


LEAST = [(n, least_matches(n)) for n in range(BATCH, BANDS * ROWS + 1, BATCH)]


def plausible(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Indexes of signature rows (two equally long lists) that pass every batch."""
    alive = np.arange(len(left))
    equal = np.zeros(len(left), dtype=np.int64)
    for compared, least in LEAST:
        batch = slice(compared - BATCH, compared)
        equal = equal + (left[alive, batch] == right[alive, batch]).sum(axis=1)
        stay = equal >= least
        alive, equal = alive[stay], equal[stay]
    return alive


def _signatures(column) -> np.ndarray:
    return np.frombuffer(b"".join(column), dtype=np.uint16).reshape(-1, BANDS * ROWS)


def prune(pairs: DataFrame, nodes: DataFrame) -> DataFrame:
    """Pairs (a, b) whose signatures leave the wanted similarity possible."""
    sides = pairs.join(nodes.select(F.col("node").alias("b"), F.col("signature").alias("right")), "b")
    sides = sides.join(nodes.select(F.col("node").alias("a"), F.col("signature").alias("left")), "a")

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                left, right = (_signatures(batch.column(c).to_pylist()) for c in ("left", "right"))
                yield batch.select(["a", "b"]).take(pa.array(plausible(left, right)))

    return sides.select("a", "b", "left", "right").mapInArrow(check, "a long, b long")


def full_sets(docs: DataFrame, wanted: DataFrame, text: str = "text") -> DataFrame:
    """node and shingles (sorted hashes as bytes) of the documents whose ``node`` is wanted."""
    texts = docs.select("node", text).join(saved(wanted.select("node").distinct(), "near-wanted"), "node", "left_semi")

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher(fold_case=True)
        for batch in batches:
            for row in range(0, batch.num_rows, 500):
                part = batch.slice(row, 500)
                sets = [s.tobytes() for s in shingle_sets(part.column(text), hasher)]
                yield pa.RecordBatch.from_arrays([part.column("node"), pa.array(sets, pa.binary())], ["node", "shingles"])

    return saved(texts.mapInArrow(collect, "node long, shingles binary").dropDuplicates(["node"]), "near-sets")


def similar(left: bytes, right: bytes) -> bool:
    one, two = np.frombuffer(left, dtype=np.uint64), np.frombuffer(right, dtype=np.uint64)
    common = len(np.intersect1d(one, two, assume_unique=True))
    return 100 * common >= PERCENT * (len(one) + len(two) - common)


def confirm(pairs: DataFrame, docs: DataFrame, text: str = "text") -> DataFrame:
    """Pairs (a, b) of ``node`` ids whose full shingle sets are similar enough."""
    sets = full_sets(docs, pairs.select(F.explode(F.array("a", "b")).alias("node")), text)
    sides = pairs.join(sets.select(F.col("node").alias("b"), F.col("shingles").alias("right")), "b")
    sides = sides.join(sets.select(F.col("node").alias("a"), F.col("shingles").alias("left")), "a")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sides = zip(batch.column("left"), batch.column("right"))
            same = [similar(left.as_buffer(), right.as_buffer()) for left, right in sides]
            yield batch.select(["a", "b"]).filter(pa.array(same, pa.bool_()))

    return sides.select("a", "b", "left", "right").mapInArrow(compare, "a long, b long")


def leader_pairs(members: DataFrame) -> DataFrame:
    """Distinct pairs of each bucket member with the bucket's leader, chosen anew in each bucket."""
    lot = F.struct(F.xxhash64("bucket", "node").alias("lot"), F.col("node").alias("leader"))
    leaders = members.groupBy("bucket").agg(F.min(lot)["leader"].alias("leader"))
    pairs = members.join(saved(leaders, "near-leaders"), "bucket").where("node <> leader")
    return pairs.select(F.least("node", "leader").alias("a"), F.greatest("node", "leader").alias("b")).distinct()


def cross_links(members: DataFrame, nodes: DataFrame, docs: DataFrame, text: str = "text") -> DataFrame:
    """Pairs (a, b) of components that a link between members of one bucket joins.

    ``members`` has bucket, node and component. Members of a bucket's largest component only
    meet the others, never each other. Both sides are cut into blocks, and each pair of
    blocks is compared in a group of its own. A pair is compared in the first bucket it shares.
    """
    parts = members.groupBy("bucket", "component").agg(F.count(F.lit(1)).alias("n"))
    largest = F.max(F.struct("n", "component"))
    mixed = parts.groupBy("bucket").agg(F.sum("n").alias("n"), largest["n"].alias("n_main"), largest["component"].alias("main"))
    blocks = lambda n: F.ceil(n / BLOCK)
    mixed = mixed.where("n > n_main").select("bucket", "main", blocks(F.col("n") - F.col("n_main")).alias("few"), blocks(F.col("n_main")).alias("many"))
    rows = saved(members.join(saved(mixed, "near-mixed"), "bucket"), "near-mixed-members")
    sets = full_sets(docs, rows, text)

    lot, main = F.xxhash64("node"), F.col("component") == F.col("main")
    own = F.when(main, F.col("few") + F.pmod(lot, "many")).otherwise(F.pmod(lot, "few"))
    others = F.sequence(F.lit(0).cast("long"), F.when(main, F.col("few")).otherwise(F.col("few") + F.col("many")) - 1)
    rows = rows.select("bucket", "node", "component", own.alias("own"), F.explode(others).alias("other"))
    rows = rows.select("bucket", "node", "component", "own", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
    rows = rows.join(nodes, "node").join(sets, "node")

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        bucket, low, high = (group[c].iloc[0] for c in ("bucket", "low", "high"))
        one, two = group[group["own"] == low], group[group["own"] == high]
        left, right = _signatures(one["signature"]), _signatures(two["signature"])
        bands = [np.array(side["bands"].tolist(), dtype=np.int64).reshape(-1, BANDS) for side in (one, two)]
        ids, parts, sets = two["node"].to_numpy(), two["component"].to_numpy(), two["shingles"].tolist()
        found = []
        for row, node, part, shingles, band in zip(left, one["node"], one["component"], one["shingles"], bands[0]):
            at = np.flatnonzero((parts != part) & ((ids > node) | (low != high)))
            at = at[plausible(np.broadcast_to(row, (len(at), len(row))), right[at])]
            shared = (bands[1][at] == band).argmax(axis=1)
            linked = set()
            for k in at[band[shared] == bucket].tolist():
                if parts[k] not in linked and similar(shingles, sets[k]):
                    linked.add(parts[k])
                    found.append((min(part, parts[k]), max(part, parts[k])))
        return pd.DataFrame(found, columns=["a", "b"], dtype="int64")

    return rows.groupBy("bucket", "low", "high").applyInPandas(compare, "a long, b long").distinct()


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: key, n_shingles, component_id (the least key reachable) and kept.

    Keys are integers. Texts without words are linked with nothing. Repeated rows of one key
    form one document and get equal results; a null key stands alone and is kept.
    """
    docs = docs.select(F.col(key).cast("long").alias("node"), text)
    sketches = saved(sketch(docs, "node", text), "near-sketches")
    classes = sketches.where("n_shingles > 0 and node is not null").groupBy("set_a", "set_b").agg(F.min("node").alias("first"))
    classes = saved(classes, "near-classes")
    firsts = classes.select(F.col("first").alias("node"))
    nodes = saved(sketches.join(firsts, "node", "left_semi").dropDuplicates(["node"]).select("node", "bands", "signature"), "near-nodes")

    members = nodes.select("node", F.explode("bands").alias("bucket"))
    sizes = saved(members.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).where("n > 1"), "near-buckets")
    members = saved(members.join(sizes, "bucket"), "near-members")

    texts = docs.where("node is not null")
    links = saved(confirm(saved(prune(leader_pairs(members), nodes), "near-pairs"), texts, text), "near-links")
    components = connect(links)
    placed = members.where("n > 2").join(components, "node", "left").withColumn("component", F.coalesce("component", "node"))
    more = saved(cross_links(saved(placed.select("bucket", "node", "component"), "near-placed"), nodes, texts, text), "near-more")
    joined = connect(more).toDF("component", "whole")

    known = classes.join(components.toDF("first", "component"), "first", "left").withColumn("component", F.coalesce("component", "first"))
    known = saved(known.join(joined, "component", "left"), "near-known")
    known = known.select("set_a", "set_b", F.coalesce("whole", "component").alias("_component"))
    out = sketches.select("node", "n_shingles", "set_a", "set_b").join(known, ["set_a", "set_b"], "left")
    component = F.when(F.col("n_shingles") > 0, F.col("_component")).otherwise(F.col("node"))
    out = out.select(F.col("node").alias(key), "n_shingles", component.alias("component_id"))
    return out.withColumn("kept", F.col(key).isNull() | (F.col(key) == F.col("component_id")))


def keep_one_of_each(docs: DataFrame, text: str = "text") -> DataFrame:
    """One row of each group of near-duplicates, and all rows without words.

    Rows are numbered in a written copy and compared by that number, so it does not matter
    whether they carry a key, or share one. The row that stays is the first one.
    """
    rows = saved(packed(docs, number=F.monotonically_increasing_id()), "near-rows")
    found = near_duplicates(rows.select("number", F.col("row")[text].alias("text")), "number", "text")
    dropped = saved(found.where("not kept").select("number"), "near-dropped")
    return rows.join(dropped, "number", "left_anti").select("row.*")
