"""Benchmark passages in training texts, found with a positional index of each document.

The index stores, per document, which words stand where. Benchmark windows (ten
consecutive words) are listed by their rarest words. Where a document has such a word, its
position, less the word's offset in the window, gives the place where the window may start.
There all words of the window are compared. All words in place make an exact match; nearly all make a
proximity match.

The index only keeps words that can take part in a match: words that the benchmark uses,
in stretches where such words are dense enough. It therefore stays small however large
the corpus is, without leaving anything out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hirewright.llm.columns import packed, text_mark
from hirewright.llm.scratch import saved
from hirewright.llm.words import WordHasher, text_blocks

WINDOW = 10
# Words of a full window that must be in place for a proximity match.
NEAR = 8
# Benchmark words looked up at once; a larger benchmark is searched in several passes.
BLOCK_WORDS = 1_000_000
# All ASCII characters but letters and digits part words; capitals count as small letters.
SEPARATORS = bytes(b for b in range(128) if not chr(b).isalnum())


def benchmark_windows(benchmark: DataFrame, item: str = "item_id", text: str = "text") -> DataFrame:
    """Rows of ``item`` (as text) and ``terms``, the word hashes of one window.

    An item of fewer than ten words is one window, an item without words has none.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher(SEPARATORS, fold_case=True)
        for batch in batches:
            items = batch.column("item").to_pylist()
            for row, _, data, bounds in text_blocks(batch.column("text"), 0):
                words = hasher.words(data, bounds)[0].view(np.int64)
                windows = [words[i : i + WINDOW].tolist() for i in range(max(1, len(words) - WINDOW + 1))] if len(words) else []
                yield pa.RecordBatch.from_pydict(
                    {"item": pa.array([items[row]] * len(windows), pa.string()), "terms": pa.array(windows, pa.list_(pa.int64()))}
                )

    rows = benchmark.select(F.coalesce(F.col(item).cast("string"), F.lit("")).alias("item"), F.col(text).cast("string").alias("text"))
    return rows.mapInArrow(cut, "item string, terms array<long>")


def _dense(known: np.ndarray, bounds: np.ndarray, shortest: int) -> np.ndarray:
    """Positions of known words inside a run of ``shortest`` of them, or a window with ``NEAR``."""
    starts = np.zeros(len(known) + 1, dtype=np.int64)
    starts[np.unique(bounds[:-1])] = 1
    text = np.cumsum(starts[:-1])
    keep = np.zeros(len(known) + 1, dtype=np.int64)
    total = np.concatenate(([0], np.cumsum(known)))
    for length, least in ((shortest, shortest), (WINDOW, NEAR)):
        if len(known) >= length:
            enough = total[length:] - total[:-length] >= least
            at = np.flatnonzero(enough & (text[: len(enough)] == text[length - 1 :]))
            np.add.at(keep, at, 1)
            np.add.at(keep, at + length, -1)
    return known & (np.cumsum(keep[:-1]) > 0)


def build_index(docs: DataFrame, vocabulary: np.ndarray, shortest: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: its number ``_row``, ``key``, n_words and postings, an array of (pos, term) of the words worth keeping."""
    posting = pa.list_(pa.struct([("pos", pa.int32()), ("term", pa.int64())]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher(SEPARATORS, fold_case=True)
        for batch in batches:
            for row, end, data, bounds in text_blocks(batch.column(text)):
                words, first = hasher.words(data, bounds)
                known = np.zeros(len(words), dtype=bool)
                if len(vocabulary):
                    known = vocabulary[np.minimum(np.searchsorted(vocabulary, words), len(vocabulary) - 1)] == words
                at = np.flatnonzero(_dense(known, first, shortest)) if len(words) else np.empty(0, dtype=np.int64)
                cuts = np.searchsorted(at, first)
                local = at - np.repeat(first[:-1], np.diff(cuts))
                found = pa.StructArray.from_arrays([pa.array(local.astype(np.int32)), pa.array(words[at].view(np.int64))], ["pos", "term"])
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("_row")[row:end], batch.column(key)[row:end], pa.array(np.diff(first)),
                        pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), found).cast(posting),
                    ],
                    ["_row", key, "n_words", "postings"],
                )

    kind = docs.schema[key].dataType.simpleString()
    return docs.select("_row", key, text).mapInArrow(scan, f"_row long, `{key}` {kind}, n_words long, postings array<struct<pos: int, term: long>>")


class Lookup:
    """The windows of one benchmark block, with the rarest words that lead to them."""

    def __init__(self, windows: pa.Table, frequency: dict[int, int]):
        terms = windows.column("terms").to_pylist()
        self.ids = windows.column("window").to_numpy()
        self.length = np.array([len(t) for t in terms], dtype=np.int64)
        self.spare = np.where(self.length == WINDOW, WINDOW - NEAR, 0)  # words that may be out of place
        self.offset, self.term = np.zeros((2, len(terms), WINDOW), dtype=np.int64)
        leads = []
        for window, words in enumerate(terms):
            rarest = sorted(range(len(words)), key=lambda i: (frequency.get(words[i], 0), i))
            self.offset[window, : len(words)] = rarest
            self.term[window, : len(words)] = [words[i] for i in rarest]
            # With so many words out of place at most, one of the next rarest is in place.
            leads += [(words[i], window, i) for i in rarest[: self.spare[window] + 1]]
        self.leads = np.array(sorted(leads), dtype=np.int64).reshape(-1, 3)

    def places(self, at: np.ndarray, term: np.ndarray, begin: np.ndarray) -> tuple[np.ndarray, ...]:
        """(posting, window, start, exact) of all matches among postings sorted by place.

        ``begin`` is the place of the first word of each posting's document.
        """
        low, high = (np.searchsorted(self.leads[:, 0], term, side) for side in ("left", "right"))
        posting = np.repeat(np.arange(len(at)), high - low)
        lead = np.arange(len(posting)) - np.repeat(np.cumsum(high - low) - high, high - low)
        window, start = self.leads[lead, 1], at[posting] - self.leads[lead, 2]
        missed = np.zeros(len(posting), dtype=np.int64)
        alive = start >= begin[posting]
        for rank in range(WINDOW):
            posting, window, start, missed = (x[alive] for x in (posting, window, start, missed))
            place = start + self.offset[window, rank]
            found = np.minimum(np.searchsorted(at, place), len(at) - 1)
            there = (at[found] == place) & (term[found] == self.term[window, rank])
            missed += ~there & (rank < self.length[window])
            alive = missed <= self.spare[window]
        posting, window, start, missed = (x[alive] for x in (posting, window, start, missed))
        once = np.unique(np.column_stack([start, window]), axis=0, return_index=True)[1]
        return posting[once], window[once], start[once], missed[once] == 0


def match_windows(index: DataFrame, lookup: Lookup) -> DataFrame:
    """Places where windows stand: _row, window, start, length and exact.

    A document's lists are intersected where the document lies, so no posting is moved.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(0, batch.num_rows, 200):
                part = batch.slice(row, 200)
                lists = part.column("postings")
                flat, owner = lists.flatten(), np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy(zero_copy_only=False))
                if not len(flat):
                    continue
                words = part.column("n_words").to_numpy() + WINDOW  # room between documents
                begin = (np.cumsum(words) - words)[owner]
                at = flat.field("pos").to_numpy() + begin
                posting, window, start, exact = lookup.places(at, flat.field("term").to_numpy(), begin)
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("_row").take(pa.array(owner[posting])), pa.array(lookup.ids[window]),
                        pa.array(start - begin[posting]), pa.array(lookup.length[window]), pa.array(exact),
                    ],
                    ["_row", "window", "start", "length", "exact"],
                )

    rows = index.select("_row", "n_words", "postings").where(F.size("postings") > 0)
    return rows.mapInArrow(search, "_row long, window long, start long, length long, exact boolean")


def _search(docs: DataFrame, windows: DataFrame, key: str, text: str) -> tuple[DataFrame, DataFrame]:
    """(index, matches) for one block of the benchmark, whose size is bounded."""
    block = windows.select(F.xxhash64("terms").alias("window"), "terms").distinct().toArrow()
    terms = np.unique(block.column("terms").combine_chunks().flatten().to_numpy().view(np.uint64))
    shortest = min(map(len, block.column("terms").to_pylist()), default=WINDOW)
    index = saved(build_index(docs, terms, shortest, key, text), "phrase-index")
    counts = index.select(F.explode("postings.term").alias("term")).groupBy("term").agg(F.count(F.lit(1)).alias("n")).toArrow()
    frequency = dict(zip(counts.column("term").to_pylist(), counts.column("n").to_pylist()))
    return index, saved(match_windows(index, Lookup(block, frequency)), "phrase-matches")


def find_contamination(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text", item: str = "item_id") -> DataFrame:
    """Per document: key, n_words, n_hit, items (found exactly, sorted) and n_near.

    ``n_hit`` counts words inside exact matches, ``n_near`` the windows with only a
    proximity match. Null and empty texts have no words. Repeated rows and keys each get
    a row of their own.
    """
    windows = saved(benchmark_windows(benchmark, item), "benchmark-windows")
    blocks = 1 + (windows.count() * WINDOW) // BLOCK_WORDS
    docs = docs.select(key, text).withColumn("_row", F.monotonically_increasing_id())
    if blocks > 1:  # numbers depend on how the files are split, which may change from pass to pass
        docs = saved(docs, "phrase-documents")
    index, matches = None, None
    for block in range(blocks):
        part = windows.where(F.pmod(F.xxhash64("item"), F.lit(blocks)) == block)
        rows, found = _search(docs, part, key, text)
        items = part.select(F.xxhash64("terms").alias("window"), "item").distinct()
        found = found.join(items, "window")
        index = rows if index is None else index
        matches = found if matches is None else matches.unionByName(found)

    exact = matches.where("exact").groupBy("_row", "start").agg(F.max(F.col("start") + F.col("length")).alias("end"))
    preceding = Window.partitionBy("_row").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    before = F.max("end").over(preceding)
    hit = exact.withColumn("hit", F.greatest(F.col("end") - F.greatest("start", F.coalesce(before, F.lit(0))), F.lit(0)))
    hit = hit.groupBy("_row").agg(F.sum("hit").alias("n_hit"))
    items = matches.where("exact").groupBy("_row").agg(F.sort_array(F.collect_set("item")).alias("items"))
    near = matches.where("not exact").groupBy("_row").agg(F.count_distinct("window", "start").alias("n_near"))
    out = index.select("_row", key, "n_words").join(hit, "_row", "left").join(items, "_row", "left").join(near, "_row", "left")
    none = F.array().cast(T.ArrayType(T.StringType()))
    return out.select(
        key,
        "n_words",
        F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("items", none).alias("items"),
        F.coalesce("n_near", F.lit(0)).alias("n_near"),
    )


def contamination_digests(found: DataFrame, key: str = "doc_id") -> DataFrame:
    """Counts, a digest of the items found and a verdict per document."""
    return found.select(
        key,
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        "n_near",
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """The documents without any exact benchmark window, with their own columns."""
    found = find_contamination(docs.select(text_mark(F.col(text)).alias("mark"), F.col(text).alias("text")), benchmark, "mark", "text")
    leaked = saved(found.where("n_hit > 0").select("mark").distinct(), "phrase-leaks")
    return packed(docs, mark=text_mark(F.col(text))).join(leaked, "mark", "left_anti").select("row.*")
