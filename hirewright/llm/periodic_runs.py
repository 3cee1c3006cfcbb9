"""Stretches of a text that repeat the same words over and over.

A run is a stretch of words with a smallest period, at least four periods and six words
long, that cannot be extended. For every possible period, positions are tried on a grid as
wide as two periods: every run has a grid point from which a whole period matches the next
one. Few points pass a comparison of their next words. For those, an index of common
extensions in both directions gives the run's exact ends. The grids of all periods
together have n log n points.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirewright.llm.common_prefixes import SPAN, CommonPrefixes, agree
from hirewright.llm.words import WordHasher, text_blocks

PERIODS = 4  # a run holds its period at least this often
SHORTEST = 6  # words
POINTS = 1 << 20  # grid points looked at together


def grid_points(words: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, position and period of grid points whose next words are the same one period later."""
    length = np.diff(first)
    most = length // PERIODS
    text = np.repeat(np.arange(len(length)), most)
    period = np.arange(len(text)) - np.repeat(np.cumsum(most) - most, most) + 1
    points = (length[text] - 2 * period - 1) // (2 * period) + 1
    total, found = np.cumsum(points), []
    start = 0
    while start < len(text):
        end = max(start + 1, int(np.searchsorted(total, total[start] + POINTS)))
        n = points[start:end]
        pair = np.repeat(np.arange(start, end), n)
        step = np.arange(len(pair)) - np.repeat(np.cumsum(n) - n, n)
        at, q = first[text[pair]] + step * 2 * period[pair], period[pair]
        same = np.flatnonzero(words[at] == words[at + q])
        wanted = np.minimum(q[same] + 1, SPAN)
        same = same[agree(words, at[same], at[same] + q[same], wanted) == wanted]
        found.append((text[pair[same]], at[same], q[same]))
        start = end
    return tuple(np.concatenate([f[i] for f in found]) if found else np.zeros(0, dtype=np.int64) for i in range(3))


def runs_of(words: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Rows of text, start, length and period for all runs, sorted; text i has ``words[first[i]:first[i + 1]]``."""
    text, at, period = grid_points(words, first)
    if not len(text):
        return np.zeros((0, 4), dtype=np.int64)
    # Only texts with such points are indexed, each between marks that occur nowhere else.
    texts = np.unique(text)
    length = np.diff(first)[texts]
    start = np.cumsum(length + 1) - length
    own = np.repeat(first[texts] - start, length) + np.arange(int(length.sum())) + np.repeat(np.arange(1, len(texts) + 1), length)
    known, codes = np.unique(words[own], return_inverse=True)
    marked = np.empty(len(own) + len(texts) + 1, dtype=np.int64)
    marks = np.append(start - 1, len(marked) - 1)
    inner = np.ones(len(marked), dtype=bool)
    inner[marks] = False
    marked[inner], marked[marks] = codes, len(known) + np.arange(len(marks))

    left = at - first[text] + start[np.searchsorted(texts, text)]
    last = len(marked) - 1
    ahead = CommonPrefixes(marked).common(left, left + period)
    back = CommonPrefixes(marked[::-1]).common(last - left + 1, last - left - period + 1)
    size = period + ahead + back
    found = np.column_stack((text, at - first[text] - back, size, period))[size >= np.maximum(SHORTEST, PERIODS * period)]
    found = found[np.lexsort((found[:, 3], found[:, 2], found[:, 1], found[:, 0]))]
    # Multiples of a period give the same stretch again; the smallest one comes first.
    new = np.ones(len(found), dtype=bool)
    new[1:] = (found[1:, :3] != found[:-1, :3]).any(axis=1)
    found = found[new]
    return found[np.lexsort((found[:, 3], found[:, 1], found[:, 0]))]


def find_runs(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row: key, runs (array of start, length and period in words, sorted by start) and collapsed.

    ``collapsed`` has the words that stay when each run keeps only its first period, joined
    by one space. Rows keep their place, repeated ones too. Null, empty and short texts have
    no runs. A text is held whole by one task, with about 200 bytes for each of its words.
    """
    kind = docs.schema[key].dataType.simpleString()
    names = ["start", "length", "period"]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in batches:
            for row, end, data, bounds in text_blocks(batch.column(text)):
                words, first = hasher.words(data, bounds)
                found = runs_of(words, first)
                stay = np.zeros(len(words) + 1, dtype=np.int64)
                begin = first[found[:, 0]] + found[:, 1]
                np.add.at(stay, begin + found[:, 3], 1)
                np.add.at(stay, begin + found[:, 2], -1)
                stay = np.cumsum(stay) == 0
                kept = []
                for i in range(end - row):
                    parts = data[bounds[i] : bounds[i + 1]].tobytes().split()
                    own = stay[first[i] : first[i + 1]]
                    kept.append(b" ".join(parts if own.all() else compress(parts, own.tolist())).decode())
                cuts = np.searchsorted(found[:, 0], np.arange(end - row + 1)).astype(np.int32)
                runs = pa.StructArray.from_arrays([pa.array(found[:, i]) for i in (1, 2, 3)], names)
                arrays = [batch.column(key)[row:end], pa.ListArray.from_arrays(pa.array(cuts), runs), pa.array(kept, pa.string())]
                yield pa.RecordBatch.from_arrays(arrays, [key, "runs", "collapsed"])

    schema = f"`{key}` {kind}, runs array<struct<start: long, length: long, period: long>>, collapsed string"
    return docs.select(key, text).mapInArrow(scan, schema)


def run_digests(found: DataFrame, key: str = "doc_id") -> DataFrame:
    """Number of runs, the longest one, and digests of all runs and of the collapsed text."""
    order = F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("a"), (-r["period"]).alias("b")))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    longest = found.withColumn("longest", F.array_max(order))
    period = -F.col("longest.b")
    return longest.select(
        key, F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.a")).alias("start"), F.col("longest.length").alias("length"),
        period.alias("period"), F.floor(1000 * F.col("longest.length") / period).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
