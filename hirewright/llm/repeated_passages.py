"""Removal of passages that an earlier document already has.

A passage counts as repeated when its words stand in the same order in a document with a
smaller key. Comparing every window of the full length would move one row per word of the
corpus, so windows grow level by level: only where half a window repeats is it extended
to the full length and compared again. Windows that repeat at the full length go on to twice
that length, and so on until none repeats, which tells how long the repeated passages are.

At the first level one half in each window is enough: the one whose hash is least. Equal
windows pick equal halves, so no repeated window is missed, and about a quarter of all
positions take part. Beyond the full length, the same choice leaves about one window in seven.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirewright.llm.scratch import saved
from hirewright.llm.words import WordHasher, mix, runs, text_blocks

WINDOW = 13


class Windows:
    """The windows of a block of texts: where each starts and which half it picks."""

    def __init__(self, words: np.ndarray, first: np.ndarray, length: int):
        half = (length + 1) // 2
        self.halves = runs(words, half)
        text = np.repeat(np.arange(len(first) - 1), np.diff(first))
        n = max(0, len(words) - length + 1)
        self.starts = np.flatnonzero(text[:n] == text[length - 1 :]) if n else np.empty(0, dtype=np.int64)
        least, self.picked = self.halves[self.starts], self.starts.copy()
        for step in range(1, length - half + 1):
            other = self.halves[self.starts + step]
            lower = other < least
            least = np.where(lower, other, least)
            self.picked[lower] = self.starts[lower] + step
        self.text = text


def half_windows(docs: DataFrame, length: int, key: str, text: str) -> DataFrame:
    """First level: hash, ``key`` and pos of the half that each window picks."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in batches:
            keys = batch.column(key)
            for row, end, data, bounds in text_blocks(batch.column(text)):
                words, first = hasher.words(data, bounds)
                windows = Windows(words, first, length)
                at = np.unique(windows.picked)
                owner = windows.text[at]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(windows.halves[at].view(np.int64)),
                        keys[row:end].take(pa.array(owner)),
                        pa.array((at - first[owner]).astype(np.int32)),
                    ],
                    ["hash", key, "pos"],
                )

    return docs.select(key, text).mapInArrow(cut, f"hash long, `{key}` long, pos int")


def doubled(hashes: np.ndarray, at: np.ndarray, room: np.ndarray, length: int) -> pa.Array:
    """Per place in ``at``, the hashes of windows 2, 4, 8 ... times ``length`` words long that start there.

    ``hashes`` has one hash for the window at each place, ``room`` the words that a place has left.
    """
    levels, fits = [np.empty(len(at), dtype=np.uint64)], [np.zeros(len(at), dtype=bool)]
    while (room >= 2 * length).any():
        hashes, length = mix(hashes[:-length] + mix(hashes[length:])), 2 * length
        fits.append(room >= length)
        levels.append(hashes[np.minimum(at, len(hashes) - 1)])
    fit = np.column_stack(fits)
    cuts = np.append(0, np.cumsum(fit.sum(axis=1))).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(cuts), pa.array(np.column_stack(levels)[fit].view(np.int64)))


def full_windows(docs: DataFrame, length: int, key: str, text: str) -> DataFrame:
    """Second level: hash, ``key`` and pos of the windows whose half is in the column ``halves``.

    ``longer`` has the hashes of the longer windows from there on, at the places chosen for them.
    """

    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in batches:
            keys, halves = batch.column(key), batch.column("halves")
            for row, end, data, bounds in text_blocks(batch.column(text)):
                words, first = hasher.words(data, bounds)
                windows = Windows(words, first, length)
                part = halves[row:end]
                owners = np.repeat(first[:-1], part.value_lengths().to_numpy(zero_copy_only=False))
                repeated = np.zeros(len(words) + 1, dtype=bool)
                # A key that stands for several texts may name places beyond this text's end.
                repeated[np.minimum(part.flatten().to_numpy() + owners, len(words))] = True
                at = windows.starts[repeated[windows.picked]]
                owner, hashes = windows.text[at], runs(words, length)
                chosen = np.isin(at, Windows(words, first, 2 * length - 1).picked)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(hashes[at].view(np.int64)),
                        keys[row:end].take(pa.array(owner)),
                        pa.array((at - first[owner]).astype(np.int32)),
                        doubled(hashes, at, np.where(chosen, first[owner + 1] - at, 0), length),
                    ],
                    ["hash", key, "pos", "longer"],
                )

    return docs.select(key, text, "halves").mapInArrow(extend, f"hash long, `{key}` long, pos int, longer array<long>")


def longest_repeats(windows: DataFrame, least: DataFrame, length: int, key: str) -> DataFrame:
    """Per ``key``: longest, the greatest length of a chosen window that a smaller key has too.

    ``least`` has the least key (``low``) of each repeated hash. At each level only windows that
    repeat go on to twice their length, until none is left. What is written per level is each
    repeated hash once and the keys that it was found for, not the windows.
    """
    chosen, at, level = windows.where(F.size("longer") > 0), F.col("hash"), 0
    found = [windows.select(key, F.lit(length).alias("longest")).limit(0)]
    while True:
        wider = F.get("longer", F.lit(level))
        held = chosen.where(F.size("longer") > level).select(key, at.alias("hash"), wider.alias("wider")).join(least, "hash")
        known = held.groupBy(F.col("wider").alias("hash")).agg(F.min(key).alias("low"), F.max(key).alias("high"))
        least, at, level = saved(known.where("low < high").select("hash", "low"), "passage-longer"), wider, level + 1
        if least.isEmpty():
            break
        later = chosen.where(F.size("longer") >= level).select(key, at.alias("hash")).join(least, "hash").where(F.col("low") < F.col(key))
        found.append(saved(later.select(key, F.lit(length << level).alias("longest")).distinct(), "passage-lengths"))
    out = found[0]
    for part in found[1:]:
        out = out.unionByName(part)
    return out.groupBy(key).agg(F.max("longest").alias("longest"))


def repeated_places(docs: DataFrame, length: int = WINDOW, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per ``key``: windows, the distinct hashes of windows that a smaller key has too, and longest."""
    halves = half_windows(docs, length, key, text)
    # Each level first reduces every hash to its least and greatest key, so that a passage in
    # very many documents is small before it moves; the join back can be split.
    known = halves.groupBy("hash").agg(F.min(key).alias("low"), F.max(key).alias("high")).where("low < high")
    known = saved(known.select("hash"), "passage-halves")
    places = saved(halves.join(known, "hash").groupBy(key).agg(F.collect_set("pos").alias("halves")), "passage-places")

    windows = saved(full_windows(docs.select(key, text).join(places, key), length, key, text), "passage-windows")
    least = windows.groupBy("hash").agg(F.min(key).alias("low"), F.max(key).alias("high")).where("low < high")
    least = saved(least.select("hash", "low"), "passage-least")
    longest = saved(longest_repeats(windows, least, length, key), "passage-longest")
    found = windows.select("hash", key).join(least, "hash").where(F.col("low") < F.col(key))
    found = found.groupBy(key).agg(F.collect_set("hash").alias("windows"))
    return saved(found.join(longest, key, "left").select(key, "windows", F.coalesce("longest", F.lit(length)).alias("longest")), "passage-found")


def remove_repeated(docs: DataFrame, length: int = WINDOW, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: key, n_words, n_removed, longest and kept (the remaining words, joined by one space).

    ``longest`` is ``length`` times a power of two: at least so many words in a row stand in a
    document with a smaller key, and fewer than twice that and ``length`` more do. Without
    removed words it is 0.
    Keys are integers. Null and empty texts have no words, shorter texts than a window lose
    none. Rows with equal keys are not compared with each other, and a row without a key
    neither loses words nor takes any from others.
    """
    found = docs.select(key, text).join(repeated_places(docs, length, key, text), key, "left")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                counts, removed, longest, kept = [], [], [], []
                for value, windows, most in zip(part.column(text), part.column("windows"), part.column("longest")):
                    data = (value.as_py() or "").encode()
                    words = data.split()  # on the six ASCII white-space characters, as it is bytes
                    stay = np.ones(len(words), dtype=bool)
                    if windows.is_valid and len(words) >= length:
                        own = runs(hasher.words(np.frombuffer(data, np.uint8), np.array([0, len(data)]))[0], length).view(np.int64)
                        at = np.flatnonzero(np.isin(own, windows.values.to_numpy()))
                        for step in range(length):
                            stay[at + step] = False
                    counts.append(len(words))
                    removed.append(len(words) - int(stay.sum()))
                    longest.append(most.as_py() if removed[-1] else 0)
                    kept.append(b" ".join(compress(words, stay.tolist())).decode())
                yield pa.RecordBatch.from_arrays(
                    [part.column(key), *(pa.array(numbers, pa.int64()) for numbers in (counts, removed, longest)), pa.array(kept, pa.string())],
                    [key, "n_words", "n_removed", "longest", "kept"],
                )

    return found.select(key, text, "windows", "longest").mapInArrow(cut, f"`{key}` long, n_words long, n_removed long, longest long, kept string")


def removal_digests(removed: DataFrame, key: str = "doc_id") -> DataFrame:
    """Word counts, a digest of the text that stays and the length of the longest repeat."""
    return removed.select(key, "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"), "longest")

