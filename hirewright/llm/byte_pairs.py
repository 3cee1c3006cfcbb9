"""Byte-pair encoding and decoding of a text column with a public byte-level vocabulary.

Encoding splits a text into pieces (a word with the space before it, a number, a run of
signs or white space) and merges each piece's symbols in rank order: a priority queue
holds the possible merges, the symbols form a doubly linked list, and an entry whose
symbols have changed since it was queued is skipped. Decoding concatenates the
vocabulary's strings and reads the bytes they stand for as UTF-8.
"""

from __future__ import annotations

import heapq
import json
import re
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256

import pyarrow as pa
import regex
from pyspark.sql import DataFrame

# White space as Unicode defines it, which differs from Python's \s in U+001C to U+001F.
_SPACE = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
# A text falls apart at white space first; the last plain space belongs to the next word.
_CHUNKS = re.compile(f" ?[^{_SPACE}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+")
_PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# Chunks whose ids a worker keeps, twice over: the current and the previous generation.
CACHED_CHUNKS = 250_000


def byte_letters() -> dict[int, str]:
    """The printable character that stands for each byte in the vocabulary's strings.

    Printable Latin-1 characters stand for themselves, the other bytes follow from U+0100 on.
    """
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in set(printable)]
    return {b: chr(b) for b in printable} | {b: chr(256 + k) for k, b in enumerate(others)}


class BytePairs:
    """An encoder and decoder for one vocabulary file (JSON, byte-level BPE)."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        self._setup(content["model"]["vocab"], content["model"]["merges"], content.get("added_tokens", []))

    def _setup(self, vocab: dict[str, int], merges: list, added: list[dict]) -> None:
        letters = byte_letters()
        self.letters = str.maketrans({chr(b): c for b, c in letters.items()})
        self.ids = vocab
        pairs = (pair.split(" ") if isinstance(pair, str) else pair for pair in merges)
        self.merges = [(vocab[left], vocab[right], vocab[left + right]) for left, right in pairs]
        self.ranks: list[dict[int, int]] = [{} for _ in range(max(vocab.values()) + 1)]  # by left, then right symbol
        for rank, (left, right, _) in enumerate(self.merges):
            self.ranks[left][right] = rank
        values = {c: b for b, c in letters.items()}
        self.bytes = {i: bytes(values[c] for c in token) for token, i in vocab.items()}
        self.special = {t["content"]: t["id"] for t in added}
        self.bytes |= {i: token.encode() for token, i in self.special.items()}
        longest_first = sorted(self.special, key=len, reverse=True)
        self.specials = re.compile("(" + "|".join(map(re.escape, longest_first)) + ")") if self.special else None
        self.recent: dict[str, tuple[int, ...]] = {}
        self.older: dict[str, tuple[int, ...]] = {}

    def merge(self, symbols: list[int]) -> list[int]:
        """Merge neighbouring symbols, lowest rank first and leftmost among equals.

        A queue entry is the merge's rank times the piece's length, plus the left symbol's
        position, so entries order as plain numbers.
        """
        n, ranks, merges, pop, push = len(symbols), self.ranks, self.merges, heapq.heappop, heapq.heappush
        pairs = enumerate(zip(symbols, symbols[1:]))
        queue = [ranks[left][right] * n + i for i, (left, right) in pairs if right in ranks[left]]
        if not queue:
            return symbols
        heapq.heapify(queue)
        before, after = list(range(-1, n)), list(range(1, n + 1))
        while queue:
            rank, i = divmod(pop(queue), n)
            left, right, merged = merges[rank]
            j = after[i]
            if symbols[i] != left or j == n or symbols[j] != right:
                continue  # stale: one of the two has been merged since
            symbols[i], symbols[j] = merged, -1
            k = after[i] = after[j]
            before[k] = i
            if k < n and symbols[k] in ranks[merged]:
                push(queue, ranks[merged][symbols[k]] * n + i)
            h = before[i]
            if h >= 0 and merged in ranks[symbols[h]]:
                push(queue, ranks[symbols[h]][merged] * n + h)
        return [s for s in symbols if s >= 0]

    def _piece(self, piece: str) -> list[int]:
        letters = piece.encode().decode("latin-1").translate(self.letters)
        return self.merge(list(map(self.ids.__getitem__, letters)))

    def _kept(self, part: str, make) -> tuple[int, ...]:
        """Ids of a chunk or piece, from what this worker has met lately if it can be."""
        found = self.recent.get(part)
        if found is None:
            found = self.older.get(part)
            if found is None:
                found = tuple(make(part))
            if len(self.recent) >= CACHED_CHUNKS:
                self.older, self.recent = self.recent, {}
            self.recent[part] = found
        return found

    def _chunk(self, chunk: str) -> list[int]:
        pieces = _PIECES.findall(chunk)
        if len(pieces) == 1:
            return self._piece(chunk)
        return [i for piece in pieces for i in self._kept(piece, self._piece)]

    def encode(self, text: str) -> list[int]:
        out: list[int] = []
        get, add = self.recent.get, out.extend
        for part in self.specials.split(text) if self.specials else [text]:
            if part in self.special:
                out.append(self.special[part])
                continue
            for chunk in _CHUNKS.findall(part):
                found = get(chunk)
                if found is None:
                    found = self._kept(chunk, self._chunk)
                    get = self.recent.get
                add(found)
        return out

    def decode(self, ids: list[int]) -> str:
        """The text of token ids; bytes that form no character become U+FFFD."""
        return b"".join(map(self.bytes.__getitem__, ids)).decode("utf-8", "replace")


@lru_cache(maxsize=1)
def load(path: str) -> BytePairs:
    """The coder of a vocabulary file; a worker keeps it, and what it has encoded, between tasks."""
    return BytePairs(path)


def encode_column(df: DataFrame, path: str, text: str = "text", ids: str = "token_ids", decoded: str | None = None) -> DataFrame:
    """Add ``ids``: the token ids of ``text`` (none for a null or empty text).

    With ``decoded``, a column of that name gets the text that the ids stand for, from the same
    worker, so the vocabulary is held once. Other columns pass through; columns already named
    so are replaced.
    """
    added = {ids: "array<int>"} | ({decoded: "string"} if decoded else {})
    df = df.drop(*added)
    kinds = {f.name: f.dataType.simpleString() for f in df.schema} | added

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = load(path)
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                found = [coder.encode(t.as_py() or "") for t in part.column(text)]
                columns = [*part.columns, pa.array(found, pa.list_(pa.int32()))]
                if decoded:
                    columns.append(pa.array(map(coder.decode, found), pa.string()))
                yield pa.RecordBatch.from_arrays(columns, [*part.schema.names, *added])

    return df.mapInArrow(encode, ", ".join(f"`{name}` {kind}" for name, kind in kinds.items()))


def decode_column(df: DataFrame, path: str, ids: str = "token_ids", text: str = "decoded") -> DataFrame:
    """Add ``text``: the text that the token ids in ``ids`` stand for (empty for null)."""
    df = df.drop(text)
    schema = f"{', '.join(f'`{f.name}` {f.dataType.simpleString()}' for f in df.schema)}, `{text}` string"

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = load(path)
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                found = [coder.decode(x or []) for x in part.column(ids).to_pylist()]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(found, pa.string())], [*part.schema.names, text])

    return df.mapInArrow(decode, schema)


def round_trip_digests(df: DataFrame, path: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode every text, decode it again, and return counts and digests of both sides.

    ``ids_sha256`` is taken over the decimal ids joined by commas, ``decoded_sha256`` over
    the decoded text in UTF-8. Ids never leave the worker, so wide lists are not moved.
    """
    kind = df.schema[key].dataType.simpleString()

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = load(path)
        decimal = {i: str(i) for i in coder.bytes}
        for batch in batches:
            counts, digests, decoded = [], [], []
            for value in batch.column(text):
                ids = coder.encode(value.as_py() or "")
                counts.append(len(ids))
                digests.append(sha256(",".join(map(decimal.__getitem__, ids)).encode()).hexdigest())
                decoded.append(sha256(coder.decode(ids).encode()).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch.column(key), pa.array(counts, pa.int64()), pa.array(digests, pa.string()), pa.array(decoded, pa.string())],
                [key, "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    return df.select(key, text).mapInArrow(digest, f"`{key}` {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string")
