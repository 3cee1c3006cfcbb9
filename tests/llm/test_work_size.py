"""What the text operators hold in memory and write between their steps."""

import tracemalloc

import pyarrow as pa

from hirewright.llm import near_duplicates, repeated_passages
from hirewright.llm.words import WordHasher


def test_a_repeated_window_is_kept_once_per_document(spark):
    passage = " ".join(f"w{i}" for i in range(13))
    docs = spark.createDataFrame([(1, passage), (2, f"{passage} between {passage}")], "doc_id long, text string")
    assert [(r["doc_id"], len(r["windows"])) for r in repeated_passages.repeated_places(docs).collect()] == [(2, 1)]
    removed = {r["doc_id"]: (r["n_removed"], r["kept"]) for r in repeated_passages.remove_repeated(docs).collect()}
    assert removed == {1: (0, passage), 2: (26, "between")}


def test_hashing_many_texts_takes_little_memory():
    texts = pa.array([" ".join(f"{row}x{i}" for i in range(200)) for row in range(4000)])
    hasher = WordHasher(fold_case=True)
    tracemalloc.start()
    try:
        assert sum(len(s) for s in near_duplicates.shingle_sets(texts, hasher)) == 4000 * 196
        assert tracemalloc.get_traced_memory()[1] < 40_000_000
    finally:
        tracemalloc.stop()
