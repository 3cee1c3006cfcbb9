"""Exact copies against plain grouping of whole texts."""

from hirewright.llm.exact_copies import START_CHARS, exact_copies

START = "s" * START_CHARS


def test_only_shared_starts_are_hashed(spark):
    rows = [(1, "one of its own length"), (2, "abc"), (3, "abd"), (4, START + "ab"), (5, START + "ba")]
    got = {r["doc_id"]: r["text_sha256"] for r in exact_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [k for k, v in sorted(got.items()) if v] == [4, 5]


def test_repeated_rows_null_keys_and_empty_tables(spark):
    schema = "doc_id long, text string, `key` int, `row` int, `bits` int, content int"
    rows = [(1, "a", 0, 0, 0, 0), (2, "a", 0, 0, 0, 0), (2, "a", 0, 0, 0, 0), (None, "a", 0, 0, 0, 0), (None, "b", 0, 0, 0, 0), (None, "b", 0, 0, 0, 0)]
    docs = spark.createDataFrame(rows, schema)
    got = [(r["keep_id"], r["group_size"], r["kept"]) for r in exact_copies(docs).collect()]
    assert sorted(got, key=str) == sorted([(2, 4, True)] + [(2, 4, False)] * 3 + [(None, 2, True), (None, 2, False)], key=str)
    assert exact_copies(docs.limit(0)).collect() == []
