"""Exact copies of texts, found by looking at more of a text only while it still has a double.

Rows are grouped by length, then by the hash of the text's start, then by the hash of the
whole text. A text that a level tells apart from all others goes no further, so whole
texts are hashed only where length and start are shared. Texts never move: which groups
are shared is sent to the scan as a bit table of fixed size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirewright.llm.scratch import saved

START_CHARS = 128
# Size of the bit table: 2^18 rows of 64 bits, whatever the number of texts.
SLOT_BITS = 24


def shared_starts(docs: DataFrame, text: str = "text") -> DataFrame:
    """Groups of (length, start) that two or more rows share."""
    rows = saved(docs.select(*_length_and_start(text)), "copies-starts")
    lengths = rows.groupBy("length").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("length")
    rows = rows.join(saved(lengths, "copies-lengths"), "length", "left_semi")
    return rows.groupBy("length", "start").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("length", "start")


def _length_and_start(text: str):
    content = F.coalesce(F.col(text), F.lit(""))
    return F.octet_length(content).alias("length"), F.xxhash64(F.substring(content, 1, START_CHARS)).alias("start")


def _slot():
    """The bit of a (length, start) group: number of its 64-bit row, and place in it."""
    slot = F.pmod(F.xxhash64("length", "start"), F.lit(1 << SLOT_BITS))
    return F.shiftright(slot, 6).alias("slots"), F.pmod(slot, F.lit(64)).cast("int").alias("place")


def bit_table(groups: DataFrame) -> DataFrame:
    """Columns slots and bits, with the bit of every (length, start) group set."""
    bit = F.expr("bit_or(shiftleft(1L, place))").alias("bits")
    return saved(groups.select(*_slot()).groupBy("slots").agg(bit), "copies-bits")


def with_shared(docs: DataFrame, text: str, *columns: Column) -> DataFrame:
    """``columns`` of each row, its text as ``content`` and whether another row may have the same text (``shared``)."""
    table = F.broadcast(bit_table(shared_starts(docs, text)))
    rows = docs.select(*columns, F.coalesce(F.col(text), F.lit("")).alias("content"), *_length_and_start(text))
    rows = rows.select("*", *_slot()).join(table, "slots", "left")
    return rows.withColumn("shared", F.coalesce(F.expr("getbit(bits, place)") == 1, F.lit(False)))


def distinct_texts(docs: DataFrame, text: str = "text") -> DataFrame:
    """Each different text once, in the column ``content``; null is empty. Only texts that may have a copy move."""
    rows = with_shared(docs, text)
    return rows.where(~F.col("shared")).select("content").unionByName(rows.where("shared").select("content").distinct())


def exact_copies(docs: DataFrame, key: str = "doc_id", text: str = "text", hash_all: bool = False) -> DataFrame:
    """Per row: key, keep_id (key of the copy that stays), group_size, kept and text_sha256.

    Of equal texts the row with the greatest key stays; of repeated rows with that key, one.
    A null text equals an empty one, and a null key is smaller than all others. Only texts
    whose length and start are shared are hashed, the others have a null ``text_sha256``;
    ``hash_all`` hashes them too. An empty table gives no rows. Texts of any length are
    hashed whole.
    """
    sha256 = F.sha2("content", 256)
    rows = with_shared(docs, text, F.col(key).alias("key")).select(
        "key", F.monotonically_increasing_id().alias("row"), "shared",
        (sha256 if hash_all else F.when(F.col("shared"), sha256)).alias("text_sha256"),
    )
    rows = saved(rows, "copies-hashes")
    # Each group is one row before anything is joined to it, so a group of any size can be split.
    groups = rows.where("shared").groupBy("text_sha256").agg(F.count(F.lit(1)).alias("n"), F.max(F.struct("key", "row")).alias("last"))
    groups = saved(groups.where("n > 1").withColumnRenamed("text_sha256", "same"), "copies-groups")
    found = rows.join(groups, F.coalesce("text_sha256", F.col("row").cast("string")) == F.col("same"), "left")
    single = F.col("same").isNull()
    return found.select(
        F.col("key").alias(key),
        F.when(single, F.col("key")).otherwise(F.col("last.key")).alias("keep_id"),
        F.coalesce("n", F.lit(1)).cast("long").alias("group_size"),
        (single | (F.col("row") == F.col("last.row"))).alias("kept"),
        "text_sha256",
    )
