"""CSV files read where they lie, in splits, with the records' order in each file.

Large files are cut into splits that tasks read in parallel. A record's number is found from
its split's place in the file and its own place in the split, so no file is read by one task
and rows are not sorted. Quoted line breaks would need unsplit files; uploads that have them
are read from an upload table (see ``sources.uploads``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hirewright.contracts import HIRES, TableContract
from hirewright.session import ensure_checkpoint_dir
from hirewright.sources.uploads import BOM, csv_name_accepted, split_fields, text_record


def numbered_lines(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Lines that are not empty of files with a CSV name: file, record (0 for the first one) and line.

    The lines are checkpointed once with their split, since a later scan may be split otherwise.
    """
    ensure_checkpoint_dir(spark)
    lines = spark.read.option("lineSep", "\n").text(paths).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("split"), F.rtrim("value", F.lit("\r")).alias("line")
    )
    lines = lines.where(csv_name_accepted(F.col("file")) & (F.col("line") != "")).withColumn("at", F.monotonically_increasing_id()).checkpoint()
    splits = lines.groupBy("file", "split").agg(F.count(F.lit(1)).alias("n"), F.min("at").alias("first"))
    before = Window.partitionBy("file").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.withColumn("before", F.coalesce(F.sum("n").over(before), F.lit(0)))
    return lines.join(splits, ["file", "split"]).select("file", (F.col("before") + F.col("at") - F.col("first")).alias("record"), "line")


def csv_scan(spark: SparkSession, paths: list[str], contract: TableContract = HIRES) -> DataFrame:
    """One all-text row per data record of the files whose header is the contract's: file, record and its columns.

    Records count from 1 in file order. Fields are as in ``upload_csv_scan``: unquoted, empty
    ones null, short records padded.
    """
    lines = numbered_lines(spark, paths)
    header = F.regexp_replace("line", f"^{BOM}", "")
    right = lines.where((F.col("record") == 0) & (header == contract.header)).select("file")
    records = lines.where("record > 0").join(right, "file", "left_semi")
    return records.select("file", "record", split_fields(F.col("line")).alias("fields")).select("file", "record", *text_record(F.col("fields"), contract))
