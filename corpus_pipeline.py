"""From raw documents to token ids, in five stages.

Each stage reads what the one before it kept, as written Parquet, so a run can lose
executors, and one that stopped can go on from its last finished stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hirewright.llm import byte_pairs, disclosure, near_duplicates, phrase_index, risk_rules
from hirewright.llm.jobs import table, vocabulary_path
from hirewright.llm.scratch import saved_once
from hirewright.session import new_run_dir


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return risk_rules.keep_good(docs, table(spark, sf_dir, "labels"))


def near_duplicate_removal(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return near_duplicates.keep_one_of_each(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold benchmark passages."""
    return phrase_index.drop_contaminated(docs, table(spark, sf_dir, "benchmark"))


def personal_data_removal(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take personal data, and words that reveal it, out of the texts."""
    return disclosure.sanitise(docs)


def tokenization(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the texts, and decode the ids again as a record of what a model will read."""
    encoded = byte_pairs.encode_column(docs.select("doc_id", "lang", "source", "text"), vocabulary_path(), decoded="decoded")
    return encoded.drop("text").withColumnRenamed("decoded", "text")


STAGES = [
    ("quality rules", quality_rules),
    ("near-duplicate removal", near_duplicate_removal),
    ("benchmark decontamination", decontamination),
    ("personal data removal", personal_data_removal),
    ("tokenization", tokenization),
]


def run(spark: SparkSession, sf_dir: str, work: str | None = None) -> DataFrame:
    """All stages over documents.parquet in ``sf_dir``; returns the last stage's rows.

    ``work`` is the shared folder that the stages write to, a new one unless it is given. A
    second run with the same ``work`` reads the stages that are finished there.
    """
    docs = table(spark, sf_dir, "documents")
    work = work or new_run_dir(spark, "pipeline")
    for number, (name, stage) in enumerate(STAGES, start=1):
        docs = saved_once(spark, f"{work}/{number}-{name.replace(' ', '-')}", lambda: stage(spark, docs, sf_dir))
    return docs
