"""Corpus jobs: one function per job, each taking ``(spark, data_dir)``.

``data_dir`` holds documents.parquet, pages.parquet, benchmark.parquet and
labels.parquet. The tokenizer job also needs a vocabulary file.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from hirewright.llm import byte_pairs, disclosure, exact_copies, extendible, near_duplicates, passage_attention
from hirewright.llm import phrase_index, repeated_passages, risk_rules, secret_ownership, url_rules
from hirewright.session import configure

VOCABULARY = "byte_bpe_50k.json"
# Verdict, host and start of the path of the URL rules given by hand.
URL_RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return configure(spark).read.parquet(f"{data_dir}/{name}.parquet")


def vocabulary_path() -> str:
    """The default vocabulary, in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document holds personal data, or words that reveal it."""
    return disclosure.personal_data_digests(table(spark, data_dir, "documents"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents pass the quality rules, with the counts behind the verdict."""
    return risk_rules.judge_documents(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The size-bounded shard of each document."""
    return extendible.assign_shards(table(spark, data_dir, "documents"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document stands in the benchmark."""
    found = phrase_index.find_contamination(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
    return phrase_index.contamination_digests(found)


def token_round_trip(spark: SparkSession, data_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Token counts and digests of each document's ids and of the text decoded from them."""
    return byte_pairs.round_trip_digests(table(spark, data_dir, "documents"), vocabulary or vocabulary_path())


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's URL is allowed, by given or mined rules."""
    return url_rules.judge_urls(table(spark, data_dir, "pages"), URL_RULES)


def passages_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """What remains of each document without passages that earlier documents have."""
    return repeated_passages.removal_digests(repeated_passages.remove_repeated(table(spark, data_dir, "documents")))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """A learned quality score for each document."""
    return passage_attention.score_with_holdout(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near-duplicates that each document belongs to."""
    return near_duplicates.near_duplicates(table(spark, data_dir, "documents"))


def secrets_found(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in each document, live-looking ones told from copied examples."""
    return secret_ownership.secret_digests(secret_ownership.find_secrets(table(spark, data_dir, "documents")))


def exact_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents are copies of each other, and which one stays."""
    return exact_copies.exact_copies(table(spark, data_dir, "documents"), hash_all=True)
