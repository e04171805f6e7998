"""From raw documents to a tokenised training mix, stage by stage.

Each stage takes ``(spark, docs, tables_dir)`` and returns the documents that go
on; all but the last keep the columns of ``documents``.  Other tables, such as
labels, are read from ``tables_dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from telemetra.llm.bpe import encode_documents
from telemetra.llm.mixing import mix_documents
from telemetra.llm.ngram_join import keep_one_of_near_copies
from telemetra.llm.queries import (MIX_REPEATS, MIX_SIZE, SOURCE_WEIGHTS, TOXIC, corpus_table,
                                   vocabulary_path)
from telemetra.llm.secret_scan import redact_secrets
from telemetra.llm.toxicity import drop_toxic
from telemetra.session import run_folder


def without_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that do not score as toxic."""
    return drop_toxic(docs, corpus_table(spark, tables_dir, "labels"), TOXIC)


def without_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near copies, the one with the smallest id."""
    return keep_one_of_near_copies(docs, words=5, percent=80)


def without_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with credentials blanked out."""
    return redact_secrets(docs)


def mixed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mix_documents(docs, SOURCE_WEIGHTS, MIX_SIZE, MIX_REPEATS)


def encoded(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of each document of the mix."""
    return encode_documents(docs, vocabulary_path())


STAGES = [
    ("toxicity", without_toxic),
    ("near copies", without_near_copies),
    ("secrets", without_secrets),
    ("mixing", mixed),
    ("encoding", encoded),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is a table on shared storage."""
    folder = run_folder(spark, "corpus")
    docs = corpus_table(spark, tables_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
