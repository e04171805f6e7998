"""Each operator applied to its whole table in a folder of ``<name>.parquet`` tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetra.llm.bottom_k import group_near_copies
from telemetra.llm.bpe import encode_documents
from telemetra.llm.importance import resample
from telemetra.llm.labelled import HELD_OUT, fold
from telemetra.llm.lexical_search import rank_documents
from telemetra.llm.metric_search import largest_products, whole_vectors
from telemetra.llm.mixing import plan_mix
from telemetra.llm.ngram_join import link_near_copies
from telemetra.llm.quality import score_quality
from telemetra.llm.repeats import remove_repeated_passages
from telemetra.llm.secret_scan import scan_secrets
from telemetra.llm.toxicity import score_toxicity
from telemetra.sources.tables import table_path

#: From these scores on a text counts as good, or as toxic.
GOOD, TOXIC = 0.7, 0.3
#: Weights of the sources in order, repeating; words of the mix by those of all documents; most repeats.
SOURCE_WEIGHTS, MIX_SIZE, MIX_REPEATS = (3, 1, 2), 1.5, 2


def corpus_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One corpus table, read through Spark."""
    return spark.read.parquet(table_path(tables_dir, name))


def vocabulary_path() -> str:
    """The word vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five largest inner products of every fiftieth vector with all others."""
    vectors = whole_vectors(corpus_table(spark, tables_dir, "embeddings"))
    return largest_products(vectors.where("id % 50 = 0"), vectors, k=5)


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near copies of every document: 80% of their five-word shingles in common."""
    return link_near_copies(corpus_table(spark, tables_dir, "documents"), words=5, percent=80)


def _predicted(scores: DataFrame, threshold: float) -> DataFrame:
    return scores.select("doc_id", (fold() == HELD_OUT).alias("held_out"), "score",
                         (F.col("score") >= threshold).cast("int").alias("predicted"))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely every document is good, learned from the labelled ones that are not held out."""
    return _predicted(score_quality(corpus_table(spark, tables_dir, "documents"),
                                    corpus_table(spark, tables_dir, "labels")), GOOD)


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words a mix half as large again as all documents takes from each of them."""
    return plan_mix(corpus_table(spark, tables_dir, "documents"), SOURCE_WEIGHTS, MIX_SIZE, MIX_REPEATS)


def token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's tokens and of the text decoded from them."""
    return encode_documents(corpus_table(spark, tables_dir, "documents"), vocabulary_path(), with_ids=False)


def secret_findings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every possible credential in the documents, its score, and whether it is taken for one.

    Of the value only a digest and the first four characters leave the scan.
    """
    return scan_secrets(corpus_table(spark, tables_dir, "documents")).select(
        "doc_id", "number", "start", F.length("value").alias("length"), F.substring("value", 1, 4).alias("begins"),
        F.sha2("value", 256).alias("value_sha256"), "score", "secret")


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without passages of 50 words that an earlier one holds."""
    kept = remove_repeated_passages(corpus_table(spark, tables_dir, "documents"), width=50)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely every document is toxic, learned from the labelled ones that are not held out."""
    return _predicted(score_toxicity(corpus_table(spark, tables_dir, "documents"),
                                     corpus_table(spark, tables_dir, "labels")), TOXIC)


def ranked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return rank_documents(corpus_table(spark, tables_dir, "documents"), corpus_table(spark, tables_dir, "benchmark"))


def resampled_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's likeness to the benchmark, and the twentieth part of them drawn by it."""
    return resample(corpus_table(spark, tables_dir, "documents"), corpus_table(spark, tables_dir, "benchmark"))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents stay when of near copies, with 85% of their three-word shingles in common, one is kept."""
    return group_near_copies(corpus_table(spark, tables_dir, "documents"), words=3, percent=85)
