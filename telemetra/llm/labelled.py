"""Labelled documents for fitting: bounded samples, split by id."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Ids in this remainder of four are held out of every fit.
HELD_OUT = 2


def fold(doc_id: str = "doc_id") -> Column:
    """Which of four parts an id belongs to; rows that share an id share the part."""
    return (F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit(""))) % 4).cast("int")


def training_rows(documents: DataFrame, labels: DataFrame, label: str, limit: int) -> DataFrame:
    """At most ``limit`` labelled rows outside the held-out part, about half of them of each label.

    Adds ``label``, ``fold`` and ``weight``.  By their weights the labels have the shares that they
    have among all labelled rows, so scores mean the same for tables of any size.  The choice depends on ids alone, so reruns agree.
    """
    marked = (labels.select("doc_id", F.col(label).cast("int").alias("label")).where("label IN (0, 1)")
              .dropDuplicates(["doc_id"]).withColumn("fold", fold()).where(F.col("fold") != HELD_OUT))
    order = F.xxhash64("doc_id")
    counts = {r["label"]: r["count"] for r in marked.groupBy("label").count().collect()}
    taken = {value: min(count, limit // 2) for value, count in counts.items()}
    scale = sum(taken.values()) / max(1, sum(counts.values()))
    chosen = [marked.where(F.col("label") == value).orderBy(order).limit(limit // 2)
              .withColumn("weight", F.lit(counts[value] / taken[value] * scale if value in counts else 1.0))
              for value in (0, 1)]
    return documents.join(chosen[0].unionByName(chosen[1]), "doc_id")
