"""A learned occupancy classifier over several sensor channels.

The CO2 threshold alone misses rooms that are ventilated and flags rooms
that are stuffy but empty.  This model learns occupancy from the five aligned
channels of a board (CO2, temperature, humidity, pressure, light) using the
observation labels as ground truth.

- Examples: each 30-second bucket of a source paired with every label of
  that source whose interval covers the bucket start (the same bucketed
  interval join as the rule-accuracy report, so a hot source spreads out).
- Split: by a hash of source and UTC day, so a bucket that several observations
  cover is never in both training and test.
- Model: Spark ML pipeline (median imputation, feature scaling, logistic
  regression); training is distributed tree aggregation, nothing is collected.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import SQLTransformer, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telemetra.functions.timecols import MS_PER_HOUR, timestamp_ms, utc_day
from telemetra.operators.labels import clean_labels, label_buckets, moment_buckets
from telemetra.operators.windows import ALIGNED_CHANNELS

FEATURES = [name for name, _, _ in ALIGNED_CHANNELS]
# Readings beyond this magnitude are no physical CO2, temperature, humidity,
# pressure or light level; they are treated as missing, as are NaN and inf.
PLAUSIBLE_LIMIT = 1e6


def labelled_buckets(aligned: DataFrame, labels: DataFrame, bucket_ms: int = MS_PER_HOUR) -> DataFrame:
    """Aligned buckets paired with the labels covering their start: features, ``label_id``, ``label``."""
    lab = label_buckets(clean_labels(labels), bucket_ms).select(
        "source_id", "width", "bucket", "label_id", "observed_from", "observed_to",
        F.col("occupied").cast("double").alias("label"))
    cleaned = [F.when(~F.isnan(F.col(c)) & (F.abs(F.col(c)) < PLAUSIBLE_LIMIT), F.col(c)).alias(c)
               for c in FEATURES]
    feats = moment_buckets(aligned.select("source_id", "bucket_start", *cleaned),
                           timestamp_ms(F.col("bucket_start")), bucket_ms)
    return (feats.join(lab, ["source_id", "width", "bucket"])
            .where((F.col("observed_from") <= F.col("bucket_start")) & (F.col("bucket_start") < F.col("observed_to")))
            .drop("width", "bucket", "observed_from", "observed_to"))


def split_by_day(examples: DataFrame, test_percent: int = 30) -> tuple[DataFrame, DataFrame]:
    """Deterministic train/test split that keeps each day of a source on one side."""
    day = utc_day(timestamp_ms(F.col("bucket_start")))
    side = F.pmod(F.xxhash64("source_id", day), F.lit(100)) < test_percent
    return examples.where(~side), examples.where(side)


def occupancy_pipeline(max_iter: int = 50) -> Pipeline:
    """Missing channels become 0 plus a missing flag, so a board without a
    sensor (or a small sample without any value) still trains and scores."""
    filled = ", ".join(f"coalesce({c}, 0.0) AS {c}_filled, CAST({c} IS NULL AS DOUBLE) AS {c}_missing"
                       for c in FEATURES)
    inputs = [f"{c}_{suffix}" for c in FEATURES for suffix in ("filled", "missing")]
    return Pipeline(stages=[
        SQLTransformer(statement=f"SELECT *, {filled} FROM __THIS__"),
        VectorAssembler(inputCols=inputs, outputCol="raw_features"),
        StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=max_iter, regParam=0.01),
    ])


def train_occupancy_model(train: DataFrame) -> PipelineModel:
    return occupancy_pipeline().fit(train)


def predict_occupancy(model: PipelineModel, examples: DataFrame) -> DataFrame:
    """``source_id, bucket_start, label_id, occupied, predicted, probability`` per example."""
    scored = model.transform(examples)
    return scored.select("source_id", "bucket_start", "label_id", (F.col("label") == 1.0).alias("occupied"),
                         (F.col("prediction") == 1.0).alias("predicted"),
                         vector_to_array("probability")[1].alias("probability"))


def occupancy_classifier(aligned: DataFrame, labels: DataFrame, test_percent: int = 30) -> DataFrame:
    """Train on most observations and return predictions for the held-out ones.

    The labelled examples are checkpointed (written below the session's
    checkpoint folder) because fitting passes over them several times; each
    pass then reads the small example table instead of re-parsing the feed.
    """
    examples = labelled_buckets(aligned, labels).checkpoint(eager=True)
    train, test = split_by_day(examples, test_percent)
    if train.isEmpty():
        return predict_occupancy_schema(test)
    return predict_occupancy(train_occupancy_model(train), test)


def predict_occupancy_schema(examples: DataFrame) -> DataFrame:
    """No training data: an empty result with the prediction columns."""
    return examples.where(F.lit(False)).select(
        "source_id", "bucket_start", "label_id", (F.col("label") == 1.0).alias("occupied"),
        F.lit(None).cast("boolean").alias("predicted"), F.lit(None).cast("double").alias("probability"))
