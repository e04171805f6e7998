"""Occupancy observations (labels) checked against each other and against the CO2 rule.

Labels are time intervals per source.  Pairing intervals with readings or with
other intervals is a range join; instead of comparing every pair within a
source (a hot source is observed often), each interval is copied into the
fixed time buckets it touches and the join is an equi-join on
``(source_id, width, bucket)`` followed by the exact range test.  Labels last minutes
to hours, so the copies are few, and a hot source spreads over its buckets.  The
rare label over a day long, often a mistyped end, goes into buckets of 30 days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from telemetra.functions.timecols import MS_PER_DAY, MS_PER_MINUTE, ms_to_timestamp, timestamp_ms
from telemetra.operators.presence import CO2_THRESHOLD
from telemetra.session import saved

# Observations last minutes to hours; ten-minute buckets keep the copies of a
# label few while splitting a flooding source's readings into small groups.
LABEL_BUCKET_MS = 10 * MS_PER_MINUTE
WIDE_BUCKET_MS = 30 * MS_PER_DAY


def clean_labels(labels: DataFrame) -> DataFrame:
    """One row per label id, only labels with a known outcome and a closed interval."""
    return (labels.dropDuplicates(["label_id"])
            .where(F.col("occupied").isNotNull() & F.col("observed_to").isNotNull()))


def _is_long() -> Column:
    return F.unix_micros("observed_to") - F.unix_micros("observed_from") > MS_PER_DAY * 1000


def _touched(labels: DataFrame, width: Column) -> DataFrame:
    """Each label once for every bucket of ``width`` milliseconds that it touches."""
    # In microseconds: an end just past a bucket's edge still touches the next bucket.
    first = F.floor(F.unix_micros("observed_from") / (width * 1000))
    last = F.floor((F.unix_micros("observed_to") - 1) / (width * 1000))
    return (labels.where(F.col("observed_to") > F.col("observed_from"))
            .withColumns({"width": width, "bucket": F.explode(F.sequence(first, last))}))


def label_buckets(labels: DataFrame, bucket_ms: int) -> DataFrame:
    """Labels by ``width, bucket``; long ones in wide buckets, so none has many copies."""
    return _touched(labels, F.when(_is_long(), WIDE_BUCKET_MS).otherwise(bucket_ms).cast("long"))


def moment_buckets(rows: DataFrame, ms: Column, bucket_ms: int) -> DataFrame:
    """Rows by the ``width, bucket`` of either width in which a label over the moment ``ms`` is found."""
    widths = F.array(F.lit(bucket_ms).cast("long"), F.lit(WIDE_BUCKET_MS).cast("long"))
    return rows.withColumn("width", F.explode(widths)).withColumn("bucket", F.floor(ms / F.col("width")))


def _labelled(presence: DataFrame, labels: DataFrame, by: Column, bucket_ms: int) -> DataFrame:
    """``source_id, <by>, label, n``: how many pairs of a label and a reading inside it there are.

    Each label is paired with every reading of its source inside ``[observed_from, observed_to)``;
    overlapping labels pair a reading more than once.  Readings at the same instant that agree in ``by`` pair
    identically, so they are counted before the join (map-side combined), not joined one by one.
    """
    lab = label_buckets(clean_labels(labels), bucket_ms).select(
        "source_id", "width", "bucket", "observed_from", "observed_to", F.col("occupied").alias("label"))
    readings = moment_buckets(presence.groupBy("source_id", "ts_ms", by).agg(F.count(F.lit(1)).alias("n")),
                              F.col("ts_ms"), bucket_ms)
    t = ms_to_timestamp(F.col("ts_ms"))
    return (readings.join(lab, ["source_id", "width", "bucket"])
            .where((F.col("observed_from") <= t) & (t < F.col("observed_to"))))


def presence_rule_accuracy(presence: DataFrame, labels: DataFrame,
                           bucket_ms: int = LABEL_BUCKET_MS) -> DataFrame:
    """Agreement of the CO2 rule with observed occupancy, per source.

    Output: ``source_id, tp, fp, fn, tn, accuracy`` over all pairs of a label and a reading inside it.
    """
    pairs = _labelled(presence, labels, F.col("occupied").alias("rule"), bucket_ms)
    rule, label, n = F.col("rule"), F.col("label"), F.col("n")

    def pairs_where(cond):
        return F.coalesce(F.sum(F.when(cond, n)), F.lit(0)).cast("bigint")

    return (pairs.groupBy("source_id")
            .agg(pairs_where(rule & label).alias("tp"), pairs_where(rule & ~label).alias("fp"),
                 pairs_where(~rule & label).alias("fn"), pairs_where(~rule & ~label).alias("tn"))
            .withColumn("accuracy", (F.col("tp") + F.col("tn")) /
                        (F.col("tp") + F.col("fp") + F.col("fn") + F.col("tn"))))


def threshold_calibration(presence: DataFrame, labels: DataFrame, current: float = CO2_THRESHOLD,
                          step: float = 10.0, bucket_ms: int = LABEL_BUCKET_MS) -> DataFrame:
    """The CO2 level that best tells occupied from vacant, per source and, with null as source, over all.

    A level ``t`` calls a reading occupied if ``value >= t`` and it is not NaN.  Candidates are all values of
    the pairs, ``current`` and infinity; ties go to the one nearest ``current``, then to the lower.
    Output: ``source_id, pairs, threshold, accuracy, accuracy_700``, the last being that of ``current``.

    What a level gets right follows from the counts of both labels below it.  These running sums are taken
    over ranges of ``step`` first and then inside each range, so not even all sources' values meet in one task.
    """
    v, n = F.col("value"), F.col("n")
    by_value = (_labelled(presence, labels, v, bucket_ms).groupBy("source_id", "value")
                .agg(F.sum(F.when(F.col("label"), n).otherwise(0)).alias("occupied"),
                     F.sum(F.when(~F.col("label"), n).otherwise(0)).alias("vacant")))
    by_value = saved(by_value.select(F.lit(False).alias("overall"), "source_id", "value", "occupied", "vacant")
                     .unionByName(by_value.groupBy("value").agg(F.sum("occupied").alias("occupied"),
                                                                F.sum("vacant").alias("vacant"))
                                  .withColumns({"overall": F.lit(True), "source_id": F.lit("")})))
    group = ["overall", "source_id"]
    number = ~F.isnan(v)
    totals = by_value.groupBy(*group).agg(
        F.sum(F.col("occupied") + F.col("vacant")).alias("pairs"),
        # Right above every value: vacant pairs; below every value: occupied ones, and vacant NaN.
        F.sum(F.when(number, F.col("occupied")).otherwise(F.col("vacant"))).alias("right_below_all"))
    always = totals.select(*group, F.explode(F.array(F.lit(current), F.lit(float("inf")))).alias("value"),
                           F.lit(0).alias("occupied"), F.lit(0).alias("vacant"))
    # Raising the level past a value loses its occupied pairs and wins its vacant ones.
    levels = (by_value.where(number).unionByName(always).groupBy(*group, "value")
              .agg(F.sum(F.col("vacant") - F.col("occupied")).alias("won"))
              .withColumn("range", F.floor(v / step)))
    before = lambda order, *keys: (Window.partitionBy(*group, *keys).orderBy(order)
                                   .rowsBetween(Window.unboundedPreceding, -1))
    ranges = (levels.groupBy(*group, "range").agg(F.sum("won").alias("won"))
              .select(*group, "range", F.coalesce(F.sum("won").over(before("range")), F.lit(0)).alias("won_before")))
    right = F.col("right_below_all") + F.col("won_before") + F.coalesce(
        F.sum("won").over(before("value", "range")), F.lit(0))
    judged = (levels.join(ranges, [*group, "range"]).join(totals, group).withColumn("right", right)
              .groupBy(*group, "pairs")
              .agg(F.max_by("value", F.struct("right", -F.abs(v - current), -v)).alias("threshold"),
                   F.max("right").alias("most"), F.max(F.when(v == current, F.col("right"))).alias("now")))
    return judged.select(F.when(~F.col("overall"), F.col("source_id")).alias("source_id"), "pairs", "threshold",
                         (F.col("most") / F.col("pairs")).alias("accuracy"),
                         (F.col("now") / F.col("pairs")).alias("accuracy_700"))


def label_conflicts(labels: DataFrame, bucket_ms: int = LABEL_BUCKET_MS) -> DataFrame:
    """Pairs of overlapping labels of one source that disagree on occupancy.

    A pair meets in every bucket both touch, in a wide one if either is long; it is
    reported once, from the bucket where the overlap starts.  Output: ``source_id, label_a, label_b,
    overlap_from, overlap_to`` with ``label_a < label_b``.
    """
    clean = clean_labels(labels).withColumn("long", _is_long())
    short = _touched(clean.where("NOT long"), F.lit(bucket_ms))
    wide = _touched(clean, F.lit(WIDE_BUCKET_MS))
    return _disagreeing(short, short).unionByName(_disagreeing(wide.where("long"), wide))


def _disagreeing(first: DataFrame, second: DataFrame) -> DataFrame:
    a, b = (side.select("source_id", "width", "bucket", *[
        F.col(c).alias(f"{name}_{c}") for c in ("label_id", "observed_from", "observed_to", "occupied", "long")])
        for name, side in (("a", first), ("b", second)))
    overlap_from = F.greatest("a_observed_from", "b_observed_from")
    overlap_to = F.least("a_observed_to", "b_observed_to")
    once = (F.col("a_label_id") < F.col("b_label_id")) | (F.col("a_long") & ~F.col("b_long"))
    return (a.join(b, ["source_id", "width", "bucket"])
            .where(once & (F.col("a_occupied") != F.col("b_occupied")) & (overlap_from < overlap_to)
                   & (F.floor(timestamp_ms(overlap_from) / F.col("width")) == F.col("bucket")))
            .select("source_id", F.least("a_label_id", "b_label_id").alias("label_a"),
                    F.greatest("a_label_id", "b_label_id").alias("label_b"),
                    overlap_from.alias("overlap_from"), overlap_to.alias("overlap_to")))
