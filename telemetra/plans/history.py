"""Stored history: the reading archive, CSV logs, and tables kept up to date by merges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from telemetra.functions.timecols import timestamp_ms, utc_day
from telemetra.functions.topics import with_topic_dimensions
from telemetra.operators import feed, presence, validate, windows
from telemetra.plans.feed import stage_classified, staged_readings, staged_rejects
from telemetra.session import run_folder
from telemetra.sinks import tables
from telemetra.sources import broker

ARCHIVE_KEY = ["partition", "offset"]
ARCHIVE_COLUMNS = ["partition", "offset", "topic", "source_id", "sensor", "data_type", "ts_ms", "value", "day"]
# Declared, as a table that only ever got rejected lines has no file to infer it from.
ARCHIVE_SCHEMA = ("partition int, offset long, topic string, source_id string, sensor string, data_type string, "
                  "ts_ms long, value double, day date")


def archive_rows(records: DataFrame) -> DataFrame:
    """A history row for every accepted line, with dimensions and the UTC ``day``; copies fall away on insertion."""
    return _to_archive(validate.parse_readings(broker.read_multiplexed(records)))


def _to_archive(readings: DataFrame) -> DataFrame:
    return (with_topic_dimensions(readings).withColumn("day", utc_day(F.col("ts_ms")))
            .select(*ARCHIVE_COLUMNS))


def archive_increment(records: DataFrame, table: str, quarantine: str | None = None) -> None:
    """Merge an increment of broker records into the day-partitioned history table.

    Records already stored (same partition and offset) are skipped, so reruns
    and overlapping increments add nothing twice (twice-landed copies within
    the increment too); redelivered lines with a new offset are new records
    and are stored.  With ``quarantine``, lines are validated once into a
    staged table that feeds both the quarantine and the archive.
    """
    if quarantine:
        staged = stage_classified(records, f"{run_folder(records.sparkSession, 'archive-staging')}/classified")
        tables.append_quarantine(staged_rejects(staged), quarantine)
        increment = _to_archive(staged_readings(staged))
    else:
        increment = archive_rows(records)
    tables.insert_new(increment, table, ARCHIVE_KEY, "day")


def read_archive(spark: SparkSession, table: str) -> DataFrame:
    return spark.read.schema(ARCHIVE_SCHEMA).parquet(table).select(*ARCHIVE_COLUMNS)


# --- CSV reading log -------------------------------------------------------

CSV_SCHEMA = T.StructType([T.StructField("topic", T.StringType()),
                           T.StructField("ts_ms", T.LongType()),
                           T.StructField("value", T.DoubleType())])

# Spellings that make every double, NaN and the infinities included, read back
# bit for bit; RFC 4180 quoting so any topic text survives.
CSV_OPTIONS = {"header": "true", "quote": '"', "escape": '"', "nanValue": "nan",
               "positiveInf": "inf", "negativeInf": "-inf", "ignoreLeadingWhiteSpace": "false",
               "ignoreTrailingWhiteSpace": "false", "encoding": "UTF-8", "multiLine": "true",
               "emptyValue": "", "nullValue": ""}


def export_csv_log(readings: DataFrame, path: str, max_records_per_file: int = 5_000_000) -> None:
    """Write readings as CSV (``topic, ts_ms, value``) in one folder per UTC day.

    Files are capped in rows so that replay, which reads quoted multi-line
    CSV one file per task, stays parallel.
    """
    (readings.select("topic", "ts_ms", "value", utc_day(F.col("ts_ms")).alias("day"))
     .write.mode("errorifexists").options(**CSV_OPTIONS).option("maxRecordsPerFile", max_records_per_file)
     .partitionBy("day").csv(path))


def read_csv_log(spark: SparkSession, path: str, with_day: bool = False) -> DataFrame:
    """Read a CSV reading log back with its declared schema (day from the folder names)."""
    schema = T.StructType([*CSV_SCHEMA.fields, T.StructField("day", T.DateType())]) if with_day \
        else CSV_SCHEMA
    df = spark.read.schema(schema).options(**CSV_OPTIONS).csv(path)
    return df.select("day", "topic", "ts_ms", "value") if with_day else df.select("topic", "ts_ms", "value")


# --- Per-source occupancy state -------------------------------------------

STATE_SCHEMA = T.StructType([
    T.StructField("source_id", T.StringType()),
    T.StructField("ts_ms", T.LongType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("occupied", T.BooleanType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
])


def merge_occupancy_state(presence_rows: DataFrame, table: str) -> DataFrame:
    """Upsert each source's newest CO2 state; an older reading never replaces a newer one.

    ``presence_rows``: detect_presence output with broker ``timestamp``.  The
    increment is reduced to one candidate per source first; the merge then
    keeps, per source, the greater of stored and candidate by (ts_ms,
    timestamp, partition, offset).  Taking a maximum is order-free and
    idempotent, so increments may come in any order or twice.
    """
    spark = presence_rows.sparkSession
    cols = ["ts_ms", "value", "occupied", "timestamp", "partition", "offset"]
    candidates = presence.latest_per(presence_rows, "source_id", cols)
    stored = tables.read_versioned(spark, table, STATE_SCHEMA)
    merged = candidates if stored is None else candidates.unionByName(stored)
    newest = presence.latest_per(merged, "source_id", cols)
    return spark.read.parquet(tables.write_version(newest, table))


def occupancy_state(spark: SparkSession, table: str) -> DataFrame:
    state = tables.read_versioned(spark, table, STATE_SCHEMA)
    if state is None:
        return spark.createDataFrame([], STATE_SCHEMA).select("source_id", "ts_ms", "value", "occupied")
    return state.select("source_id", "ts_ms", "value", "occupied")


# --- Downsampled history ---------------------------------------------------

def merge_downsample_history(records: DataFrame, archive: str, table: str,
                             interval: str = "1 minute") -> None:
    """Fold an increment into one-minute bucket statistics.

    The increment's new records are added to the reading archive (each broker
    record counts once however often it arrives); then every bucket of the
    UTC days the increment touches is re-aggregated from the archive and those
    day partitions of the bucket table are replaced.  Untouched days keep
    their files; late readings update their old bucket.
    """
    spark = records.sparkSession
    increment = archive_rows(records)
    touched = increment.select("day").distinct()
    tables.insert_new(increment, archive, ARCHIVE_KEY, "day")
    affected = read_archive(spark, archive).join(touched, "day", "left_semi")
    buckets = (windows.downsample(affected, interval)
               .withColumn("day", utc_day(timestamp_ms(F.col("bucket_start")))))
    tables.overwrite_partitions(buckets, table, "day")


def read_downsample_history(spark: SparkSession, table: str) -> DataFrame:
    schema = "topic string, bucket_start timestamp, n long, min double, max double, avg double, day date"
    return spark.read.schema(schema).parquet(table).drop("day")


# --- Corrections of published windows -------------------------------------------------

CORRECTIONS = ("topic string, window_start timestamp, window_end timestamp, n long, missed long, live_min double, "
               "live_max double, live_avg double, min double, max double, avg double")


def correct_windows(readings: DataFrame, table: str) -> None:
    """Write the windows that the live job closed too early, from readings with broker ``timestamp``.

    Every run writes the table anew, so a window that was corrected before is replaced, not repeated, and a
    run that stops halfway leaves the previous corrections in place.
    """
    tables.write_version(windows.window_corrections(feed.with_time_reached(readings)), table)


def read_corrections(spark: SparkSession, table: str) -> DataFrame | None:
    """The newest corrections, or None before the first run."""
    return tables.read_versioned(spark, table, CORRECTIONS)
