"""Fixed schemas of the stored tables and readers that apply them.

Tables are read with declared schemas, never inferred, so a stray file cannot
change a column type and the parquet scan only decodes the columns a plan uses.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# The record layout a Kafka-compatible broker hands to Spark.
BROKER_RECORD_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

SOURCES_SCHEMA = T.StructType([
    T.StructField("source_id", T.StringType()),
    T.StructField("room", T.StringType()),
    T.StructField("building", T.StringType()),
    T.StructField("floor", T.IntegerType()),
    T.StructField("registered_at", T.TimestampType()),
    T.StructField("retired_at", T.TimestampType()),
    T.StructField("firmware", T.StringType()),
    T.StructField("notes", T.StringType()),
])

LABELS_SCHEMA = T.StructType([
    T.StructField("label_id", T.LongType()),
    T.StructField("source_id", T.StringType()),
    T.StructField("observed_from", T.TimestampType()),
    T.StructField("observed_to", T.TimestampType()),
    T.StructField("occupied", T.BooleanType()),
    T.StructField("people", T.IntegerType()),
    T.StructField("method", T.StringType()),
])

SCHEMAS = {
    "sensor_feed": BROKER_RECORD_SCHEMA,
    "topic_feed": BROKER_RECORD_SCHEMA,
    "sensor_sources": SOURCES_SCHEMA,
    "presence_labels": LABELS_SCHEMA,
}


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder of ``<name>.parquet`` tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one stored table with its declared schema; its times are UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


def stream_table(spark: SparkSession, tables_dir: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read one stored table (a file or a folder of files) as a stream."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    path = table_path(tables_dir, name)
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    location = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = location.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if files.exists(location) and files.getFileStatus(location).isFile():
        # A single-file table: watch its folder, taking only that file name.
        reader = reader.option("pathGlobFilter", os.path.basename(path))
        path = os.path.dirname(path)
    return reader.parquet(path)
