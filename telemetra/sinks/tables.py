"""Tables kept by the jobs: quarantine, date-partitioned history, per-source state.

Plain parquet folders on shared storage.  Merges are written as a new
version of the table (never over the files being read), and the newest
version is what readers see, so a failed run leaves the previous version
intact and a rerun adds nothing twice.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession

_VERSION = re.compile(r"^v=(\d{8})$")
#: Ends the name of an empty file that makes the run beside it count.
_FINISHED = ".finished"


def append_quarantine(rejected: DataFrame, path: str) -> None:
    """Append rejected records (``partition, offset, timestamp, raw, reason``)."""
    rejected.write.mode("append").parquet(path)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def _versions(spark: SparkSession, table: str) -> list[int]:
    fs, root = _fs(spark, table)
    if not fs.exists(root):
        return []
    found = []
    for status in fs.listStatus(root):
        m = _VERSION.match(status.getPath().getName())
        if m and fs.exists(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(
                status.getPath(), "_SUCCESS")):
            found.append(int(m.group(1)))
    return sorted(found)


def current_version(spark: SparkSession, table: str) -> str | None:
    """Folder of the newest complete version of a versioned table, if any."""
    versions = _versions(spark, table)
    return f"{table}/v={versions[-1]:08d}" if versions else None


def read_versioned(spark: SparkSession, table: str, schema) -> DataFrame | None:
    path = current_version(spark, table)
    return spark.read.schema(schema).parquet(path) if path else None


def write_version(df: DataFrame, table: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as the next version of a versioned table and return its folder."""
    spark = df.sparkSession
    versions = _versions(spark, table)
    path = f"{table}/v={(versions[-1] + 1 if versions else 1):08d}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def table_exists(spark: SparkSession, path: str) -> bool:
    fs, root = _fs(spark, path)
    return fs.exists(root)


def finished_runs(spark: SparkSession, work_dir: str) -> list[str]:
    """Folders of a job's finished runs in ``work_dir``, in order; a run that stopped halfway is none."""
    fs, root = _fs(spark, work_dir)
    names = [s.getPath().getName() for s in fs.listStatus(root)] if fs.exists(root) else []
    return [f"{work_dir}/{name.removesuffix(_FINISHED)}" for name in sorted(names) if name.endswith(_FINISHED)]


def new_run(spark: SparkSession, work_dir: str) -> str:
    """A folder for the next run, apart from what an unfinished one may have left."""
    return f"{work_dir}/run-{len(finished_runs(spark, work_dir)):08d}-{uuid.uuid4().hex[:12]}"


def finish_run(spark: SparkSession, run: str) -> None:
    """Make all tables of a run count at once."""
    fs, marker = _fs(spark, run + _FINISHED)
    fs.create(marker).close()


def read_runs(spark: SparkSession, work_dir: str, table: str) -> DataFrame:
    """One table of all finished runs together."""
    return spark.read.parquet(*[f"{run}/{table}" for run in finished_runs(spark, work_dir)])


def insert_new(increment: DataFrame, table: str, key: list[str], partition_col: str) -> None:
    """Append the rows of ``increment`` whose ``key`` is not yet in the table.

    ``partition_col`` must be a function of the key (a record always lands in
    the same partition), so existing rows are looked up only in the
    partitions the increment touches: a semi-join with the increment's
    partition values lets Spark prune the stored table's scan to those
    partitions (dynamic partition pruning) before the anti-join.
    Reruns over the same or overlapping input add nothing twice.
    """
    spark = increment.sparkSession
    fresh = increment.dropDuplicates(key)
    if table_exists(spark, table):
        touched = fresh.select(partition_col).distinct()
        # A table whose increments were all empty so far has no file to infer a schema from.
        stored = (spark.read.schema(increment.schema).parquet(table).select(partition_col, *key)
                  .join(touched, partition_col, "left_semi"))
        fresh = fresh.join(stored, [partition_col, *key], "left_anti")
    # Rows of a day are gathered before writing and large days split, so files stay few.
    fresh.hint("rebalance", partition_col).write.mode("append").partitionBy(partition_col).parquet(table)


def overwrite_partitions(df: DataFrame, table: str, partition_col: str) -> None:
    """Replace exactly the partitions present in ``df``; others keep their files."""
    spark = df.sparkSession
    previous = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        df.write.mode("overwrite").partitionBy(partition_col).parquet(table)
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", previous)
