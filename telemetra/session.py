"""Session settings and shared storage locations."""

from __future__ import annotations

import gc
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: UTC for any calendar arithmetic, adaptive
# execution for runtime re-planning (coalescing, skew splits, broadcasts that
# are chosen only after the real size of a side is known).
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Streaming state (open windows, dedupe identities, rolling buffers) in
    # RocksDB: off the JVM heap, with incremental checkpoints.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "telemetra", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Sinks, state tables and streaming checkpoints live below it, so every
    executor sees the same files and a lost executor loses nothing.  Where the
    setting is missing, a session inside one process gets a temporary folder;
    on a cluster that would be a different folder on every machine, so there
    the missing setting is an error.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not in_one_process(spark.sparkContext.master):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder every "
                "executor can reach before running jobs that write tables")
        root = tempfile.mkdtemp(prefix="telemetra-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def in_one_process(master: str) -> bool:
    """Whether a master runs its executors inside the driver's own process."""
    return master == "local" or master.startswith("local[")


def saved(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and cut its lineage with a checkpoint on shared storage.

    Spark deletes a finished step's shuffle files once the driver's garbage
    collectors, Python's and then the JVM's, find its plan unused.  Collecting before each
    step keeps the disk use of a long job near that of its largest step.
    """
    checkpoint_root(df.sparkSession)
    gc.collect()
    df.sparkSession.sparkContext._jvm.System.gc()
    return df.checkpoint()


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder below the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark)}/telemetra/{name}-{uuid.uuid4().hex[:12]}"


def as_table(df: DataFrame) -> DataFrame:
    """Compute ``df`` once, as a table below the checkpoint root.

    Stored by column and compressed, rows take about a tenth of the space that ``saved`` needs.
    """
    path = f"{run_folder(df.sparkSession, 'step')}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by executor Python workers, as ``--py-files`` would.

    Operators that run Python on executors call this first.  A deployment that installs the package on every node
    makes it a no-op in effect.
    """
    import os
    import shutil

    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    staging = tempfile.mkdtemp(prefix="telemetra-pyfiles-")
    archive = shutil.make_archive(os.path.join(staging, "telemetra"), "zip",
                                  root_dir=os.path.dirname(package_dir), base_dir="telemetra")
    sc.addPyFile(archive)
    _SHIPPED.add(sc.applicationId)
