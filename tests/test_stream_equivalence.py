"""Streams fed the small tables in several files equal the batch reports."""

import collections
import os

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from telemetra.plans import catalog, history
from telemetra.sinks import tables
from telemetra.sources.tables import BROKER_RECORD_SCHEMA
from telemetra.streaming import jobs, operators as ops


def _land_in_parts(src, folder, parts=3):
    """Write a table as ``parts`` files in broker-time order (one per future run)."""
    table = pq.read_table(src)
    table = table.take(pc.sort_indices(table, sort_keys=[("timestamp", "ascending"), ("partition", "ascending"),
                                                          ("offset", "ascending")]))
    os.makedirs(folder)
    step = -(-table.num_rows // parts)
    return [table.slice(i * step, step) for i in range(parts)]


def _runs(spark, tmp_path, name, table_name, start):
    data_dir = os.environ.get("TEST_DATA_DIR")
    if not data_dir:
        pytest.skip("TEST_DATA_DIR is not set")
    landing = str(tmp_path / f"{name}-landing")
    pieces = _land_in_parts(os.path.join(data_dir, "sf0.001", f"{table_name}.parquet"), landing)
    for i, piece in enumerate(pieces):
        pq.write_table(piece, os.path.join(landing, f"part-{i:03d}.parquet"))
        stream = spark.readStream.schema(BROKER_RECORD_SCHEMA).parquet(landing)
        start(stream)
    return os.path.join(data_dir, "sf0.001")


def test_control_stream_equals_batch_across_restarts(spark, tmp_path):
    work = str(tmp_path / "control")

    def start(stream):
        jobs.drain(jobs.start_control_job(stream, work, available_now=True))

    folder = _runs(spark, tmp_path, "control", "topic_feed", start)
    got = collections.Counter(map(tuple, tables.read_runs(spark, work, "output").select("topic", "value").collect()))
    want = collections.Counter(map(tuple, catalog.encode_control_messages(spark, folder).collect()))
    assert got == want


def test_archive_presence_and_status_streams_equal_batch(spark, tmp_path):
    archive, state = str(tmp_path / "archive"), str(tmp_path / "state")
    pout = str(tmp_path / "presence")

    def start(stream):
        jobs.drain(jobs.history_archive_stream(stream, archive, str(tmp_path / "a-ck"), available_now=True))
        jobs.drain(jobs.occupancy_state_stream(stream, state, str(tmp_path / "s-ck"), available_now=True))
        jobs.drain(jobs.to_files(ops.presence_stream(stream), pout, str(tmp_path / "p-ck"), available_now=True))

    folder = _runs(spark, tmp_path, "feed", "sensor_feed", start)

    def rows(df):
        return collections.Counter(tuple("nan" if isinstance(v, float) and v != v else v for v in r)
                                   for r in df.collect())

    assert rows(history.read_archive(spark, archive)) == rows(catalog.history_archive_job(spark, folder))
    assert rows(history.occupancy_state(spark, state)) == rows(catalog.occupancy_status(spark, folder))
    assert rows(spark.read.parquet(pout)) == rows(catalog.detect_presence(spark, folder))
