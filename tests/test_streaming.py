"""Streams fed one small parquet file per run, resuming from one checkpoint."""

import os

import numpy as np
import pandas as pd
import pyarrow as pa

from telemetra.plans import analytics
from telemetra.plans.feed import stage_classified, staged_readings, staged_rejects
from telemetra.sinks import broker as broker_sink
from telemetra.sinks import tables
from telemetra.sources.tables import BROKER_RECORD_SCHEMA
from telemetra.streaming import jobs, operators as ops
import helpers


class FeedFolder:
    """A folder a file stream watches; each ``add`` lands one more file of records."""

    def __init__(self, spark, root):
        self.spark, self.dir, self.n = spark, os.path.join(root, "landing"), 0
        os.makedirs(self.dir)

    def add(self, df):
        staged = os.path.join(os.path.dirname(self.dir), f"stage-{self.n}")
        df.coalesce(1).write.parquet(staged)
        part = [f for f in os.listdir(staged) if f.endswith(".parquet")][0]
        os.rename(os.path.join(staged, part), os.path.join(self.dir, f"batch-{self.n:04d}.parquet"))
        self.n += 1

    def stream(self):
        return self.spark.readStream.schema(BROKER_RECORD_SCHEMA).parquet(self.dir)


def _run(stream, out, ckpt):
    jobs.drain(jobs.to_files(stream, out, ckpt, available_now=True))


def test_watermark_closes_windows_and_drops_late_rows(spark, tmp_path):
    # Each row is one CO2 reading landed in its own run on a shared checkpoint.
    runs = [("a", 600000), ("b", 634999), ("b", 635000), ("a", 601000), ("z", 1000000), ("a", 602000)]
    feed = FeedFolder(spark, str(tmp_path))
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    pout, pckpt = str(tmp_path / "pout"), str(tmp_path / "pckpt")
    emitted = []
    for i, (series, ts) in enumerate(runs):
        feed.add(helpers.records(spark, [(f"sensors-{series}-SCD41-co2,{ts},{700 + i}", 0, i, i)]))
        _run(ops.sliding_stats_stream(feed.stream()), out, ckpt)
        _run(ops.presence_stream(feed.stream()), pout, pckpt)
        total = spark.read.parquet(out).count() if os.path.exists(out) else 0
        emitted.append(total)
    stats = spark.read.parquet(out)
    ends = {(r.topic.split("-")[1], r.window_end.timestamp() * 1000): r for r in stats.collect()}
    # Run 3 closes a's window ending at 630000 with one reading.
    assert emitted[1] == 0 and emitted[2] >= 1
    assert ends[("a", 630000)].min == 700 and ends[("a", 630000)].max == 700
    # Run 5 closes nine more windows of a and ten of b, with two readings each.
    a_late = [r for (s, e), r in ends.items() if s == "a" and e > 630000]
    b_all = [r for (s, e), r in ends.items() if s == "b"]
    assert len(a_late) == 9 and len(b_all) == 10
    assert all(r.max == 703 for r in a_late)  # the run-4 row counts in nine windows
    assert stats.count() == emitted[-1] == 20
    assert spark.read.parquet(pout).count() == 6


def test_rolling_mean_state_survives_restarts(spark, tmp_path):
    payloads = ["1", "2", "3", "oops"] + [str(i) for i in range(4, 26)]
    base = 1_772_000_000_000  # broker time in March 2026
    rows = [("sensors-a-BH1750-illumination", p, 0, i, base + 1000 * i) for i, p in enumerate(payloads)]
    rows += [("sensors-b-BH1750-illumination", str(i), 1, i, base + 1000 * i + 1) for i in range(7)]
    rows.append(rows[2])  # a record landed twice
    feed = FeedFolder(spark, str(tmp_path))
    work = str(tmp_path / "control")
    cuts = [0, 3, 4, 11, 12, 30, len(rows)]
    for lo, hi in zip(cuts, cuts[1:]):
        feed.add(helpers.topic_records(spark, rows[lo:hi]))
        jobs.drain(jobs.start_control_job(feed.stream(), work, available_now=True))
    got = sorted((r.topic.split("-")[1], r.k, r.n, r.avg) for r in tables.read_runs(spark, work, "means").collect())
    a = [g for g in got if g[0] == "a"]
    assert len(a) == 12
    assert a[0][1:] == (2, 2, 1.5) and a[9][1:] == (20, 20, 10.5) and a[11][1:] == (24, 20, 14.5)
    assert [g[1:] for g in got if g[0] == "b"] == [(2, 2, 0.5), (4, 4, 1.5), (6, 6, 2.5)]


def test_quarantine_and_dedupe_streams_resume_without_repeats(spark, tmp_path):
    lines = ["sensors-a-SCD41-co2,1,2", "bad", "sensors-a-SCD41-co2,1,x", "Sensors-a-b-c,1,2"]
    feed = FeedFolder(spark, str(tmp_path))
    qout, qckpt = str(tmp_path / "q"), str(tmp_path / "qc")
    dout, dckpt = str(tmp_path / "d"), str(tmp_path / "dc")
    for i, line in enumerate(lines):
        batch = [(line, 0, i, 1_772_000_000_000 + 1000 * i)] * (2 if i == 1 else 1)
        feed.add(helpers.records(spark, batch))
        _run(ops.quarantine_stream(feed.stream()), qout, qckpt)
        _run(ops.dedupe_stream(feed.stream()), dout, dckpt)
    q = sorted((r.offset, r.reason) for r in spark.read.parquet(qout).collect())
    assert q == [(1, "bad_field_count"), (1, "bad_field_count"), (2, "bad_value"), (3, "bad_prefix")]
    assert sorted(r.offset for r in spark.read.parquet(dout).collect()) == [0, 1, 2, 3]


def test_occupancy_state_stream_keeps_newest(spark, tmp_path):
    feed = FeedFolder(spark, str(tmp_path))
    table, ckpt = str(tmp_path / "state"), str(tmp_path / "ck")
    batches = [[("sensors-a-SCD41-co2,5000,800", 0, 0, 0)],
               [("sensors-a-SCD41-co2,4000,500", 0, 1, 10)],      # older reading arrives later
               [("sensors-b-SCD41-co2,1,650", 0, 2, 20), ("sensors-a-SCD41-co2,5000,600", 0, 3, 30)]]
    for b in batches:
        feed.add(helpers.records(spark, b))
        jobs.drain(jobs.occupancy_state_stream(feed.stream(), table, ckpt, available_now=True))
    from telemetra.plans import history
    got = {r.source_id: (r.ts_ms, r.value, r.occupied) for r in history.occupancy_state(spark, table).collect()}
    assert got == {"a": (5000, 600.0, False), "b": (1, 650.0, False)}


def test_a_topic_that_lags_by_hours_loses_no_record(spark, tmp_path):
    feed, hour = FeedFolder(spark, str(tmp_path)), 3_600_000
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    for series, start in (("a", 9 * hour), ("b", 4 * hour)):
        rows = [(f"sensors-{series}-SCD41-co2", "800", 0, i, start + i) for i in range(4)]
        feed.add(helpers.topic_records(spark, rows + rows[:2]))
        _run(ops.threshold_command_stream(feed.stream()), out, ckpt)
    got = sorted((r.topic, r.offset) for r in spark.read.parquet(out).collect())
    assert got == [(f"sensors-{s}-SCD41-co2", i) for s in "ab" for i in range(4)]


def test_a_repeated_record_is_dropped_within_an_hour_of_its_partition(spark, tmp_path):
    feed, minute = FeedFolder(spark, str(tmp_path)), 60_000
    row = lambda partition, offset, minutes: (f"record {partition}/{offset}", partition, offset, minutes * minute)
    runs = [[row(0, 5, 100), row(0, 3, 98), row(0, 4, 99), row(0, 4, 99)],
            [row(0, 4, 99), row(1, 4, 1), row(0, 9, 150), row(1, 4, 1)],  # partition 1 lags by hours
            [row(0, 3, 98), row(1, 5, 2), row(0, 12, 170), row(1, 4, 1), row(0, 9, 150)],
            [row(0, 9, 150), row(0, 8, 149), row(0, 12, 170)]]
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    for rows in runs:
        feed.add(helpers.records(spark, rows))
        _run(ops.dedupe_stream(feed.stream()), out, ckpt)
    got = spark.read.parquet(out)
    assert got.columns == BROKER_RECORD_SCHEMA.names
    assert sorted(map(tuple, got.collect())) == sorted(
        map(tuple, helpers.records(spark, {r for rows in runs for r in rows}).collect()))


def test_seen_offsets_stay_few_ranges():
    class State:
        exists, get = False, None

        def update(self, value):
            self.exists, self.get = True, value

    state, pick, hour = State(), np.random.default_rng(1), 3_600_000_000
    for batch in range(40):
        offsets = pick.permutation(np.arange(batch * 1000, batch * 1000 + 1000))
        offsets = offsets[offsets % 500 != 7]  # a few offsets are missing
        rows = pd.DataFrame({"offset": offsets, "timestamp": offsets * hour // 1000})
        fresh = pd.concat(ops._drop_seen(("t", 0), iter([rows[:600], rows[300:]]), state))
        assert sorted(fresh["offset"]) == sorted(offsets)
        assert len(state.get[0]) <= 4


def test_every_message_is_on_standard_output(spark, tmp_path, capfd):
    lines = [(f"sensors-ä{i}-SCD41-co2,{1000 * i},{i}", 0, i, i) for i in range(300)]
    messages = analytics.run_analytics_job(spark, helpers.records(spark, lines), str(tmp_path / "job"), console=True)
    printed = [line for line in capfd.readouterr().out.splitlines() if line]
    assert sorted(printed) == sorted(f"{topic},{payload}" for topic, payload in messages.collect())
    assert len(printed) == 300 * (10 * 3 + 2)


def test_console_gets_every_message_from_packed_blocks(spark, capsys):
    rows = [(f"sensors-o-analytics-é{i % 7}", f"{i % 100}.00") for i in range(30_000)]
    broker_sink.mirror_to_console(spark.createDataFrame(rows, "topic string, payload string").repartition(3))
    assert sorted(capsys.readouterr().out.splitlines()) == sorted(map(",".join, rows))
    lines = pa.array([",".join(row) for row in rows])
    (block,) = broker_sink._pack_lines([pa.RecordBatch.from_arrays([lines], ["line"])])
    assert block.num_rows == 1 and block.nbytes < lines.nbytes / 5


def test_state_is_shared_by_the_given_number_of_tasks(spark, tmp_path):
    feed = FeedFolder(spark, str(tmp_path))
    feed.add(helpers.records(spark, [("sensors-a-SCD41-co2,600000,700", 0, 0, 0)]))
    before = spark.conf.get("spark.sql.shuffle.partitions")
    with jobs.state_parts(spark, 3):
        query = jobs.to_files(ops.sliding_stats_stream(feed.stream()), str(tmp_path / "out"), str(tmp_path / "ckpt"),
                              available_now=True)
    assert spark.conf.get("spark.sql.shuffle.partitions") == before != "3"
    jobs.drain(query)
    assert query.recentProgress[0].stateOperators[0].numShufflePartitions == 3


def test_staged_lines_are_written_without_sorting_them(spark, tmp_path):
    lines = helpers.records(spark, [("sensors-a-SCD41-co2,600000,700", 0, 0, 0), ("no reading", 0, 1, 1)])
    staged = stage_classified(lines, str(tmp_path / "staged"))
    # Folders for accepted and rejected lines would make Spark sort every task's rows.
    assert all(os.path.dirname(f).endswith("/staged") for f in staged.inputFiles())
    assert [r.ts_ms for r in staged_readings(staged).collect()] == [600000]
    assert [r.reason for r in staged_rejects(staged).collect()] == ["bad_field_count"]
