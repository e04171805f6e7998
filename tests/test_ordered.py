"""Order-dependent operators against plain-Python brute force.

Chunks and blocks are made tiny so that nearly every group spans many of
them, which is what a flooding series does at full size.
"""

import random
import statistics

import pytest
from pyspark.sql import functions as F

from telemetra.operators import feed, ordering, presence, rolling
import helpers


def test_scan_in_order_positions_and_previous(spark):
    rng = random.Random(3)
    rows = [("hot" if rng.random() < 0.7 else f"k{rng.randint(0, 4)}", rng.randint(0, 5000), i,
             rng.random() < 0.5) for i in range(600)]
    df = spark.createDataFrame(rows, "key string, t long, tie long, flag boolean")
    out = ordering.scan_in_order(df, ["key"], ["t", "tie"], chunk=F.floor(F.col("t") / 97),
                                 positions={"pos": None, "fpos": F.col("flag")},
                                 previous="prev", carry=["tie"]).collect()
    got = {r.tie: (r.pos, r.fpos, r.prev.tie if r.prev else None) for r in out}
    by_key = {}
    for key, t, tie, flag in sorted(rows, key=lambda r: (r[0], r[1], r[2])):
        by_key.setdefault(key, []).append((tie, flag))
    for items in by_key.values():
        n_flag, prev = 0, None
        for pos, (tie, flag) in enumerate(items, 1):
            n_flag += flag
            assert got[tie] == (pos, n_flag if flag else None, prev)
            prev = tie


def test_threshold_fixture(spark):
    vals = [699.99, 699.999, 700, 700.01, float("nan"), float("inf")]
    df = helpers.readings(spark, [("sensors-a-SCD41-co2", i, v) for i, v in enumerate(vals)])
    flags = [r.occupied for r in presence.detect_presence(df).orderBy("ts_ms").collect()]
    assert flags == [False, False, True, True, False, True]
    cmds = presence.threshold_command(df.withColumn("seq", F.col("ts_ms")))
    assert [r.command for r in cmds.orderBy("ts_ms").collect()] == ["no", "no", "no", "yes", "no", "yes"]
    other = helpers.readings(spark, [("sensors-a-SCD41-temperature", 0, 900), ("sensors-a-scd41-CO2", 1, 900)])
    assert presence.detect_presence(other).count() == 1
    assert presence.threshold_command(other.withColumn("seq", F.col("ts_ms"))).count() == 0


def test_crossings_and_episodes_match_brute_force(spark):
    rng = random.Random(11)
    rows = []
    for i in range(800):
        src = "hot" if rng.random() < 0.6 else f"s{rng.randint(0, 3)}"
        ts = rng.randint(0, 400_000)
        value = rng.choice([650.0, 700.0, 720.0, float("nan")])
        rows.append((f"sensors-{src}-SCD41-co2", ts, value, rng.randint(0, 2), i, ts // 7))
    df = spark.createDataFrame(rows, "topic string, ts_ms long, value double, partition int, offset long, b long") \
        .withColumn("timestamp", F.timestamp_millis("b")).drop("b")
    flags = presence.detect_presence(df, keep=("timestamp",))
    got = sorted((r.source_id, r.start_ms, r.end_ms, r.readings)
                 for r in presence.occupancy_episodes(flags, chunk_ms=5000).collect())
    want = []
    per = {}
    for topic, ts, v, part, off, b in rows:
        per.setdefault(topic.split("-")[1], []).append((ts, b, part, off, v == v and v >= 700))
    for src, items in per.items():
        run = None
        for ts, b, part, off, occ in sorted(items):
            if occ:
                run = [ts, ts, 0] if run is None else run
                run[1], run[2] = ts, run[2] + 1
            elif run:
                want.append((src, *run)); run = None
        if run:
            want.append((src, *run))
    assert got == sorted(map(tuple, want))

    # seq follows broker time, as read_topics numbers it.
    seq = df.withColumns({"seq": F.col("offset"), "timestamp": F.timestamp_millis(F.col("offset") * 11)})
    cmds = presence.threshold_command(seq)
    got = sorted((r.topic, r.offset, r.command)
                 for r in presence.threshold_crossings(cmds, chunk_ms=3000).collect())
    want, last = [], {}
    for topic, ts, v, part, off, b in sorted(rows, key=lambda r: r[4]):
        cmd = "yes" if v == v and v > 700 else "no"
        if last.get(topic) != cmd:
            want.append((topic, off, cmd))
        last[topic] = cmd
    assert got == sorted(want)


def _rolling_brute(values, size=20, every=2):
    out = []
    for k in range(1, len(values) + 1):
        if k % every == 0:
            frame = values[max(0, k - size):k]
            total = 0.0
            for x in frame:
                total += x
            out.append((k, len(frame), total / len(frame)))
    return out


def test_rolling_fixture(spark):
    payloads = ["1", "2", "3", "oops"] + [str(i) for i in range(4, 26)]
    from telemetra.sources import broker
    from telemetra.operators import validate
    recs = helpers.topic_records(spark, [("sensors-a-BH1750-illumination", p, 0, i, 1000 * i)
                                         for i, p in enumerate(payloads)])
    values = validate.parse_topic_values(broker.read_topics(recs))
    got = [(r.k, r.n, r.avg) for r in rolling.rolling_mean(values).orderBy("k").collect()]
    assert len(got) == 12
    assert got[0] == (2, 2, 1.5) and got[1] == (4, 4, 2.5)
    assert got[9] == (20, 20, 10.5) and got[10] == (22, 20, 12.5) and got[11] == (24, 20, 14.5)


@pytest.mark.parametrize("block_rows", [20, 23, 1000])
def test_rolling_blocks_match_brute_force(spark, block_rows):
    rng = random.Random(block_rows)
    rows, per = [], {}
    for i in range(500):
        topic = "sensors-hot-BH1750-illumination" if rng.random() < 0.7 else "sensors-b-BH1750-illumination"
        v = rng.choice([rng.random() * 100, float("nan")]) if rng.random() < 0.02 else rng.random() * 100
        rows.append((topic, 0, i, i, v))
        per.setdefault(topic, []).append(v)
    df = spark.createDataFrame(rows, "topic string, partition int, offset long, seq long, value double") \
        .withColumn("timestamp", F.timestamp_millis(F.col("seq") * 1000))
    got = {(r.topic, r.k): (r.n, r.avg) for r in
           rolling.rolling_mean(df, block_rows=block_rows, chunk_ms=13_000).collect()}
    want = {(t, k): (n, a) for t, vals in per.items() for k, n, a in _rolling_brute(vals)}
    assert got.keys() == want.keys()
    for key, (n, a) in want.items():
        assert got[key][0] == n and helpers.same_float(got[key][1], a, rel=0)


def test_rolling_rejects_blocks_shorter_than_a_frame(spark):
    df = spark.createDataFrame([], "topic string, partition int, offset long, seq long, value double, timestamp timestamp")
    with pytest.raises(ValueError):
        rolling.rolling_mean(df, block_rows=7)


def test_gaps_cadence_and_late_readings(spark):
    rng = random.Random(5)
    rows = []
    for i in range(400):
        topic = "t-hot" if rng.random() < 0.7 else "t-cold"
        rows.append((topic, rng.choice([rng.randint(0, 2_000_000), rng.randint(0, 50)]), 1.0, rng.randint(0, 1), i))
    df = helpers.readings(spark, rows).withColumn("timestamp", F.timestamp_millis(F.col("offset") * 37))
    gaps = sorted((r.topic, r.gap_start_ms, r.gap_end_ms) for r in feed.reading_gaps(df, chunk_ms=7000).collect())
    cad = {r.topic: (r.intervals, r.median_ms, r.max_ms) for r in feed.series_cadence(df, chunk_ms=7000).collect()}
    want_gaps, want_cad = [], {}
    for topic in {r[0] for r in rows}:
        ts = sorted({r[1] for r in rows if r[0] == topic})
        diffs = [b - a for a, b in zip(ts, ts[1:])]
        want_gaps += [(topic, a, b) for a, b in zip(ts, ts[1:]) if b - a > 60000]
        want_cad[topic] = (len(diffs), float(statistics.median(diffs)), max(diffs))
    assert gaps == sorted(want_gaps)
    assert cad == want_cad

    late = {r.offset: (r.watermark_ms, r.lateness_ms) for r in feed.late_readings(df, chunk_ms=500).collect()}
    want, seen = {}, None
    for topic, ts, v, part, off in sorted(rows, key=lambda r: (r[4] * 37, r[3], r[4])):
        if seen is not None and ts < seen - 5000:
            want[off] = (seen - 5000, seen - 5000 - ts)
        seen = ts if seen is None else max(seen, ts)
    assert late == want


def test_offset_gaps(spark):
    offs = [0, 1, 2, 5, 6, 10, 10, 11, 20]
    rows = [(f"x{o}", 0, o, o) for o in offs] + [("y", 1, 7, 0), ("y", 1, 9, 0)]
    got = sorted((r.partition, r.first_missing, r.last_missing, r.missing)
                 for r in feed.offset_gaps(helpers.records(spark, rows), chunk_offsets=4).collect())
    assert got == [(0, 3, 4, 2), (0, 7, 9, 3), (0, 12, 19, 8), (1, 8, 8, 1)]
