"""Reports that choose a CO2 level, measure the use of rooms, compare twin sensors and correct windows."""

import datetime as dt
import math
import random
import statistics

import helpers
from telemetra.operators import feed, labels, presence, windows
from telemetra.plans import history
from telemetra.sources.tables import LABELS_SCHEMA, SOURCES_SCHEMA

HOUR = 3_600_000


def co2(spark, rows):
    return presence.detect_presence(helpers.readings(spark, [(f"sensors-{s}-SCD41-co2", t, v) for s, t, v in rows]))


def test_level_equals_trying_every_candidate(spark):
    pick = random.Random(5)
    values = [math.nan, math.inf, -math.inf, 700.0, 699.5, 0.0, -3.25] + [float(v) for v in range(400, 1100, 35)]
    rows = [(pick.choice("aaaab"), pick.randrange(20 * HOUR), pick.choice(values)) for _ in range(400)]
    rows += [("nothing", 5, math.nan), ("unobserved", 5, 800.0)]
    observed = [(n, s, helpers.broker_time(h * HOUR), helpers.broker_time((h + 2) * HOUR), pick.random() < 0.5, None, "manual")
                for n, (s, h) in enumerate([(s, h) for s in "ab" for h in range(0, 18)] + [("nothing", 0)])]
    got = {r.source_id: tuple(r)[1:] for r in labels.threshold_calibration(
        co2(spark, rows), spark.createDataFrame(observed + observed[:3], LABELS_SCHEMA)).collect()}

    pairs = [(s, v, o[4]) for s, t, v in rows for o in observed
             if o[1] == s and o[2] <= helpers.broker_time(t) < o[3]]
    assert set(got) == {"a", "b", "nothing", None}
    for source, found in got.items():
        own = [(v, label) for s, v, label in pairs if source in (None, s)]
        share = lambda t: sum((v >= t) == label for v, label in own) / len(own)
        candidates = {v for v, _ in own if not math.isnan(v)} | {700.0, math.inf}
        best = min(candidates, key=lambda t: (-share(t), abs(t - 700), t))
        assert found == (len(own), best, share(best), share(700.0))


def test_no_labels_no_levels(spark):
    assert labels.threshold_calibration(co2(spark, [("a", 1, 2)]), spark.createDataFrame([], LABELS_SCHEMA)).count() == 0


def test_a_bucket_counts_once_per_room(spark):
    started = dt.datetime(1960, 1, 1)
    board = lambda name, room, building: (name, room, building, 1, started, None, None, None)
    sources = spark.createDataFrame([board("a", "Lab 7", "Main "), board("b", "LAB-7", "main"), board("c", "lab 7", None),
                                     board("d", None, "main")], SOURCES_SCHEMA)
    day = 24 * HOUR
    rows = [("a", 0, 600), ("b", 29_999, 900), ("a", 30_000, math.nan), ("a", day - 1, 700), ("b", day, 650),
            ("c", -1, math.nan), ("d", 5, 800)]
    got = {tuple(r)[:3]: tuple(r)[3:] for r in presence.room_usage_report(co2(spark, rows + rows), sources).collect()}
    assert got == {
        ("main", "lab 7", dt.date(1970, 1, 1)): (2, 3, 2, 2 / 3, 29_999, day - 1, 900.0),
        ("main", "lab 7", dt.date(1970, 1, 2)): (1, 1, 0, 0.0, None, None, 650.0),
        (None, "lab 7", dt.date(1969, 12, 31)): (1, 1, 0, 0.0, None, None, None)}


def test_twin_medians(spark):
    pick = random.Random(2)
    first = [(b, pick.uniform(15, 25)) for b in range(9) for _ in range(pick.randint(1, 3))]
    second = [(b, pick.uniform(15, 25)) for b in range(1, 11) for _ in range(2)]
    rows = [("sensors-x-scd41-Temperature", b * 30_000 + i, v) for i, (b, v) in enumerate(first)]
    rows += [("sensors-x-DPS310-temperature", b * 30_000 + i, v) for i, (b, v) in enumerate(second)]
    rows += [("sensors-x-DPS310-temperature", 31_000, math.inf), ("sensors-x-SCD41-temperature", 31_000, math.nan),
             ("sensors-x-BH1750-illumination", 5, 10), ("sensors-x-RPR-0521RS-illumination", 7, 4),
             ("sensors-y-BH1750-illumination", 5, 10)]
    got = {r.quantity: tuple(r)[3:] for r in windows.twin_sensor_check(helpers.readings(spark, rows)).collect()}
    mean = lambda values, bucket: statistics.fmean(v for b, v in values if b == bucket)
    a, b = ([mean(values, bucket) for bucket in range(1, 9)] for values in (first, second))
    want = (8, statistics.median(a), statistics.median(b), statistics.median(abs(x - y) for x, y in zip(a, b)))
    assert got["illumination"] == (1, 10, 4, 6)
    assert all(helpers.same_float(x, y) for x, y in zip(got["temperature"], want))


def arrived(spark, rows):
    """Readings of one series from ``(ts_ms, value)`` in order of arrival."""
    df = helpers.readings(spark, [("sensors-a-SCD41-co2", ts, v, 0, i) for i, (ts, v) in enumerate(rows)])
    return df.selectExpr("*", "timestamp_millis(1772000000000 + offset * 700) AS timestamp")


def test_late_reading_corrects_only_closed_windows(spark, tmp_path):
    table = str(tmp_path / "corrections")
    rows = [(600_000, 1.0), (635_000, 2.0), (601_000, 9.0)]
    for _ in range(2):  # a rerun replaces the windows
        history.correct_windows(arrived(spark, rows), table)
    (row,) = history.read_corrections(spark, table).collect()
    assert row.window_end.timestamp() == 630 and tuple(row)[3:] == (2, 1, 1.0, 1.0, 1.0, 1.0, 9.0, 5.0)


def test_clock_years_ahead_leaves_windows_unpublished(spark):
    rows = [(0, 1.0), (10 * 365 * 24 * HOUR, 5.0), (400_000, 3.0), (1_000, math.nan)]
    found = windows.window_corrections(feed.with_time_reached(arrived(spark, rows))).collect()
    by_end = {round(r.window_end.timestamp()): tuple(r)[3:] for r in found}
    assert len(by_end) == 20
    assert by_end[420] == (1, 1, None, None, None, 3.0, 3.0, 3.0)
    n, missed, *live, low, high, mean = by_end[30]
    assert (n, missed, live, low, high) == (2, 1, [1.0, 1.0, 1.0], 1.0, 1.0) and math.isnan(mean)
