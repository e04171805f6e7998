import math
import struct


from telemetra.operators import presence
from telemetra.plans import history
from telemetra.sources import broker
from telemetra.operators import validate
import helpers

BASE = 1_772_000_000_000


def _feed(spark, rows):
    return helpers.records(spark, [(line, part, off, BASE + off) for line, part, off in rows])


def test_archive_reruns_and_overlaps_add_nothing_twice(spark, tmp_path):
    table = str(tmp_path / "archive")
    first = _feed(spark, [("sensors-a-SCD41-co2,1772000000000,1", 0, 0), ("sensors-a-SCD41-co2,1772000000000,1", 0, 1),
                          ("junk", 0, 2), ("sensors-a-SCD41-co2,-86400001,3", 1, 0)])
    history.archive_increment(first, table, str(tmp_path / "quarantine"))
    history.archive_increment(first, table)
    second = _feed(spark, [("sensors-a-SCD41-co2,1772000000000,1", 0, 1), ("sensors-b-X-y,1,2", 0, 3)])
    history.archive_increment(second, table)
    got = sorted((r.partition, r.offset, str(r.day)) for r in history.read_archive(spark, table).collect())
    assert got == [(0, 0, "2026-02-25"), (0, 1, "2026-02-25"), (0, 3, "1970-01-01"), (1, 0, "1969-12-30")]
    assert spark.read.parquet(str(tmp_path / "quarantine")).count() == 1


def test_occupancy_merge_is_order_free(spark, tmp_path):
    a = _feed(spark, [("sensors-s1-SCD41-co2,100,800", 0, 0), ("sensors-s2-SCD41-co2,5,10", 0, 1)])
    b = _feed(spark, [("sensors-s1-SCD41-co2,50,300", 0, 2), ("sensors-s1-SCD41-co2,100,650", 0, 3)])

    def flags(recs):
        readings = validate.parse_readings_with_arrival(broker.read_multiplexed(recs))
        return presence.detect_presence(readings, keep=("timestamp",))

    results = []
    for order in ([a, b], [b, a], [a, b, a]):
        table = str(tmp_path / f"state{len(results)}")
        for inc in order:
            history.merge_occupancy_state(flags(inc), table)
        results.append(sorted(tuple(r) for r in history.occupancy_state(spark, table).collect()))
    assert results[0] == results[1] == results[2]
    # Equal ts_ms: the later arrival (offset 3) wins.
    assert results[0] == [("s1", 100, 650.0, False), ("s2", 5, 10.0, False)]


def test_downsample_history_merge_overlapping_increments(spark, tmp_path):
    rows = [(f"sensors-a-SCD41-co2,{BASE + 7000 * i},{i}", 0, i) for i in range(40)]
    rows += [(f"sensors-b-SCD41-co2,{BASE + 86_400_000 + 1000 * i},{i}", 1, i) for i in range(5)]
    archive, table = str(tmp_path / "archive"), str(tmp_path / "buckets")
    history.merge_downsample_history(_feed(spark, rows[:25]), archive, table)
    history.merge_downsample_history(_feed(spark, rows[20:]), archive, table)
    history.merge_downsample_history(_feed(spark, rows[30:35]), archive, table)
    got = sorted(tuple(r) for r in history.read_downsample_history(spark, table).collect())
    from telemetra.operators import windows
    all_readings = validate.parse_readings(broker.read_multiplexed(_feed(spark, rows)))
    want = sorted(tuple(r) for r in windows.downsample(all_readings, "1 minute").collect())
    assert got == want


def test_csv_log_round_trip_is_exact(spark, tmp_path):
    odd_topics = ['sensors-a-SCD41-co2', 'sensors-"q"-x-y', 'sensors-é\\-b-c', 'sensors-a b-c-d',
                  'sensors-x-y-z\nw']
    values = [0.1, -0.0, float("nan"), float("inf"), float("-inf"), 1e308, 5e-324, 1 / 3, 123456789.125]
    rows = [(t, -62135596800000 + 86_400_000 * i, v) for i, (t, v) in
            enumerate((t, v) for t in odd_topics for v in values)]
    df = helpers.readings(spark, rows)
    path = str(tmp_path / "log")
    history.export_csv_log(df, path)
    back = history.read_csv_log(spark, path, with_day=True).collect()

    def key(topic, ts, v):
        return topic, ts, struct.pack(">d", v) if not math.isnan(v) else b"nan"

    assert sorted(key(r.topic, r.ts_ms, r.value) for r in back) == sorted(key(*r) for r in rows)
    assert all(r.day is not None for r in back)


def test_archive_starts_from_rejects_only(spark, tmp_path):
    table = str(tmp_path / "archive")
    history.archive_increment(_feed(spark, [("junk", 0, 1), ("more junk", 0, 2)]), table)
    assert history.read_archive(spark, table).count() == 0
    history.archive_increment(_feed(spark, [("sensors-a-SCD41-co2,1772000000000,1", 0, 3)]), table)
    assert [r.offset for r in history.read_archive(spark, table).collect()] == [3]


def test_increments_are_not_shuffled_before_copies_fall_away(spark):
    rows = history.archive_rows(_feed(spark, [("sensors-a-SCD41-co2,1772000000000,1", 0, 0)] * 2))
    assert "Exchange" not in rows._jdf.queryExecution().executedPlan().toString()
