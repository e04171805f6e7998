import math
import random
import statistics

from telemetra.operators import windows
from telemetra.plans import catalog
import helpers


def _stats(spark, rows):
    df = windows.sliding_stats(helpers.readings(spark, rows))
    return {r.window_start.timestamp() * 1000: r for r in df.collect()}


def test_sliding_windows_fixture(spark):
    got = _stats(spark, [("s", 600000, 10), ("s", 629999, 20), ("s", 630000, 60)])
    assert len(got) == 11
    assert (got[330000].min, got[330000].max, got[330000].avg) == (10, 20, 15)
    for start in range(360000, 600001, 30000):
        assert (got[start].min, got[start].max, got[start].avg) == (10, 60, 30)
    assert (got[630000].min, got[630000].max, got[630000].avg) == (60, 60, 60)
    assert all(r.window_end.timestamp() * 1000 - s == 300000 for s, r in got.items())


def test_windows_before_1970(spark):
    got = _stats(spark, [("s", -1, 5)])
    assert sorted(got) == [-300000 + 30000 * k for k in range(10)]


def test_nan_rules(spark):
    nan, inf = float("nan"), float("inf")
    rows = [("a", 0, nan), ("a", 1, 3), ("b", 0, nan), ("c", 0, inf), ("c", 1, -inf)]
    got = {r.topic: r for r in windows.sliding_stats(helpers.readings(spark, rows)).collect()}
    a = got["a"]
    assert a.min == 3 and a.max == 3 and math.isnan(a.avg)
    b = got["b"]
    assert math.isnan(b.min) and math.isnan(b.max) and math.isnan(b.avg)
    c = got["c"]
    assert c.min == -inf and c.max == inf and math.isnan(c.avg)


def test_unpivot_gives_three_rows_per_window(spark):
    stats = windows.sliding_stats(helpers.readings(spark, [("s", 600000, 10), ("s", 630000, 60)]))
    long = windows.unpivot_stats(stats)
    assert long.count() == 3 * stats.count()
    assert {r.stat for r in long.collect()} == {"min", "max", "avg"}


def test_downsample_and_compare_methods(spark):
    rows = [("s", 0, 1.0, 0, 1), ("s", 29999, 3.0, 0, 2), ("s", 29999, 5.0, 1, 0), ("s", 61000, 7.0)]
    df = helpers.readings(spark, rows)
    mins = {r.bucket_start.timestamp() * 1000: (r.n, r.min, r.max, r.avg)
            for r in windows.downsample(df, "1 minute").collect()}
    assert mins == {0: (3, 1.0, 5.0, 3.0), 60000: (1, 7.0, 7.0, 7.0)}
    cmp = {r.bucket_end.timestamp() * 1000: r for r in windows.compare_methods(df).collect()}
    assert sorted(cmp) == [30000, 90000]
    # Same ts_ms: the greater (partition, offset) wins.
    assert cmp[30000].last_value == 5.0 and cmp[30000].bucket_avg == 3.0
    assert (cmp[90000].window_min, cmp[90000].window_max) == (1.0, 7.0)


def test_hourly_and_daily_skip_nonfinite(spark):
    nan, inf = float("nan"), float("inf")
    df = helpers.readings(spark, [("sensors-a-SCD41-co2", 0, nan), ("sensors-a-scd41-CO2", 10, 5.0),
                                  ("sensors-a-SCD41-co2", 20, inf)])
    hour = windows.downsample_series_hourly(df).first()
    assert (hour.n, hour.n_nan, hour.min, hour.max, hour.avg) == (3, 1, 5.0, inf, inf)
    day = windows.daily_summary(df).first()
    assert (day.n, day.min, day.max, day.avg, day.first_ts_ms, day.last_ts_ms) == (3, 5.0, 5.0, 5.0, 0, 20)


def test_aligned_readings(spark):
    df = helpers.readings(spark, [("sensors-a-SCD41-co2", 1, 400), ("sensors-a-SCD41-co2", 2, 600),
                                  ("sensors-a-BH1750-illumination", 3, 20), ("sensors-a-X-y", 4, 1)])
    r = windows.aligned_readings(df).first()
    assert (r.co2, r.illumination, r.temperature) == (500.0, 20.0, None)


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_readings_are_gathered_before_windows_multiply_them(spark):
    df = helpers.readings(spark, [("s", 0, 1.0)])
    for stats in (windows.sliding_stats(df), windows.sliding_stats_by_series(df)):
        assert "hashpartitioning" in _plan(stats).partition("Expand")[2]  # below it in the tree, so done before


def _readings_over_hours():
    rng = random.Random(5)
    return [(topic, rng.randrange(-4_000_000, 8_000_000), float(rng.randrange(100))) for topic in "ab" for _ in range(400)]


def test_compare_methods_over_many_hours_in_one_shuffle(spark):
    rows = _readings_over_hours()
    df = windows.compare_methods(helpers.readings(spark, rows))
    assert _plan(df).count("Exchange hashpartitioning") == 1
    got = {(r.topic, round(r.bucket_end.timestamp() * 1000)): tuple(r)[4:] for r in df.collect()}
    assert set(got) == {(topic, ts // 30_000 * 30_000 + 30_000) for topic, ts, _ in rows}
    for (topic, end), found in got.items():
        values = [v for t, ts, v in rows if t == topic and end - 300_000 <= ts < end]
        assert found[:2] == (min(values), max(values)) and helpers.same_float(found[2], statistics.fmean(values))


def test_corrections_over_many_hours_in_one_shuffle(spark):
    rows = _readings_over_hours()
    reached = 5_000_000
    df = windows.window_corrections(helpers.readings(spark, rows).selectExpr("*", f"{reached}L AS reached_ms"))
    assert _plan(df).count("Exchange hashpartitioning") == 1
    got = {(r.topic, round(r.window_end.timestamp() * 1000)): r for r in df.collect()}
    ends = {(topic, ts // 30_000 * 30_000 + 30_000 * k) for topic, ts, _ in rows for k in range(1, 11)}
    assert set(got) == {(topic, end) for topic, end in ends if end <= reached - 5000}
    for (topic, end), r in got.items():
        values = [v for t, ts, v in rows if t == topic and end - 300_000 <= ts < end]
        assert (r.n, r.missed, r.live_avg, r.min, r.max) == (len(values), len(values), None, min(values), max(values))
        assert helpers.same_float(r.avg, statistics.fmean(values))


def test_sliding_stats_shared_by_a_given_number_of_tasks(spark):
    df = helpers.readings(spark, _readings_over_hours() + [("c", -1, float("nan"))])
    for size, slide in (("5 minutes", "30 seconds"), ("50 seconds", "45 seconds")):  # the last slide divides no block
        stats = windows.sliding_stats(df, size, slide, parts=13)
        assert _plan(stats).count("Exchange hashpartitioning") == 1  # so no task holds more windows than its share
        assert ", 13)" in _plan(stats)
        got, want = ({tuple(r)[:3]: tuple(r)[3:] for r in x.collect()}
                     for x in (stats, windows.sliding_stats(df, size, slide)))
        assert stats.count() == len(got) and set(got) == set(want)
        assert all(helpers.same_float(a, b) for key in got for a, b in zip(got[key], want[key]))


def test_longer_feeds_are_shared_by_more_tasks(spark, tmp_path, monkeypatch):
    lines = [(f"sensors-a-SCD41-co2,{i * 15_000},700", 0, i, i) for i in range(130)]
    helpers.records(spark, lines).write.parquet(f"{tmp_path}/sensor_feed.parquet")
    monkeypatch.setattr(catalog, "READINGS_PER_TASK", 10)
    for query in (catalog.sliding_stats, catalog.sliding_stats_long, catalog.encode_stats_messages,
                  catalog.sliding_stats_by_series):
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.initialPartitionNum")
        plan = _plan(query(spark, str(tmp_path)))
        assert plan.count("Exchange hashpartitioning") == plan.count(", 13), ") == 2
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.initialPartitionNum")


def test_windows_of_a_long_feed_are_counted_in_parts_that_stay_apart(spark, tmp_path, monkeypatch):
    lines = [(f"sensors-a-SCD41-co2,{i * 15_000},700", 0, i, i) for i in range(130)]
    helpers.records(spark, lines).write.parquet(f"{tmp_path}/sensor_feed.parquet")
    monkeypatch.setattr(catalog, "READINGS_PER_TASK", 10)
    plan = _plan(catalog.encode_stats_messages(spark, str(tmp_path)))
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.initialPartitionNum")
    # Spark joins small parts of a shuffle, except where their number was asked for.
    assert ", 13), REPARTITION_BY_NUM" in plan.partition("Expand")[2]


def test_published_statistics_do_not_depend_on_the_length_of_the_feed(spark, tmp_path, monkeypatch):
    lines = [(f"sensors-a-SCD41-co2,{i * 45_000},{i % 7}", 0, i, i) for i in range(130)]
    helpers.records(spark, lines).write.parquet(f"{tmp_path}/sensor_feed.parquet")
    short = catalog.sliding_stats_long(spark, str(tmp_path))
    monkeypatch.setattr(catalog, "READINGS_PER_TASK", 10)
    long = catalog.sliding_stats_long(spark, str(tmp_path))
    assert "REPARTITION_BY_NUM" not in _plan(short) and ", 13), REPARTITION_BY_NUM" in _plan(long).partition("Expand")[2]
    got, want = ({tuple(r)[:4]: r.value for r in df.collect()} for df in (long, short))
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.initialPartitionNum")
    assert long.count() == len(got) and set(got) == set(want)
    assert all(helpers.same_float(got[key], want[key]) for key in got)


def test_number_of_parts_grows_with_the_feed_but_spares_the_tasks_that_deal_it_out():
    millions = {n: windows.parts_for(n * 1_000_000) for n in (1, 5, 50, 300, 3000)}
    assert millions == {1: 8, 5: 20, 50: 200, 300: 200, 3000: 1500}
