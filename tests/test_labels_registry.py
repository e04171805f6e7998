import datetime as dt
import random

from pyspark.sql import functions as F

from telemetra.operators import labels, presence, registry
from telemetra.sources.tables import LABELS_SCHEMA, SOURCES_SCHEMA
import helpers

T0 = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


def _ts(ms):
    return T0 + dt.timedelta(milliseconds=ms)


def _labels(spark, rng, n=120):
    rows = []
    for i in range(n):
        start = rng.randint(0, 20_000_000)
        end = None if rng.random() < 0.05 else start + rng.randint(1, 6_000_000)
        occ = None if rng.random() < 0.05 else rng.random() < 0.5
        rows.append((i, "hot" if rng.random() < 0.6 else f"s{rng.randint(0, 3)}", _ts(start),
                     _ts(end) if end is not None else None, occ, None, "manual"))
    rows.append(rows[3])  # a copied row
    return rows, spark.createDataFrame(rows, LABELS_SCHEMA)


def test_label_conflicts_match_brute_force(spark):
    rows, df = _labels(spark, random.Random(1))
    got = sorted((r.label_a, r.label_b, r.overlap_from, r.overlap_to)
                 for r in labels.label_conflicts(df, bucket_ms=1_800_000).collect())
    clean = {r[0]: r for r in rows if r[3] is not None and r[4] is not None}
    want = []
    for a in clean.values():
        for b in clean.values():
            if a[0] < b[0] and a[1] == b[1] and a[4] != b[4]:
                lo, hi = max(a[2], b[2]), min(a[3], b[3])
                if lo < hi:
                    want.append((a[0], b[0], lo.replace(tzinfo=None), hi.replace(tzinfo=None)))
    assert got == sorted(want)


def test_presence_rule_accuracy_matches_brute_force(spark):
    rng = random.Random(2)
    label_rows, df = _labels(spark, rng)
    readings = [(f"sensors-{rng.choice(['hot', 's1', 's2'])}-SCD41-co2", rng.randint(0, 26_000_000) + int(T0.timestamp() * 1000),
                 rng.choice([500.0, 700.0, 900.0])) for _ in range(700)]
    flags = presence.detect_presence(helpers.readings(spark, readings))
    got = {r.source_id: (r.tp, r.fp, r.fn, r.tn) for r in
           labels.presence_rule_accuracy(flags, df, bucket_ms=1_000_000).collect()}
    clean = {r[0]: r for r in label_rows if r[3] is not None and r[4] is not None}
    want = {}
    for topic, ts, v in readings:
        t = dt.datetime.fromtimestamp(ts / 1000, dt.timezone.utc)
        src = topic.split("-")[1]
        for lab in clean.values():
            if lab[1] == src and lab[2] <= t < lab[3]:
                c = want.setdefault(src, [0, 0, 0, 0])
                rule = v >= 700
                c[0 if rule and lab[4] else 1 if rule else 2 if lab[4] else 3] += 1
    assert got == {k: tuple(v) for k, v in want.items()}


def test_registry_joins(spark):
    sources = spark.createDataFrame([
        ("a", "LAB-7", "North ", 1, _ts(1000), None, None, None),
        ("b", "Lab 7 ", "north", 1, _ts(0), _ts(5000), None, None),
        ("c", None, None, None, _ts(0), None, None, None),
        ("d", "lab  7", None, 1, _ts(0), None, None, None)], SOURCES_SCHEMA)
    base = int(T0.timestamp() * 1000)
    rows = [("sensors-a-SCD41-co2", base + 500, 800.0), ("sensors-a-SCD41-co2", base + 1000, 600.0),
            ("sensors-b-SCD41-co2", base + 5000, 750.0), ("sensors-x-SCD41-co2", base, 1.0),
            ("sensors--SCD41-co2", base, 1.0), ("sensors-d-SCD41-co2", base, 900.0)]
    readings = helpers.readings(spark, rows)
    enriched = registry.enrich_readings(readings, sources).collect()
    assert sum(r.in_registry for r in enriched) == 4 and len(enriched) == 6
    unreg = sorted((r.source_id, r.readings) for r in registry.unregistered_sources(readings, sources).collect())
    assert unreg == [("", 1), ("x", 1)]
    outside = sorted(tuple(r) for r in registry.readings_outside_service(readings, sources).collect())
    assert outside == [("a", 1, 0), ("b", 0, 1)]
    owned = sorted(r.topic for r in registry.owned_readings(readings, sources).collect())
    assert owned == ["sensors-a-SCD41-co2", "sensors-d-SCD41-co2"]
    status = presence.occupancy_status(
        presence.detect_presence(readings.withColumn("timestamp", F.timestamp_millis("ts_ms")), keep=("timestamp",)))
    rooms = {(r.building, r.room): (r.sources, r.occupied_sources, r.occupied)
             for r in presence.room_occupancy(status, sources).collect()}
    assert rooms == {("north", "lab 7"): (2, 1, True), (None, "lab 7"): (1, 1, True)}


def test_a_label_ending_just_past_a_bucket_edge_keeps_the_reading_on_it(spark):
    edge = 600_000
    end = _ts(edge) + dt.timedelta(microseconds=500)
    observed = spark.createDataFrame([(1, "a", _ts(edge - 10), end, True, 1, "manual")], LABELS_SCHEMA)
    flags = spark.createDataFrame([("a", edge + int(T0.timestamp() * 1000), True)], "source_id string, ts_ms long, occupied boolean")
    assert labels.presence_rule_accuracy(flags, observed).first().tp == 1


def test_a_ten_year_label_has_few_copies_and_meets_short_ones(spark):
    ten_years = (1, "a", T0, T0 + dt.timedelta(days=3650), True, 1, "manual")
    short = [(i, "a", _ts(3_600_000 * i), _ts(3_600_000 * i + 1000), i % 2 == 0, 1, "manual") for i in (2, 3, 5)]
    observed = spark.createDataFrame([ten_years, *short], LABELS_SCHEMA)
    assert labels.label_buckets(observed, labels.LABEL_BUCKET_MS).count() < 150
    assert sorted((r.label_a, r.label_b) for r in labels.label_conflicts(observed).collect()) == [(1, 3), (1, 5)]
    late = int(T0.timestamp() * 1000) + 3_000 * 86_400_000
    flags = spark.createDataFrame([("a", late, False)], "source_id string, ts_ms long, occupied boolean")
    assert labels.presence_rule_accuracy(flags, observed).first().fn == 1


def test_join_with_the_registry_shuffles_no_derived_names(spark):
    df = helpers.readings(spark, [("sensors-a-scd41-CO2", 0, 1.0), ("sensors-b-X-y-z", 0, 2.0)])
    boards = spark.createDataFrame([("a", "r", "h", None, T0, None, None, None)], SOURCES_SCHEMA)
    joined = registry.enrich_readings(df, boards)
    below = joined._jdf.queryExecution().optimizedPlan().toString().partition("Join ")[2]
    assert below and "upper(" not in below and "lower(" not in below
    got = {(r.source_id, r.sensor, r.data_type, r.room, r.in_registry) for r in joined.collect()}
    assert got == {("a", "SCD41", "co2", "r", True), ("b", "X", "y_z", None, False)}
