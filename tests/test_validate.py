import collections
import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from telemetra.operators import validate
from telemetra.sources import broker
import helpers
import plain_python as pp

# Lines and their expected outcome or dimensions (source/sensor/type).
CASES = [
    ("sensors-a-SCD41-temperature,1717000000000,24.53", "a/SCD41/temperature"),
    ("\tsensors-a-scd41-CO2 , +5 , 7e2\t", "a/SCD41/co2"),
    ("sensors-a-DPS310-air-pressure,-1,1013", "a/DPS310/air_pressure"),
    ("sensors-a-RPR-0521RS-infrared,1,3", "a/RPR/0521rs_infrared"),
    ("sensors-a-BH1750_avg-illumination,1,3", "a/BH1750_AVG/illumination"),
    ("sensors-a-X-analytics,1,3", "a/X/analytics"),
    ("sensors---,1,3", "//"),
    ("sensors-a-SCD41-co2,1,nan", "a/SCD41/co2"),
    ("sensors-a-SCD41-co2,1", "bad_field_count"),
    ("sensors-a-SCD41-co2,1,2,", "bad_field_count"),
    ("sensors-o-analytics-a_SCD41_avg-co2,1.00", "bad_field_count"),
    ("sensors-o-analytics-a_SCD41_avg-co2,1,2", "analytics_feedback"),
    ("other-analytics-x,1,2", "analytics_feedback"),
    ("Sensors-a-SCD41-co2,1,2", "bad_prefix"),
    ("﻿sensors-a-SCD41-co2,1,2", "bad_prefix"),
    ("sensors-a-SCD41,x,y", "short_topic"),
    ("sensors-a-SCD41-co2,1.0,2", "bad_timestamp"),
    ("sensors-a-SCD41-co2,99999999999999999999,2", "bad_timestamp"),
    ("sensors-a-SCD41-co2,253402300800000,2", "bad_timestamp"),
    ("sensors-a-SCD41-co2,1,", "bad_value"),
    ("sensors-a-SCD41-co2,1,1.5f", "bad_value"),
    (b"sensors-a-SCD41-co2,1,\xff", "bad_encoding"),
    (None, "bad_encoding"),
]


def test_fixture_lines(spark):
    rows = [(line, 0, i, 0) for i, (line, _) in enumerate(CASES)]
    lines = broker.read_multiplexed(helpers.records(spark, rows))
    got = {r.offset: r for r in validate.classify_lines(lines).collect()}
    for i, (_, expected) in enumerate(CASES):
        r = got[i]
        shown = f"{r.source_id}/{r.sensor}/{r.data_type}" if r.outcome == "accepted" else r.outcome
        assert shown == expected, (CASES[i], r)


def test_accepted_plus_rejected_is_every_line(spark):
    rows = [(line, 0, i, 0) for i, (line, _) in enumerate(CASES)]
    recs = helpers.records(spark, rows)
    accepted = validate.parse_readings(broker.read_multiplexed(recs)).count()
    rejected = validate.rejected_records(recs)
    assert accepted + rejected.count() == len(CASES)
    raw = {r.offset: r.raw for r in rejected.collect()}
    assert raw[21] == b"sensors-a-SCD41-co2,1,\xff"


def test_classification_matches_plain_python_on_odd_tables(spark, data_dir):
    path = os.path.join(data_dir, "..", "odd") if os.path.isdir(os.path.join(data_dir, "..", "odd")) else None
    folder = path if path else os.path.join(data_dir, "sf0.001")
    recs = spark.read.schema(broker_schema()).parquet(f"{folder}/sensor_feed.parquet")
    got = collections.Counter(
        (r.partition, r.offset, r.outcome, r.source_id, r.sensor, r.data_type)
        for r in validate.classify_lines(broker.read_multiplexed(recs)).collect())
    t = pq.read_table(f"{folder}/sensor_feed.parquet").to_pydict()
    want = collections.Counter()
    for value, part, off, topic in zip(t["value"], t["partition"], t["offset"], t["topic"]):
        if topic == broker.MULTIPLEXED_TOPIC:
            r = pp.classify(value)
            want[(part, off, r[0], r[4], r[5], r[6])] += 1
    assert got == want


def test_typed_readings_match_plain_python(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    recs = spark.read.schema(broker_schema()).parquet(f"{folder}/sensor_feed.parquet")
    got = collections.Counter((r.partition, r.offset, r.topic, r.ts_ms, repr(r.value))
                              for r in validate.parse_readings(broker.read_multiplexed(recs)).collect())
    t = pq.read_table(f"{folder}/sensor_feed.parquet").to_pydict()
    want = collections.Counter()
    for value, part, off in zip(t["value"], t["partition"], t["offset"]):
        r = pp.classify(value)
        if r[0] == "accepted":
            want[(part, off, r[1], r[2], repr(r[3]))] += 1
    assert got == want


def test_topic_payloads(spark):
    rows = [("sensors-a-BH1750-illumination", p, 0, i, i) for i, p in
            enumerate(["1", " 2 ", "oops", "nan", "1,2", "0x10", "1d", "", "١"])]
    rows.append(("sensors-a-BH1750-illumination", b"\xff", 0, 99, 99))
    recs = broker.read_topics(helpers.topic_records(spark, rows))
    good = validate.parse_topic_values(recs).orderBy("offset").collect()
    assert [r.offset for r in good] == [0, 1, 3, 8]
    assert [r.seq for r in good] == [1, 2, 4, 9]
    bad = validate.rejected_topic_values(recs).select("offset", "reason").collect()
    assert sorted(r.offset for r in bad) == [2, 4, 5, 6, 7, 99]
    assert {r.reason for r in bad} == {"bad_value"}


def broker_schema():
    from telemetra.sources.tables import BROKER_RECORD_SCHEMA
    return BROKER_RECORD_SCHEMA


def test_read_topics_orders_by_broker_time_then_partition_offset(spark):
    rows = [("t", "1", 1, 5, 1000), ("t", "2", 0, 9, 1000), ("t", "3", 0, 1, 2000),
            ("t", "3", 0, 1, 2000), ("u", "1", 0, 0, 50)]
    got = {(r.topic, r.partition, r.offset): r.seq
           for r in broker.read_topics(helpers.topic_records(spark, rows)).collect()}
    assert got == {("t", 0, 9): 1, ("t", 1, 5): 2, ("t", 0, 1): 3, ("u", 0, 0): 1}


def test_feed_reports_keep_to_the_subscribed_topic(spark, tmp_path):
    from telemetra.plans import catalog
    rows = helpers.records(spark, [("junk", 0, 1, 0), ("sensors-a-b-c,1,2", 0, 2, 0)])
    other = helpers.records(spark, [("junk", 0, 1, 0), ("sensors-a-b-c,1,2", 0, 2, 0)], topic="elsewhere")
    rows.unionByName(other).write.parquet(str(tmp_path / "sensor_feed.parquet"))
    assert [r.n for r in catalog.rejection_summary(spark, str(tmp_path)).collect()] == [1]
    got = catalog.arrival_rate(spark, str(tmp_path)).first()
    assert (got.records, got.accepted, got.rejected) == (4, 1, 3)


def test_plain_lines_are_read_like_carefully_checked_ones(spark):
    texts = [line for line, _ in CASES if isinstance(line, str)]
    df = spark.createDataFrame([(i, line, "\t" + line) for i, line in enumerate(texts)], "i int, line string, padded string")
    plain = {r.line for r in df.where(F.col("line").rlike(validate.PLAIN_LINE)).collect()}
    assert texts[0] in plain and "sensors-a-SCD41-co2,1,1.5f" not in plain and "sensors-a-SCD41,x,y" not in plain
    # A leading tab is stripped, but keeps a line from being taken as it stands.
    assert df.where(F.col("padded").rlike(validate.PLAIN_LINE)).count() == 0
    results = [[tuple(map(str, r)) for r in validate.with_outcome(df, line).orderBy("i")
                .select("i", "outcome", "topic", "ts_ms", "value").collect()] for line in ("line", "padded")]
    assert results[0] == results[1]
