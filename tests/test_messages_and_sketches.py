import collections
import math
import os


from telemetra.operators import encode, presence, windows
from telemetra.plans import analytics, catalog, control
from telemetra.plans.feed import feed_readings
from telemetra.sinks.tables import read_runs
import plain_python as pp


def _topic_parts(topic):
    segs = topic.split("-")
    return segs[1], segs[2].upper(), "_".join(segs[3:]).lower()


def test_stats_messages_match_python_formatting(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    long = windows.unpivot_stats(windows.sliding_stats(feed_readings(spark, folder)))
    rows = long.collect()
    got = collections.Counter((r.topic, r.payload) for r in
                              encode.encode_stats_messages(long, "own").collect())
    want = collections.Counter()
    for r in rows:
        src, sensor, dtype = _topic_parts(r.topic)
        want[(f"sensors-own-analytics-{src}_{sensor}_{r.stat}-{dtype}", pp.two_decimals(r.value))] += 1
    assert got == want


def test_presence_messages_two_per_reading(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    flags = presence.detect_presence(feed_readings(spark, folder))
    rows = flags.collect()
    got = collections.Counter((r.topic, r.payload) for r in encode.encode_presence_messages(flags, "o").collect())
    want = collections.Counter()
    for r in rows:
        want[(f"sensors-o-analytics-{r.source_id}_PRESENCE_state-presence", "1" if r.occupied else "0")] += 1
        want[(f"sensors-o-analytics-{r.source_id}_SCD41_latest-co2", pp.two_decimals(r.value))] += 1
    assert got == want


def test_analytics_job_laws(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    messages = analytics.analytics_messages(catalog.read_multiplexed(spark, folder)).collect()
    windows_n = catalog.sliding_stats(spark, folder).count()
    co2_n = catalog.detect_presence(spark, folder).count()
    stats = [m for m in messages if "_PRESENCE_" not in m.topic and "_latest-co2" not in m.topic]
    assert len(stats) == 3 * windows_n
    assert len(messages) - len(stats) == 2 * co2_n
    assert all("-analytics-" in m.topic for m in messages)


def test_control_job_laws(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    records = catalog.read_topics(spark, folder)
    messages = control.control_messages(records).collect()
    values = catalog.parse_topic_values(spark, folder).collect()
    light = collections.Counter(v.topic for v in values
                                if v.topic.endswith("-BH1750-illumination") and len(v.topic.split("-")) == 4)
    co2 = sum(1 for v in values if v.topic.endswith("-SCD41-co2") and len(v.topic.split("-")) == 4)
    assert sum(1 for m in messages if m.topic.startswith("actuators-")) == co2
    assert sum(1 for m in messages if m.topic.endswith("-BH1750_avg-illumination")) == \
        sum(n // 2 for n in light.values())


def _within_rank(values, q, level):
    ordered = sorted(values)
    n = len(ordered)
    ranks = [i + 1 for i, v in enumerate(ordered) if v == q or (math.isinf(v) and v == q)]
    return any(abs(r - level * n) <= 0.01 * n + 1 for r in ranks)


def test_approximate_reports_meet_their_bounds(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    readings = feed_readings(spark, folder, deduped=True, arrival=True).collect()
    delays = collections.defaultdict(list)
    for r in readings:
        ms = int(r.timestamp.timestamp() * 1_000_000) // 1000
        delays[r.topic.split("-")[1]].append(ms - r.ts_ms)
    for r in catalog.approx_ingest_delay(spark, folder).collect():
        assert r.n == len(delays[r.source_id])
        assert _within_rank(delays[r.source_id], r.p50_ms, 0.5)
        assert _within_rank(delays[r.source_id], r.p99_ms, 0.99)

    all_readings = feed_readings(spark, folder).collect()
    groups = collections.defaultdict(list)
    for r in all_readings:
        if not math.isnan(r.value):
            src, sensor, dtype = _topic_parts(r.topic)
            groups[(src, sensor, dtype, r.ts_ms // 86_400_000)].append(r.value)
    out = catalog.approx_value_quantiles(spark, folder).collect()
    assert len(out) == len(groups)
    for r in out:
        key = (r.source_id, r.sensor, r.data_type, (r.day.toordinal() - 719163))
        assert r.n == len(groups[key])
        assert _within_rank(groups[key], r.p50, 0.5) and _within_rank(groups[key], r.p95, 0.95)

    exact = collections.defaultdict(set)
    for r in all_readings:
        exact[r.ts_ms // 3_600_000].add(r.topic.split("-")[1])
    rows = catalog.approx_active_sources(spark, folder).collect()
    close = sum(1 for r in rows if abs(r.sources_approx - len(exact[int(r.hour.timestamp()) // 3600]))
                <= 0.05 * len(exact[int(r.hour.timestamp()) // 3600]))
    assert len(rows) == len(exact) and close >= 0.95 * len(rows)
    assert all(r.sources_approx >= 1 for r in rows)


def assert_same_messages(got, want):
    def split(rows):
        exact, means = collections.Counter(), collections.defaultdict(list)
        for topic, payload in rows:
            if "_avg-" in topic and payload not in ("nan", "inf", "-inf"):
                means[topic].append(float(payload))
            else:
                exact[(topic, payload)] += 1
        return exact, means

    got_exact, got_means = split(got)
    want_exact, want_means = split(want)
    assert got_exact == want_exact
    assert got_means.keys() == want_means.keys()
    for topic in want_means:
        a, b = sorted(got_means[topic]), sorted(want_means[topic])
        assert len(a) == len(b) and all(abs(x - y) <= 0.0100001 for x, y in zip(a, b))


def test_jobs_publish_exactly_their_messages(spark, data_dir, tmp_path):
    from telemetra.plans.feed import feed_records, topic_feed
    from telemetra.sources import broker
    folder = os.path.join(data_dir, "sf0.001")
    records = feed_records(spark, folder)
    published = analytics.run_analytics_job(spark, records, str(tmp_path / "a"))
    direct = analytics.analytics_messages(broker.read_multiplexed(records))
    # Window means may round the other way in the last digit when summed in
    # another order (a mean on a rounding boundary); everything else is exact.
    assert_same_messages(published.collect(), direct.collect())
    assert read_runs(spark, str(tmp_path / "a"), "quarantine").count() == catalog.rejected_records(spark, folder).count()
    topics = topic_feed(spark, folder)
    routed = control.run_control_job(spark, topics, str(tmp_path / "c"))
    direct = control.control_messages(broker.topic_payloads(topics))
    assert collections.Counter(map(tuple, routed.collect())) == collections.Counter(map(tuple, direct.collect()))
