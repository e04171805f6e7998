"""Batch jobs started again in the same work folder."""

import collections

import pytest

from telemetra.plans import analytics, control
from telemetra.sinks import tables
import helpers

LIGHT, CO2 = "sensors-a-BH1750-illumination", "sensors-a-SCD41-co2"


def _topic_rows(n):
    # Made-up payloads; every seventh is no number.
    rows = [(LIGHT, "dark" if i % 7 == 3 else str(i * i % 50), i % 2, i // 2, 1000 * i) for i in range(n)]
    return rows + [(CO2, str(600 + 10 * i), 0, i, 1000 * i) for i in range(n)]


def _counted(df):
    return collections.Counter(map(tuple, df.collect()))


def _stop(*_):
    raise RuntimeError("stopped")


@pytest.mark.parametrize("cut", [5, 26, 33, 40])
def test_control_job_in_two_runs_gives_the_messages_of_one(spark, tmp_path, cut):
    rows = _topic_rows(60)
    feed = helpers.topic_records(spark, rows)
    whole = control.run_control_job(spark, feed, str(tmp_path / "whole"))
    first = helpers.topic_records(spark, [r for r in rows if r[4] < 1000 * cut])
    control.run_control_job(spark, first, str(tmp_path / "parts"))
    parts = control.run_control_job(spark, feed, str(tmp_path / "parts"))
    assert _counted(parts) == _counted(whole)
    bad = [_counted(tables.read_runs(spark, str(tmp_path / name), "quarantine")) for name in ("whole", "parts")]
    assert bad[0] == bad[1] and sum(bad[0].values()) == 9


def test_jobs_that_stopped_halfway_start_again(spark, tmp_path, monkeypatch):
    topics = helpers.topic_records(spark, _topic_rows(30))
    lines = helpers.records(spark, [(f"{CO2},{1000 * i},{600 + 10 * i}" if i % 5 else "broken", 0, i, 1000 * i)
                                    for i in range(30)])
    for job, feed in ((control.run_control_job, topics), (analytics.run_analytics_job, lines)):
        clean, again = str(tmp_path / f"{job.__name__}-clean"), str(tmp_path / f"{job.__name__}-again")
        want = _counted(job(spark, feed, clean))
        with monkeypatch.context() as broken:
            broken.setattr(tables, "finish_run", _stop)
            with pytest.raises(RuntimeError):
                job(spark, feed, again)
        for _ in range(2):
            assert _counted(job(spark, feed, again)) == want
        assert _counted(tables.read_runs(spark, again, "quarantine")) == _counted(
            tables.read_runs(spark, clean, "quarantine"))


def test_analytics_job_takes_an_empty_feed(spark, tmp_path):
    assert analytics.run_analytics_job(spark, helpers.records(spark, []), str(tmp_path / "none")).isEmpty()


def test_analytics_job_refuses_other_records_in_a_finished_folder(spark, tmp_path):
    feed = helpers.records(spark, [(f"{CO2},{i},600", 0, i, i) for i in range(5)])
    analytics.run_analytics_job(spark, feed.where("offset < 4"), str(tmp_path / "job"))
    with pytest.raises(ValueError, match="other records"):
        analytics.run_analytics_job(spark, feed, str(tmp_path / "job"))
