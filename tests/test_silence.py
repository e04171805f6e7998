"""Silences must not depend on how the feed is cut, nor on the order in which it arrives."""

import random

import pytest

import helpers
from telemetra.plans import silence
from telemetra.streaming import jobs
from test_streaming import FeedFolder

MINUTE = 60_000
START = 1_772_000_000_000


def by_hand(rows):
    """Silences of ``(value, partition, offset, ms)`` records as ``(board, last_seen, back_at)`` in minutes."""
    now, found = max(ms for *_, ms in rows), []
    for board in "abc":
        seen = sorted({ms for value, *_, ms in rows if value.startswith(f"sensors-{board}-") and "oops" not in value})
        for last, back in zip(seen, seen[1:] + [None]):
            if (back or now) - last > 5 * MINUTE:
                found.append((board, last, back))
    return sorted(found, key=str)


def alerts(spark, table):
    ms = lambda t: None if t is None else round(t.timestamp() * 1000)
    return sorted(((r.source_id, ms(r.last_seen), ms(r.back_at))
                   for r in silence.silence_alerts(spark, table).collect()), key=str)


@pytest.fixture
def feed(spark, tmp_path):
    folder = FeedFolder(spark, str(tmp_path))

    def land(rows):
        """Land a file and run the stream over it, as after a restart."""
        folder.add(helpers.records(spark, rows))
        jobs.drain(jobs.silence_alert_stream(folder.stream(), str(tmp_path / "heard"), str(tmp_path / "checkpoint"),
                                             available_now=True))
        return alerts(spark, str(tmp_path / "heard"))
    return land


def test_alert_is_raised_split_shortened_and_cleared(feed):
    row = lambda board, minute, n, value="1": (f"sensors-{board}-SCD41-co2,5,{value}", 0, n, START + int(minute * MINUTE))
    at = lambda minute: START + int(minute * MINUTE)
    assert feed([row("a", 0, 0), row("b", 5, 1)]) == []  # five minutes exactly
    assert feed([row("b", 5.1, 2, "oops")]) == [("a", at(0), None)]  # a rejected line moves the feed's time
    assert feed([row("a", 30, 3)]) == [("a", at(0), at(30)), ("b", at(5), None)]
    assert feed([row("a", 15, 4)]) == [("a", at(0), at(15)), ("a", at(15), at(30)), ("b", at(5), None)]
    assert feed([row("a", 4, 5)]) == [("a", at(4), at(15)), ("a", at(15), at(30)), ("b", at(5), None)]
    assert feed([row("a", 20, 6), row("a", 25, 7), row("b", 9, 8)]) == [("a", at(4), at(15)), ("b", at(9), None)]


@pytest.mark.parametrize("files", [1, 4])
def test_any_cut_gives_the_same_silences(feed, monkeypatch, files):
    monkeypatch.setattr(silence, "JOIN_EVERY", 2)
    pick = random.Random(3)
    rows = [(f"sensors-{pick.choice('aab')}-SCD41-{pick.choice(['co2', 'humidity'])},{pick.randrange(10**12)},1", 0, n,
             START + pick.randrange(0, 300 * MINUTE, 500)) for n in range(120)]
    rows += [(f"sensors-c-BH1750-illumination,{n},oops", 0, 500 + n, START + 310 * MINUTE) for n in range(2)] + rows[:20]
    pick.shuffle(rows)
    for part in range(files):
        found = feed(rows[part::files])
    assert found == by_hand(rows) and len(found) > 10


def test_no_table_and_no_readings(spark, tmp_path, feed):
    assert alerts(spark, str(tmp_path / "nothing")) == []
    assert feed([]) == [] and feed([("junk", 0, 1, START)]) == []
