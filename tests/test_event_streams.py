"""Visits and purchases with their clicks, streamed in several starts, against direct versions over the same events."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict

import pytest

from tessera.streaming import events as jobs

HOUR = dt.timedelta(hours=1)


def _events(spark, folder):
    rows = spark.read.schema(jobs.EVENTS).parquet(f"{folder}/events.parquet").collect()
    return {tuple(r) for r in rows if r.ts and r.user_id is not None}


def _visits(events):
    times, found = defaultdict(list), []
    for _, ts, user, _ in events:
        times[user].append(ts)
    for user, seen in times.items():
        visit = []
        for ts in sorted(seen):
            if visit and ts - visit[-1] > 6 * HOUR:
                found.append((user, visit[0], visit[-1], len(visit)))
                visit = []
            visit.append(ts)
        found.append((user, visit[0], visit[-1], len(visit)))
    return Counter(found)


def _pairs(events):
    clicks, found = defaultdict(list), Counter()
    for event, ts, user, kind in events:
        if kind == "click":
            clicks[user].append((event, ts))
    for event, ts, user, kind in events:
        if kind == "purchase":
            led = [(c, t) for c, t in clicks[user] if ts - 24 * HOUR <= t <= ts]
            found.update((event, user, ts, c, t) for c, t in led or [(None, None)])
    return found


@pytest.mark.parametrize("tables", ["odd", "sf0.001"])
def test_event_jobs_over_a_table(spark, data, tables):
    folder = str(data / tables)
    events = _events(spark, folder)
    assert Counter(map(tuple, jobs.streaming_user_visits(spark, folder).collect())) == _visits(events)
    assert Counter(map(tuple, jobs.streaming_purchase_clicks(spark, folder).collect())) == _pairs(events)


def _made_up(n):
    """Made-up events of a few users, on whole hours so that pauses of exactly six hours and equal times occur."""
    rng = random.Random(3)
    start = dt.datetime(2024, 3, 1)
    return [(i % (n - 5), start + rng.randrange(900) * HOUR, rng.choice([1, 1, 1, 2, 3]), rng.choice(["click", "purchase", "view", None])) for i in range(n)]


def test_late_and_repeated_events_correct_the_visits(spark, scratch):
    events = _made_up(300)
    source, out, checkpoint = str(scratch / "in"), str(scratch / "out"), str(scratch / "checkpoint")
    for i in range(4):
        # In no order of time; each part repeats some events of the one before.
        part = events[max(0, i * 75 - 20):(i + 1) * 75] + [(1, None, 1, "click"), (1, events[0][1], None, "click")]
        spark.createDataFrame(part, jobs.EVENTS).repartition(3).write.mode("append").parquet(source)
        jobs.start_user_visits(jobs.event_stream(spark, source, 1), out, checkpoint).awaitTermination()
        assert Counter(map(tuple, jobs.read_user_visits(spark, out).collect())) == _visits(set(events[:(i + 1) * 75]))


def test_purchases_wait_for_clicks(spark, scratch):
    events = sorted(_made_up(300), key=lambda e: e[1])
    source, out, checkpoint = str(scratch / "in"), str(scratch / "out"), str(scratch / "checkpoint")
    expected = _pairs(set(events))
    for i in range(4):
        part = events[i * 75:(i + 1) * 75]
        spark.createDataFrame(part + part[:9], jobs.EVENTS).coalesce(1).write.mode("append").parquet(source)
        jobs.start_purchase_clicks(jobs.event_stream(spark, source, 1), out, checkpoint).awaitTermination()
        assert not Counter(map(tuple, jobs.read_purchase_clicks(spark, out).collect())) - expected
    jobs.write_end_of_events(spark, source, str(events[-1][1]))
    jobs.start_purchase_clicks(jobs.event_stream(spark, source, 1), out, checkpoint).awaitTermination()
    assert Counter(map(tuple, jobs.read_purchase_clicks(spark, out).collect())) == expected
