"""The five-second shared-expiry view rule: hand-made sequence, brute force, stream = batch."""

from __future__ import annotations

import datetime as dt

import pandas as pd

from hirelake.operators.events import fold_views, view_dedupe_exact_frames, view_sessions_frames

BASE = dt.datetime(2024, 1, 1)


def _events(spark, rows):
    data = [(i, 7, u, BASE + dt.timedelta(seconds=s), BASE, "web") for i, (s, u) in enumerate(rows)]
    return spark.createDataFrame(data, "event_id bigint, jobpost_id bigint, user_id bigint, ts timestamp_ntz, "
                                       "received_at timestamp_ntz, client string")


def test_documented_sequence(spark):
    # u1 at 0 counts; u1 at 3 does not; u2 at 4 counts and re-arms to 9;
    # u1 at 6 does not; u1 at 9.1 counts after the window closed.
    df = _events(spark, [(0, 1), (3, 1), (4, 2), (6, 1), (9.1, 1)])
    assert view_dedupe_exact_frames(df).collect()[0]["counted_views"] == 3


def test_anonymous_views_share_one_slot(spark):
    df = _events(spark, [(0, None), (1, None), (2, 5)])
    assert view_dedupe_exact_frames(df).collect()[0]["counted_views"] == 2


def test_exact_copies_count_once(spark):
    rows = [(1, 7, 3, BASE, BASE, "web"), (1, 7, 3, BASE, BASE, "web"),
            (2, 7, 3, BASE + dt.timedelta(seconds=6), BASE, "web")]
    df = spark.createDataFrame(rows, "event_id bigint, jobpost_id bigint, user_id bigint, ts timestamp_ntz, "
                                     "received_at timestamp_ntz, client string")
    assert view_dedupe_exact_frames(df).collect()[0]["counted_views"] == 2


def test_runs_split_only_at_quiet_gaps(spark):
    # Gaps of exactly five seconds cut runs, shorter ones do not; views sit on
    # both sides of bucket edges, and a run of repeat viewers spans many buckets.
    secs = [0, 4.999999, 9.999998, 14.999998, 15.5, 20.5, 22, 26.9, 31.9, 36.8999, 50]
    users = [1, 1, 2, 2, 1, 1, 2, 1, 1, 3, 1]
    df = _events(spark, list(zip(secs, users)))
    ts = [int(round(s * 1_000_000)) for s in secs]
    want, _, _ = fold_views(ts, list(range(len(secs))), users)
    assert view_dedupe_exact_frames(df).collect()[0]["counted_views"] == want
    from hirelake.operators.events import quiet_gap_segments
    runs = {r["event_id"]: r["seg"] for r in quiet_gap_segments(
        df.select("jobpost_id", "event_id", "user_id", "ts")).collect()}
    cuts = sum(1 for a, b in zip(ts, ts[1:]) if b - a >= 5_000_000)
    assert len(set(runs.values())) == cuts + 1 == 5


def test_random_bursts_match_the_sequential_rule(spark):
    # Made-up bursty traffic: per post, views a few microseconds to seconds
    # apart, some exactly five seconds apart, repeat viewers and exact copies.
    import random
    rng = random.Random(7)
    rows, per_post = [], {}
    event_id = 0
    for post in range(40):
        t = 0
        for _ in range(rng.randint(1, 60)):
            t += rng.choice([0, 1, 999_999, 4_999_999, 5_000_000, 5_000_001, 2_000_000, 7_000_000])
            user = rng.choice([None, 1, 2, 3, 4])
            event_id += 1
            copies = 2 if rng.random() < 0.1 else 1
            for _ in range(copies):
                rows.append((event_id, post, user, BASE + dt.timedelta(microseconds=t), BASE, "web"))
            per_post.setdefault(post, []).append((t, event_id, user if user is not None else 0))
    df = spark.createDataFrame(rows, "event_id bigint, jobpost_id bigint, user_id bigint, ts timestamp_ntz, "
                                     "received_at timestamp_ntz, client string")
    want = {}
    for post, evs in per_post.items():
        ts, ids, viewers = zip(*evs)
        want[post], _, _ = fold_views(list(ts), list(ids), list(viewers))
    got = {r[0]: r[1] for r in view_dedupe_exact_frames(df).collect()}
    assert got == want


def test_sessions_join_across_slots_and_split_after_the_gap(spark):
    # Minutes: 29 and 31 lie in different half-hours, 61 follows by exactly the gap, 92 comes later than it.
    df = _events(spark, [(60 * m, None) for m in (0, 29, 31, 61, 92, 92.5)]).unionAll(
        _events(spark, [(0, None)]))  # the first event is stored twice
    got = [(r["session_start"], r["session_end"], r["n_events"])
           for r in view_sessions_frames(df).orderBy("session_start").collect()]
    at = lambda minutes: BASE + dt.timedelta(minutes=minutes)
    assert got == [(at(0), at(91), 4), (at(92), at(122.5), 2)]
