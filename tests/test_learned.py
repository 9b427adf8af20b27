"""Learned recommendations: exact lists for given vectors, and more held-out likes found than by popularity."""

import datetime as dt
import random

import numpy as np

from hirelake.operators import learned


def test_best_products_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(learned, "MEMBERS", 20)
    monkeypatch.setattr(learned, "POSTS", 7)
    draw = np.random.default_rng(3)
    users, posts = draw.integers(-3, 4, (50, learned.RANK)), draw.integers(-3, 4, (90, learned.RANK))
    table = lambda rows, name: spark.createDataFrame([(i, list(map(float, v))) for i, v in enumerate(rows)], f"{name} long, features array<float>")
    found = learned.best_products(table(users, "user_id"), table(posts, "jobpost_id"), 50, 5).collect()
    want = {(u, int(p), float(users[u] @ posts[p])) for u in range(50) for p in sorted(range(90), key=lambda p: (-(users[u] @ posts[p]), p))[:5]}
    assert {tuple(r) for r in found} == want and len(found) == 250


def test_posts_too_short_to_matter_are_not_compared(spark, monkeypatch):
    # Made-up vectors: five long ones that suit everyone, then short ones, which no block after the first can improve on.
    monkeypatch.setattr(learned, "POSTS", 5)
    added = spark.sparkContext.accumulator(0)

    class Counted(learned.Best):
        def least(self, first, members):
            added.add(1)
            return super().least(first, members)

    monkeypatch.setattr(learned, "Best", Counted)
    vector = lambda x: [float(x)] + [0.0] * (learned.RANK - 1)
    users = spark.createDataFrame([(u, vector(1)) for u in range(10)], "user_id long, features array<float>")
    posts = spark.createDataFrame([(p, vector(9 if p >= 495 else 1)) for p in range(500)], "jobpost_id long, features array<float>")
    found = learned.best_products(users, posts, 10, 5).collect()
    assert {r.jobpost_id for r in found} == set(range(495, 500)) and len(found) == 50 and added.value == 2


def test_held_out_likes_are_found_more_often_than_by_popularity(spark):
    # Made-up members of six tastes, each with posts of their own; one like of each member is held out.
    draw = random.Random(1)
    now = dt.datetime(2024, 7, 2)
    posts = spark.createDataFrame([(i, now if i % 10 else dt.datetime(2024, 1, 1), None) for i in range(120)],
                                  "jobpost_id bigint, deadline_dtm timestamp_ntz, deleted_dtm timestamp_ntz")
    likes, held = [], {}
    for user in range(240):
        liked = draw.sample([p for p in range(user % 6, 120, 6) if p % 10], 9)
        held[user], rest = liked[0], liked[1:]
        likes += [(user, post) for post in rest]
    members = spark.createDataFrame([(u,) for u in range(241)], "user_id bigint")
    likes = spark.createDataFrame(likes, "user_id bigint, jobpost_id bigint")
    views = spark.createDataFrame([(1, 0, 6, "web"), (1, 0, 6, "web"), (2, None, 7, "web"), (3, 1, 8, "bot")],
                                  "event_id bigint, user_id bigint, jobpost_id bigint, client string")
    rows = learned.learned_recommend_frames(spark, members, likes, views, posts).collect()
    lists = {u: [r.jobpost_id for r in sorted(rows, key=lambda r: r.rank) if r.user_id == u] for u in range(241)}
    assert all(len(posts) == 10 and all(p % 10 for p in posts) for posts in lists.values())
    hits = sum(held[u] in lists[u] for u in held)
    popular = sum(held[u] in lists[240] for u in held)  # the member without likes gets the most liked posts
    assert hits > 2 * popular


def test_without_likes_and_views_everyone_gets_the_same_posts(spark, sf001):
    from hirelake.sources.tables import Tables
    t = Tables(spark, sf001)
    rows = learned.learned_recommend_frames(spark, t.members, t.member_likes.limit(0), t.view_log.limit(0), t.postings, 3)
    assert rows.count() == 3 * t.members.count() and rows.select("jobpost_id").distinct().count() == 3
