"""Daily engagement, stale open posts, and the listing's direction and column filters."""

import pandas as pd

from hirelake.operators import events, listing
from hirelake.sources.dictionary import TagDictionary
from hirelake.sources.tables import Tables


def test_engagement_days_sum_to_the_counted_views(spark, sf001):
    rows = events.post_engagement_daily(spark, sf001).toPandas()
    views = pd.read_parquet(f"{sf001}/view_log.parquet").drop_duplicates("event_id")
    likes = pd.read_parquet(f"{sf001}/like_log.parquet").drop_duplicates("event_id")
    counted = {r[0]: r[1] for r in events.view_dedupe_exact(spark, sf001).collect()}
    assert rows[rows.views > 0].groupby("jobpost_id").views.sum().to_dict() == counted
    key = lambda log: [log.jobpost_id, log.ts.dt.date]
    found = rows.set_index(["jobpost_id", "day"])
    people = views.groupby(key(views)).user_id.nunique()
    assert (found.viewers.reindex(people.index) == people).all()
    adds = likes[likes.op == "add"].groupby(key(likes[likes.op == "add"])).size()
    assert (found.like_adds.reindex(adds.index) == adds).all() and found.like_adds.sum() == adds.sum()


def test_stale_open_posts(spark, sf001, duck):
    want = duck.sql("""
        SELECT jobpost_id, date_diff('second', updated_dtm, TIMESTAMP '2024-07-01') // 86400 AS days,
               count(*) OVER (PARTITION BY original_site_name) AS total
        FROM postings WHERE deleted_dtm IS NULL AND (deadline_dtm IS NULL OR deadline_dtm >= TIMESTAMP '2024-07-01')
          AND updated_dtm < TIMESTAMP '2024-06-24'""").fetchall()
    got = listing.stale_open_posts(spark, sf001).select("jobpost_id", "days_since_update", "site_total").collect()
    assert sorted(map(tuple, got)) == sorted(want) and want


def test_listing_direction_filter_and_popular_search(spark, sf001):
    t = Tables(spark, sf001)
    page = lambda **q: listing.listing_frames(t.postings, t.firms, t.member_likes, TagDictionary.load(t.tag_terms),
                                              listing.ListingQuery(limit=100_000, **q)).collect()
    down, up = page(sort="recent"), page(sort="recent", direction="asc")
    assert [r.updated_dtm for r in up] == sorted(r.updated_dtm for r in down)
    site = page(sort="recent", equals={"original_site_name": "site_a"})
    assert 0 < len(site) < len(down)
    popular = page(sort="popular", search="a")
    assert [r.likes_count for r in popular] == sorted((r.likes_count for r in popular), reverse=True)
