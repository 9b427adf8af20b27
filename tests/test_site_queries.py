"""Combined listing filters, the filter menu, table checks, retagging, incoming posts and recommendation quality."""

import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from hirelake.operators import audit, facets, ingest, listing, recommend
from hirelake.sources.tables import Tables
from tests.compare import assert_same


@pytest.mark.parametrize("query, sql", [
    (facets.filter_menu, facets.FILTER_MENU_SQL), (audit.integrity_audit, audit.BROKEN_RULES_SQL)])
def test_matches_sql(spark, sf001, duck, query, sql):
    assert_same(query(spark, sf001), duck, sql)


def test_browse_posts(spark, sf001, duck):
    columns = [c for c in listing.LISTING_COLUMNS if c != "stacks"]
    rows = listing.browse_posts(spark, sf001).select(*columns).collect()
    assert rows and [tuple(r) for r in rows] == duck.sql(listing.OPEN_JAVA_POSTS_OF_SITE_A_LEAST_LIKED_SQL).fetchall()
    every = listing.browse_posts(spark, sf001, "recent", "desc", "", (), (), {})
    assert every.drop("total_count").collect() == listing.list_recent(spark, sf001).drop("total_count").collect()


def test_filtered_recommendations_keep_their_scores(spark, sf001):
    everything = {r.jobpost_id: r for r in recommend.recommend_user(spark, sf001, limit=100_000).collect()}
    rows = recommend.recommend_filtered(spark, sf001, search="", stacks=("Java",), as_of=listing.DEFAULT_AS_OF).collect()
    want = sorted((r for r in everything.values() if "Java" in r.stacks), key=lambda r: (-r.score, r.jobpost_id))
    assert [(r.jobpost_id, r.score) for r in rows] == [(r.jobpost_id, r.score) for r in want[:16]]
    assert not rows or rows[0].total_count == len(want)


def test_audit_finds_each_broken_rule(spark, tmp_path):
    tables = {
        "firms": ([(1, "a"), (2, "a"), (3, None), (4, None)], "company_id bigint, company_name string"),
        "postings": ([(1, 1, "t", [1, 1, 9], [5]), (2, 1, "t", [9], [6, None]), (3, 8, None, None, [])],
                     "jobpost_id bigint, company_id bigint, title string, stack_ids array<bigint>, keyword_codes array<bigint>"),
        "members": ([(1, "x", [9]), (2, "x", []), (3, "X", None)], "user_id bigint, email string, stack_ids array<bigint>"),
        "member_likes": ([(1, 1), (7, 1), (7, 70)], "user_id bigint, jobpost_id bigint"),
        "tag_terms": ([("stack", 1, "n"), ("stack", 2, "n"), ("keyword", 5, "n")], "kind string, term_code bigint, name string")}
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / f"{name}.parquet"))
    assert {tuple(r) for r in audit.integrity_audit(spark, str(tmp_path)).collect()} == {
        ("company_name", "a", 2), ("post_key", "1:t", 2), ("email", "x", 2), ("stack_name", "n", 2), ("post_company", "8", 1),
        ("like_user", "7", 2), ("like_post", "70", 1), ("post_stack", "9", 2), ("member_stack", "9", 1), ("post_keyword", "6", 1)}


def test_company_spellings(spark, sf001):
    t = Tables(spark, sf001)
    feeds = [r[0] for f in (ingest.feed_a_normalize_frames(t.feed_a_raw), ingest.feed_b_normalize_frames(t.feed_b_raw),
                            ingest.feed_c_normalize_frames(t.feed_c_raw)) for r in f.select("company_name").collect()]
    firms = defaultdict(list)
    for r in t.firms.collect():
        firms[r.company_name].append(r.company_id)
    key = lambda name: re.sub(r"\s+", " ", name.replace("(주)", "")).strip().lower()
    groups = defaultdict(set)
    for name in {*feeds, *firms} - {None}:
        groups[key(name)].add(name)
    want = {k: (sorted(names), sorted(i for n in names for i in firms.get(n, [])), sum(c for n, c in Counter(feeds).items() if n in names and n not in firms))
            for k, names in groups.items() if k and len(names) > 1}
    assert {r[0]: tuple(r[1:]) for r in audit.company_spellings(spark, sf001).collect()} == want


def test_incoming_posts(spark, sf001):
    posts = ingest.incoming_posts(spark, sf001).cache()
    assert posts.count() == posts.select("source", "source_id").distinct().count() > 0
    assert posts.filter("original_url is null or content is null or title is null").count() == 0
    places = ingest.geocode_join(spark, sf001).select("source", "source_id", "address_upper", "latitude")
    assert posts.select(*places.columns).exceptAll(places).count() == 0
    assert {r[0] for r in posts.select("original_site_name").distinct().collect()} == {"site_a", "site_b", "site_c"}


def test_quality_ranks_equal_each_members_own_scores(spark, sf001):
    t = Tables(spark, sf001)
    rows = recommend.recommendation_quality(spark, sf001).collect()
    likes = t.member_likes.toPandas()
    assert rows and all(r.n_kept >= 0 and (r.rank is None or 1 <= r.rank <= r.n_kept) for r in rows)
    for r in sorted(rows)[:3] + [r for r in rows if r.rank is None][:1]:
        own = likes[likes.user_id == r.user_id].sort_values(["created_dtm", "jobpost_id"])
        assert r.held_out_id in set(own.jobpost_id)
        left = t.member_likes.filter((F.col("user_id") != r.user_id) | (F.col("jobpost_id") != r.held_out_id))
        scores = {x.jobpost_id: x.score for x in recommend.score_breakdown_frames(t.postings, t.firms, t.members, left, r.user_id).collect()}
        held = scores.get(r.held_out_id)
        assert (r.n_kept, r.rank) == (len(scores), None if held is None else 1 + sum(s > held + 1e-9 for s in scores.values()))
