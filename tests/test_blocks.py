"""Members compared with all posts block by block: nothing is lost between blocks, and no pairs are shuffled."""

import random

import pytest
from pyspark.sql import functions as F

from hirelake.operators import recommend


def _tables(spark):
    # Made-up members and posts with a few tags each, some with none.
    draw = random.Random(5)
    some = lambda most: draw.sample(range(1, 12), draw.randint(0, most))
    members, posts = {u: some(4) for u in range(300)}, {p: some(3) for p in range(5000)}
    return members, posts, (
        spark.createDataFrame(list(members.items()), "user_id long, stack_ids array<long>"),
        spark.createDataFrame([(p, s, None) for p, s in posts.items()], "jobpost_id long, stack_ids array<long>, deleted_dtm timestamp"))


def test_stack_matches_are_complete_and_not_shuffled_as_pairs(spark, capsys):
    members, posts, (m, p) = _tables(spark)
    found = recommend.stack_matches(p, m)
    totals = {r.user_id: (r.posts, r.n) for r in found.groupBy("user_id").agg(F.count("*").alias("posts"), F.sum("n").alias("n")).collect()}
    common = {u: [n for s in posts.values() if (n := len(set(s) & set(own)))] for u, own in members.items()}
    assert totals == {u: (len(n), sum(n)) for u, n in common.items() if n}
    found.explain()
    plan = capsys.readouterr().out
    assert "Join" not in plan and "Aggregate" not in plan and plan.count("Exchange") == 1


@pytest.mark.parametrize("query", [recommend.recommendation_quality, recommend.member_digest, recommend.recommend_all])
def test_scored_pairs_are_not_joined_by_tag(spark, sf001, capsys, query):
    query(spark, sf001).explain()
    plan = capsys.readouterr().out
    assert "MapInArrow" in plan and "stack_id#" not in plan and "keyword_code#" not in plan


def test_keyword_matches_are_not_shuffled_as_pairs(spark, sf001, capsys):
    recommend.keyword_matches_query(spark, sf001).explain()
    plan = capsys.readouterr().out
    # The tasks that compare members with posts come last, so nothing moves the pairs they find.
    assert plan.index("MapInArrow") < plan.index("Exchange") and plan.index("MapInArrow") < plan.index("Aggregate")


@pytest.mark.parametrize("query", [recommend.recommend_all, recommend.member_digest])
def test_places_are_not_paired_to_rank_posts(spark, sf001, capsys, query):
    query(spark, sf001).explain()
    # Members and posts may have any number of places, so their pairs must not be shuffled or ranked.
    assert "CartesianProduct" not in (plan := capsys.readouterr().out) and "BroadcastNestedLoopJoin" not in plan


def test_posts_are_packed_before_they_are_copied(spark, capsys):
    _, _, (m, p) = _tables(spark)
    recommend.stack_matches(p, m).explain()
    plan = capsys.readouterr().out
    # What stands further down runs first: the blocks are packed, then every group gets them.
    assert plan.index("Generate explode") < plan.rindex("MapInArrow")
