"""Recommendation scores against reference SQL, plus the documented worked examples."""

import collections

import pytest
from pyspark.sql import functions as F

from hirelake.operators import recommend
from hirelake.operators.listing import ListingQuery
from tests.compare import assert_same

CASES = [
    (recommend.score_breakdown, recommend.DEFAULT_MEMBER_SCORE_TERMS_SQL),
    (recommend.recommend_user, recommend.DEFAULT_MEMBER_FRESH_OPEN_TOP_SQL),
    (recommend.recommend_all, recommend.TOP_TEN_PER_MEMBER_SQL),
    (recommend.member_digest, recommend.CLOSING_LIKES_AND_FIVE_NEW_POSTS_SQL),
    (recommend.stack_matches_query, recommend.SHARED_STACK_COUNTS_SQL),
    (recommend.keyword_matches_query, recommend.LIKED_KEYWORD_OVERLAP_SQL),
    (recommend.liked_keyword_profile_query, recommend.LIKED_KEYWORD_PROFILE_SQL),
    (recommend.user_post_distance, recommend.DEFAULT_MEMBER_DISTANCES_SQL),
    (recommend.profile_hint, recommend.MISSING_PROFILE_PARTS_SQL),
    (recommend.recommend_noloc_stack, recommend.STACKS_ONLY_MEMBER_TOP_SQL),
    (recommend.recommend_noloc_stack_like, recommend.STACKS_AND_LIKES_MEMBER_TOP_SQL),
    (recommend.recommend_loc, recommend.LOCATION_ONLY_MEMBER_TOP_SQL),
    (recommend.recommend_loc_like, recommend.LOCATION_AND_LIKES_MEMBER_TOP_SQL),
    (recommend.recommend_loc_stack, recommend.LOCATION_AND_STACKS_MEMBER_TOP_SQL),
    (recommend.recommend_none, recommend.NO_PROFILE_MEMBER_TOP_SQL),
    (recommend.recommend_like, recommend.LIKES_ONLY_MEMBER_TOP_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_recommendation_matches_sql(spark, sf001, duck, query, sql):
    assert_same(query(spark, sf001), duck, sql)


def test_recommend_all_equals_single_member_scores(spark, sf001):
    everyone = recommend.recommend_all(spark, sf001)
    for user_id in [r[0] for r in everyone.select("user_id").distinct().orderBy("user_id").limit(5).collect()]:
        single = (recommend.score_breakdown(spark, sf001, user_id=user_id)
                  .orderBy(F.col("score").desc(), "jobpost_id").limit(10)
                  .select("jobpost_id", "score").collect())
        batch = (everyone.filter(F.col("user_id") == user_id).orderBy("rank")
                 .select("jobpost_id", "score").collect())
        assert [tuple(r) for r in single] == [tuple(r) for r in batch]


def test_stack_overlap_example(spark):
    # A member knowing NestJS, JavaScript and TypeScript shares two stacks
    # with a post asking for NestJS, JavaScript and Java.
    members = spark.createDataFrame([(1, [23, 2, 3])], "user_id bigint, stack_ids array<bigint>")
    posts = spark.createDataFrame([(10, [23, 2, 1], None)],
                                  "jobpost_id bigint, stack_ids array<bigint>, deleted_dtm timestamp_ntz")
    assert recommend.stack_matches(posts, members).collect()[0]["n"] == 2


def test_liked_keyword_overlap_example(spark):
    # Liked posts {new grad, IT} and {new grad, QA}; a post {new grad, contract,
    # high school} overlaps the liked-keyword profile in one code.
    posts = spark.createDataFrame(
        [(1, [7001, 9001], None), (2, [7001, 10009], None), (3, [7001, 5002, 8001], None)],
        "jobpost_id bigint, keyword_codes array<bigint>, deleted_dtm timestamp_ntz")
    likes = spark.createDataFrame([(5, 1), (5, 2)], "user_id bigint, jobpost_id bigint")
    got = {r["jobpost_id"]: r["n"] for r in recommend.keyword_matches(posts, likes).collect()}
    assert got[3] == 1


def test_norm_is_null_for_an_empty_range(spark):
    df = spark.createDataFrame([(1.0, 1.0, 1.0)], "x double, lo double, hi double")
    assert df.select(recommend.norm(F.col("x"), F.col("lo"), F.col("hi"))).first()[0] is None


def test_each_branch_has_its_own_member(spark, sf001):
    from hirelake.sources.tables import Tables
    t = Tables(spark, sf001)
    picked = {recommend.branch_member(t.postings, t.members, t.member_likes, l, s, k)
              for l in (False, True) for s in (False, True) for k in (False, True)}
    assert None not in picked and len(picked) == 8


def test_scores_and_terms_stay_within_their_weights(spark, sf001):
    limits = {"dist_term": 0.4, "stack_term": 0.5, "keyword_term": 0.3, "salary_term": 0.1,
              "company_term": 0.05, "score": 1.35}
    terms = recommend.score_breakdown(spark, sf001)
    bounds = terms.agg(*[F.min(c).alias(f"{c}_lo") for c in limits],
                       *[F.max(c).alias(f"{c}_hi") for c in limits]).first()
    for c, hi in limits.items():
        assert bounds[f"{c}_lo"] >= 0.0 and bounds[f"{c}_hi"] <= hi + 1e-12
    everyone = recommend.recommend_all(spark, sf001).agg(F.min("score"), F.max("score")).first()
    assert everyone[0] >= 0.0 and everyone[1] <= 1.35 + 1e-12


def test_page_filters_do_not_change_scores(spark, sf001):
    page = {r["jobpost_id"]: r["score"] for r in recommend.recommend_user(spark, sf001).collect()}
    unfiltered = {r["jobpost_id"]: r["score"] for r in recommend.score_breakdown(spark, sf001).collect()}
    assert page and all(abs(unfiltered[p] - s) < 1e-12 for p, s in page.items())


@pytest.mark.parametrize("only,keeps", [
    ({"stacks": ["Java"]}, lambda r: "Java" in r["stacks"]),
    ({"codes": [7001]}, lambda r: 7001 in r["keyword_codes"]),
    ({"address_upper": "서울"}, lambda r: r["address_upper"] == "서울"),
    ({"equals": {"original_site_name": "site_a"}}, lambda r: r["original_site_name"] == "site_a"),
    ({"search": "java"}, lambda r: "java" in r["text"].lower()),
    ({"search": "java", "address_upper": "서울", "stacks": ["Java"]},
     lambda r: "java" in r["text"].lower() and r["address_upper"] == "서울" and "Java" in r["stacks"]),
], ids=["stacks", "codes", "region", "site", "search", "all"])
def test_recommendations_narrowed_as_a_listing(spark, sf001, only, keeps):
    everything = recommend.recommend_user(spark, sf001, limit=1 << 20)
    posts = spark.read.parquet(f"{sf001}/postings.parquet").select(
        "jobpost_id", "address_upper", "address_lower", "original_site_name", "content", "keyword_codes")
    names = (spark.read.parquet(f"{sf001}/tag_terms.parquet").filter("kind = 'keyword'")
             .select(F.col("term_code").alias("code"), "name"))
    keywords = (posts.select("jobpost_id", F.explode("keyword_codes").alias("code")).join(names, "code")
                .groupBy("jobpost_id").agg(F.concat_ws(" ", F.collect_list("name")).alias("keywords")))
    rows = (everything.join(posts.drop("keyword_codes"), "jobpost_id").join(keywords, "jobpost_id", "left")
            .withColumn("text", F.concat_ws("\n", "company_name", "title", "content", "address_upper", "address_lower",
                                            "keywords", F.array_join("stacks", " "))))
    want = {r["jobpost_id"]: r["score"] for r in rows.collect() if keeps(r)}
    got = recommend.recommend_user(spark, sf001, limit=1 << 20, only=ListingQuery(**only)).collect()
    assert want and {r["jobpost_id"]: r["score"] for r in got} == want
    assert {r["total_count"] for r in got} == {len(want)}


def test_digest_skips_liked_posts_and_goes_further_down_the_list(spark):
    # The posts' only keyword is unknown, so liking them leaves a member without a profile.
    posts = spark.createDataFrame(
        [(i, 1, f"post {i}", [], [None], None, None, 1000 - i, "2024-06-30 12:00:00", f"2024-07-{i + 1:02} 00:00:00", None)
         for i in range(1, 10)],
        "jobpost_id bigint, company_id bigint, title string, stack_ids array<bigint>, keyword_codes array<bigint>, longitude double, "
        "latitude double, salary bigint, updated_dtm string, deadline_dtm string, deleted_dtm timestamp_ntz")
    posts = posts.withColumns({c: F.col(c).cast("timestamp_ntz") for c in ("updated_dtm", "deadline_dtm")})
    firms = spark.createDataFrame([(1, 50)], "company_id bigint, avg_salary bigint")
    members = spark.createDataFrame([(1, [], None, None), (2, [], None, None)],
                                    "user_id bigint, stack_ids array<bigint>, longitude double, latitude double")
    likes = spark.createDataFrame([(1, 1), (1, 3), (1, 8), (1, 3), (7, 2)], "user_id bigint, jobpost_id bigint")
    got = collections.defaultdict(list)
    for r in recommend.member_digest_frames(posts, firms, members, likes).orderBy("user_id", "section", "position").collect():
        got[r.user_id, r.section].append(r.jobpost_id)
    assert got == {(1, "closing"): [1, 3], (1, "new"): [2, 4, 5, 6, 7], (2, "new"): [1, 2, 3, 4, 5]}
