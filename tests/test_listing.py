"""Listings against their reference SQL on the sf0.01 sample."""

import pytest

from hirelake.operators import listing
from tests.compare import assert_same

CASES = [
    (listing.fresh_posts, listing.FRESH_LIVE_POSTS_SQL),
    (listing.open_posts, listing.OPEN_LIVE_POSTS_SQL),
    (listing.list_recent, listing.OPEN_POSTS_NEWEST_SQL),
    (listing.list_popular, listing.OPEN_POSTS_MOST_LIKED_SQL),
    (listing.list_ending, listing.OPEN_POSTS_CLOSING_FIRST_SQL),
    (listing.list_ending_desc, listing.FRESH_POSTS_LATEST_DEADLINE_SQL),
    (listing.list_default, listing.FRESH_POSTS_NEWEST_SQL),
    (listing.list_page_2, listing.OPEN_POSTS_SECOND_PAGE_SQL),
    (listing.search_posts, listing.FRESH_POSTS_MATCHING_SPRING_SEOUL_SQL),
    (listing.filter_stacks_all, listing.OPEN_POSTS_WITH_JAVA_AND_SPRING_SQL),
    (listing.filter_keywords_all, listing.OPEN_POSTS_WITH_CODES_7001_9001_SQL),
    (listing.filter_address, listing.OPEN_POSTS_IN_SEOUL_GARAMGU_SQL),
    (listing.list_with_liked_flag, listing.OPEN_POSTS_LIKED_BY_FIRST_LIKER_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_listing_matches_sql(spark, sf001, duck, query, sql):
    assert_same(query(spark, sf001), duck, sql)


def test_search_words_split_on_runs_of_spaces():
    assert listing.search_words("  spring   서울 ") == ["spring", "서울"]


def test_substring_match_finds_longer_names_and_codes(spark):
    from hirelake.operators.listing import ListingQuery, listing_frames
    from hirelake.sources.dictionary import TagDictionary, Term
    import datetime as dt
    d = TagDictionary([Term(1, "stack", "Java", ("Java",), (), "BE", None, 1),
                       Term(2, "stack", "JavaScript", ("JavaScript",), (), "FE", None, 2)])
    open_at = dt.datetime(2024, 9, 1)
    posts = spark.createDataFrame(
        [(10, 1, "a", [1], [1000], open_at, open_at), (11, 1, "b", [2], [10001], open_at, open_at),
         (12, 1, "c", [], [7], open_at, open_at)],
        "jobpost_id bigint, company_id bigint, title string, stack_ids array<bigint>, keyword_codes array<bigint>, "
        "deadline_dtm timestamp_ntz, updated_dtm timestamp_ntz").selectExpr(
        "*", "CAST(NULL AS INT) AS salary", "CAST(NULL AS BIGINT) AS views", "CAST(NULL AS TIMESTAMP_NTZ) AS deleted_dtm")
    firms = spark.createDataFrame([(1, "co")], "company_id bigint, company_name string")
    likes = spark.createDataFrame([], "user_id bigint, jobpost_id bigint")

    def ids(**kw):
        return sorted(r["jobpost_id"] for r in listing_frames(posts, firms, likes, d, ListingQuery(**kw)).collect())
    assert ids(stacks=["Java"]) == [10]
    assert ids(stacks=["java"], match="substring") == [10, 11]
    assert ids(codes=[100]) == []
    assert ids(codes=[100], match="substring") == [10, 11]
