"""Facets and documents against their reference SQL on the sf0.01 sample."""

import pytest
from pyspark.sql import functions as F

from hirelake.operators import documents, facets
from hirelake.sources.tables import Tables
from tests.compare import assert_same

CASES = [
    (facets.facet_address_upper, facets.FRESH_UPPER_REGIONS_SQL),
    (facets.facet_address_lower, facets.FRESH_REGION_PAIRS_SQL),
    (facets.facet_stacks, facets.FRESH_STACK_POST_COUNTS_SQL),
    (facets.facet_keywords, facets.FRESH_KEYWORD_POST_COUNTS_SQL),
    (facets.facet_stacks_by_category, facets.STACK_NAMES_BY_CATEGORY_SQL),
    (facets.facet_typeahead, facets.TERMS_CONTAINING_SC_SQL),
    (facets.stack_dictionary, facets.STACK_DICTIONARY_SQL),
    (facets.tag_counts, facets.LIVE_POSTS_PER_TERM_SQL),
    (facets.post_stacks, facets.POST_STACK_LISTS_SQL),
    (facets.post_keywords, facets.POST_KEYWORD_LISTS_SQL),
    (documents.jobpost_detail, documents.POST_DETAIL_DOCUMENTS_SQL),
    (documents.user_profile_doc, documents.MEMBER_PROFILE_DOCUMENTS_SQL),
    (documents.liked_posts_doc, documents.LIKED_POST_DOCUMENTS_SQL),
    (documents.likes_per_post, documents.LIKES_PER_LIVE_POST_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_sql(spark, sf001, duck, query, sql):
    assert_same(query(spark, sf001), duck, sql)


def test_company_lookup_is_an_exact_key_set_match(spark, sf001, duck):
    # Every stored name is looked up, plus variants that must not match:
    # padded with a blank and with Latin letters upper-cased.
    firms = Tables(spark, sf001).firms
    names = (firms.select("company_name")
             .unionByName(firms.select(F.concat("company_name", F.lit(" ")).alias("company_name")))
             .unionByName(firms.select(F.upper("company_name").alias("company_name")))
             .filter(F.col("company_name").isNotNull()))
    assert_same(documents.company_lookup_frames(firms, names), duck,
                "SELECT company_id, company_name, deleted_dtm FROM firms")
