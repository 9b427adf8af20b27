"""Nested documents for detail and profile pages.

Each list inside a document is built independently (keywords and stacks are
projections through the dictionary; likes are aggregated per member first),
so no join multiplies one list by another.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelake.sources.dictionary import TagDictionary
from hirelake.sources.tables import Tables, live


def jobpost_detail_frames(posts: DataFrame, firms: DataFrame, d: TagDictionary) -> DataFrame:
    company = live(firms).select(
        "company_id",
        F.struct(F.col("company_id"), "company_name", "number_employees", "avg_salary",
                 "homepage_url").alias("company"))
    codes = d.known_codes(F.col("keyword_codes"), "keyword")
    ids = d.known_codes(F.col("stack_ids"), "stack")
    kw_name = d.value_map("keyword", "name")
    st_name, st_cat = d.value_map("stack", "name"), d.value_map("stack", "category")
    keywords = F.transform(codes, lambda c: F.struct(
        c.alias("keyword_code"), F.try_element_at(kw_name, c).alias("keyword")))
    stacks = F.transform(ids, lambda s: F.struct(
        s.alias("stack_id"), F.try_element_at(st_name, s).alias("stack"),
        F.try_element_at(st_cat, s).alias("category")))
    return (live(posts)
            .select("jobpost_id", "company_id", "title", "content", "salary", "deadline_dtm", "views",
                    "address_upper", "address_lower",
                    keywords.alias("keywords"), stacks.alias("stacks"))
            .join(company, "company_id", "left")
            .select("jobpost_id", "title", "content", "salary", "deadline_dtm", "views",
                    "address_upper", "address_lower", "company", "keywords", "stacks"))


def jobpost_detail(spark: SparkSession, root: str) -> DataFrame:
    """One document per live post: post fields, company, keywords and stacks."""
    t = Tables(spark, root)
    return jobpost_detail_frames(t.postings, t.firms, TagDictionary.load(t.tag_terms))


def user_profile_doc_frames(members: DataFrame, member_likes: DataFrame, d: TagDictionary) -> DataFrame:
    ids = d.known_codes(F.col("stack_ids"), "stack")
    st_name = d.value_map("stack", "name")
    stacks = F.transform(ids, lambda s: F.struct(s.alias("stack_id"),
                                                  F.try_element_at(st_name, s).alias("stack")))
    likes = member_likes.groupBy("user_id").agg(F.count(F.lit(1)).alias("n_likes"))
    return (members.select("user_id", "email", "nickname", "address_upper", "address_lower",
                           "longitude", "latitude", stacks.alias("stacks"))
            .join(likes, "user_id", "left")
            .withColumn("n_likes", F.coalesce("n_likes", F.lit(0)).cast("bigint")))


def user_profile_doc(spark: SparkSession, root: str) -> DataFrame:
    """One profile document per member with location, stacks and like count."""
    t = Tables(spark, root)
    return user_profile_doc_frames(t.members, t.member_likes, TagDictionary.load(t.tag_terms))


def liked_posts_doc_frames(members: DataFrame, member_likes: DataFrame, posts: DataFrame,
                           firms: DataFrame, d: TagDictionary) -> DataFrame:
    post = (live(posts)
            .select("jobpost_id", "company_id", "title", "deadline_dtm",
                    d.names(F.col("keyword_codes"), "keyword").alias("keywords"))
            .join(firms.select("company_id", "company_name"), "company_id", "left"))
    item = F.struct("jobpost_id", "title", "company_name", "deadline_dtm", "keywords")
    liked = (member_likes.select("user_id", "jobpost_id")
             .join(post, "jobpost_id")
             .groupBy("user_id")
             .agg(F.sort_array(F.collect_list(item)).alias("liked")))
    empty = F.array().cast(liked.schema["liked"].dataType)
    return (members.select("user_id").join(liked, "user_id", "left")
            .select("user_id", F.coalesce("liked", empty).alias("liked")))


def liked_posts_doc(spark: SparkSession, root: str) -> DataFrame:
    """Per member, the live posts they liked with company and keywords nested."""
    t = Tables(spark, root)
    return liked_posts_doc_frames(t.members, t.member_likes, t.postings, t.firms,
                                  TagDictionary.load(t.tag_terms))


def likes_per_post_frames(posts: DataFrame, member_likes: DataFrame) -> DataFrame:
    likes = (member_likes.groupBy("jobpost_id")
             .agg(F.count(F.lit(1)).alias("likes_count"),
                  F.sort_array(F.collect_list("user_id")).alias("likers")))
    return (live(posts).select("jobpost_id").join(likes, "jobpost_id", "left")
            .select("jobpost_id",
                    F.coalesce("likes_count", F.lit(0)).cast("bigint").alias("likes_count"),
                    F.coalesce("likers", F.array().cast("array<bigint>")).alias("likers")))


def likes_per_post(spark: SparkSession, root: str) -> DataFrame:
    """Likes per live post (zero included) and the sorted likers."""
    t = Tables(spark, root)
    return likes_per_post_frames(t.postings, t.member_likes)


def company_lookup_frames(firms: DataFrame, names: DataFrame) -> DataFrame:
    """Firms whose name equals one of ``names.company_name`` exactly (a key-set semi-join)."""
    return (firms.join(names.select("company_name").distinct(), "company_name", "left_semi")
            .select("company_id", "company_name", "deleted_dtm"))


# ---------------------------------------------------------------- reference SQL
# DuckDB SQL stating each document over the stored tables (used by the tests).

POST_DETAIL_DOCUMENTS_SQL = """
WITH live AS (SELECT * FROM postings WHERE deleted_dtm IS NULL),
kw AS (
  SELECT s.jobpost_id, list({'keyword_code': t.term_code, 'keyword': t.name} ORDER BY t.term_code) AS keywords
  FROM (SELECT DISTINCT jobpost_id, unnest(keyword_codes) AS code FROM live) s
  JOIN tag_terms t ON t.kind = 'keyword' AND t.term_code = s.code GROUP BY s.jobpost_id
), st AS (
  SELECT s.jobpost_id,
         list({'stack_id': t.term_code, 'stack': t.name, 'category': t.category} ORDER BY t.term_code) AS stacks
  FROM (SELECT DISTINCT jobpost_id, unnest(stack_ids) AS code FROM live) s
  JOIN tag_terms t ON t.kind = 'stack' AND t.term_code = s.code GROUP BY s.jobpost_id
)
SELECT p.jobpost_id, p.title, p.content, p.salary, p.deadline_dtm, p.views, p.address_upper, p.address_lower,
       CASE WHEN f.company_id IS NOT NULL THEN
         {'company_id': f.company_id, 'company_name': f.company_name, 'number_employees': f.number_employees,
          'avg_salary': f.avg_salary, 'homepage_url': f.homepage_url} END AS company,
       coalesce(kw.keywords, []) AS keywords, coalesce(st.stacks, []) AS stacks
FROM live p
LEFT JOIN (SELECT * FROM firms WHERE deleted_dtm IS NULL) f ON f.company_id = p.company_id
LEFT JOIN kw ON kw.jobpost_id = p.jobpost_id
LEFT JOIN st ON st.jobpost_id = p.jobpost_id
"""

MEMBER_PROFILE_DOCUMENTS_SQL = """
WITH st AS (
  SELECT s.user_id, list({'stack_id': t.term_code, 'stack': t.name} ORDER BY t.term_code) AS stacks
  FROM (SELECT DISTINCT user_id, unnest(stack_ids) AS code FROM members) s
  JOIN tag_terms t ON t.kind = 'stack' AND t.term_code = s.code GROUP BY s.user_id
), lk AS (SELECT user_id, count(*) AS n FROM member_likes GROUP BY user_id)
SELECT m.user_id, m.email, m.nickname, m.address_upper, m.address_lower, m.longitude, m.latitude,
       coalesce(st.stacks, []) AS stacks, coalesce(lk.n, 0) AS n_likes
FROM members m LEFT JOIN st ON st.user_id = m.user_id LEFT JOIN lk ON lk.user_id = m.user_id
"""

LIKED_POST_DOCUMENTS_SQL = """
WITH kw AS (
  SELECT s.jobpost_id, list(t.name ORDER BY t.term_code) AS keywords
  FROM (SELECT DISTINCT jobpost_id, unnest(keyword_codes) AS code FROM postings WHERE deleted_dtm IS NULL) s
  JOIN tag_terms t ON t.kind = 'keyword' AND t.term_code = s.code GROUP BY s.jobpost_id
), items AS (
  SELECT l.user_id, list({'jobpost_id': p.jobpost_id, 'title': p.title, 'company_name': f.company_name,
                          'deadline_dtm': p.deadline_dtm, 'keywords': coalesce(kw.keywords, [])}
                         ORDER BY p.jobpost_id) AS liked
  FROM member_likes l
  JOIN postings p ON p.jobpost_id = l.jobpost_id AND p.deleted_dtm IS NULL
  LEFT JOIN firms f ON f.company_id = p.company_id
  LEFT JOIN kw ON kw.jobpost_id = p.jobpost_id
  GROUP BY l.user_id
)
SELECT m.user_id, coalesce(items.liked, []) AS liked FROM members m LEFT JOIN items ON items.user_id = m.user_id
"""

LIKES_PER_LIVE_POST_SQL = """
SELECT p.jobpost_id, count(l.user_id) AS likes_count,
       coalesce(list(l.user_id ORDER BY l.user_id) FILTER (WHERE l.user_id IS NOT NULL), []) AS likers
FROM postings p LEFT JOIN member_likes l ON l.jobpost_id = p.jobpost_id
WHERE p.deleted_dtm IS NULL GROUP BY p.jobpost_id
"""
