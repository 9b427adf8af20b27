"""Checks of the stored tables: broken unique and reference rules, and company names spelled in several ways."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelake.operators import ingest
from hirelake.sources.tables import Tables


def _repeated(rule: str, values: DataFrame) -> DataFrame:
    """Values of the one column that two or more rows share."""
    value = values.columns[0]
    return (values.filter(F.col(value).isNotNull()).groupBy(F.col(value).alias("value")).agg(F.count("*").alias("n_rows"))
            .filter("n_rows > 1").select(F.lit(rule).alias("rule"), "value", "n_rows"))


def _missing(rule: str, ids: DataFrame, known: DataFrame) -> DataFrame:
    """Ids of the one column that ``known`` lacks.  Rows are counted before the join, so it sees each id once."""
    ids = ids.toDF("id").filter("id is not null").groupBy("id").agg(F.count("*").alias("n_rows"))
    return ids.join(known.toDF("id"), "id", "left_anti").select(F.lit(rule).alias("rule"), F.col("id").cast("string").alias("value"), "n_rows")


def integrity_audit(spark: SparkSession, root: str) -> DataFrame:
    """Every value that breaks a unique or reference rule, with the number of rows that hold it.

    Soft-deleted rows count; nulls break no rule; an id repeated in a list counts its row once."""
    t = Tables(spark, root)
    each = lambda table, column: table.select(F.explode(F.array_distinct(column)))
    terms = lambda kind, column: t.tag_terms.filter(F.col("kind") == kind).select(column)
    post_key = F.when(F.col("company_id").isNotNull() & F.col("title").isNotNull(), F.concat_ws(":", "company_id", "title"))
    return reduce(DataFrame.unionByName, [
        _repeated("company_name", t.firms.select("company_name")),
        _repeated("post_key", t.postings.select(post_key.alias("key"))),
        _repeated("email", t.members.select("email")),
        _repeated("stack_name", terms("stack", "name")),
        _repeated("keyword_name", terms("keyword", "name")),
        _missing("post_company", t.postings.select("company_id"), t.firms.select("company_id")),
        _missing("like_user", t.member_likes.select("user_id"), t.members.select("user_id")),
        _missing("like_post", t.member_likes.select("jobpost_id"), t.postings.select("jobpost_id")),
        _missing("post_stack", each(t.postings, "stack_ids"), terms("stack", "term_code")),
        _missing("member_stack", each(t.members, "stack_ids"), terms("stack", "term_code")),
        _missing("post_keyword", each(t.postings, "keyword_codes"), terms("keyword", "term_code"))])


#: The same check in SQL.
BROKEN_RULES_SQL = """
WITH held AS (
  SELECT 'company_name' AS rule, company_name AS value FROM firms
  UNION ALL SELECT 'post_key', company_id::VARCHAR || ':' || title FROM postings
  UNION ALL SELECT 'email', email FROM members
  UNION ALL SELECT kind || '_name', name FROM tag_terms),
ids AS (
  SELECT 'post_company' AS rule, company_id AS id FROM postings
  UNION ALL SELECT 'like_user', user_id FROM member_likes
  UNION ALL SELECT 'like_post', jobpost_id FROM member_likes
  UNION ALL SELECT 'post_stack', unnest(list_distinct(stack_ids)) FROM postings
  UNION ALL SELECT 'member_stack', unnest(list_distinct(stack_ids)) FROM members
  UNION ALL SELECT 'post_keyword', unnest(list_distinct(keyword_codes)) FROM postings),
known AS (
  SELECT 'post_company' AS rule, company_id AS id FROM firms
  UNION SELECT 'like_user', user_id FROM members
  UNION SELECT 'like_post', jobpost_id FROM postings
  UNION SELECT 'post_stack', term_code FROM tag_terms WHERE kind = 'stack'
  UNION SELECT 'member_stack', term_code FROM tag_terms WHERE kind = 'stack'
  UNION SELECT 'post_keyword', term_code FROM tag_terms WHERE kind = 'keyword')
SELECT rule, value, count(*) AS n_rows FROM held WHERE value IS NOT NULL GROUP BY ALL HAVING count(*) > 1
UNION ALL
SELECT rule, id::VARCHAR, count(*) FROM ids ANTI JOIN known USING (rule, id) WHERE id IS NOT NULL GROUP BY ALL
"""


def company_spellings(spark: SparkSession, root: str) -> DataFrame:
    """Names that differ only in the mark of a stock company, white space or case.

    ``n_unresolved`` counts feed posts under a spelling that no stored company has:
    the post loader sets them aside."""
    t = Tables(spark, root)
    feeds = reduce(DataFrame.unionAll, [frame.select("company_name") for frame in (
        ingest.feed_a_normalize_frames(t.feed_a_raw), ingest.feed_b_normalize_frames(t.feed_b_raw),
        ingest.feed_c_normalize_frames(t.feed_c_raw))])
    stored = t.firms.groupBy("company_name").agg(F.collect_list("company_id").alias("ids"))
    seen = feeds.groupBy("company_name").agg(F.count("*").alias("n"))
    plain = F.regexp_replace(F.replace("company_name", F.lit("(주)"), F.lit("")), r"(?U)\s+", " ")
    names = stored.join(seen, "company_name", "full").filter("company_name is not null").withColumn("name_key", F.lower(F.trim(plain)))
    return (names.filter("name_key <> ''").groupBy("name_key").agg(
        F.array_sort(F.collect_list("company_name")).alias("spellings"),
        F.array_sort(F.flatten(F.collect_list("ids"))).alias("company_ids"),
        F.coalesce(F.sum(F.when(F.col("ids").isNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("n_unresolved"))
        .filter(F.size("spellings") > 1))
