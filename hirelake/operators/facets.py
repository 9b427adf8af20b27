"""Facets and dictionary views that feed the filter pickers.

Per-post tag lists are exploded and counted with partial aggregation, then
joined to the tag dictionary (a small table AQE broadcasts).  Distinct region
values are plain ``distinct`` aggregates over the pruned ``address_*`` columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hirelake.operators.listing import DEFAULT_AS_OF, fresh
from hirelake.sources.dictionary import TagDictionary
from hirelake.sources.tables import Tables, live


def fresh_live_posts(posts: DataFrame, as_of: str) -> DataFrame:
    return live(posts).filter(fresh(as_of))


def facet_address_upper(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Distinct upper regions of fresh live posts, in order."""
    posts = fresh_live_posts(Tables(spark, root).postings, as_of)
    return posts.filter(F.col("address_upper").isNotNull()).select("address_upper").distinct().orderBy("address_upper")


def facet_address_lower(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Distinct (upper, lower) region pairs of fresh live posts, in order."""
    posts = fresh_live_posts(Tables(spark, root).postings, as_of)
    return (posts.filter(F.col("address_upper").isNotNull() & F.col("address_lower").isNotNull())
            .select("address_upper", "address_lower").distinct().orderBy("address_upper", "address_lower"))


def _tag_post_counts(posts: DataFrame, array_col: str) -> DataFrame:
    return (posts.select("jobpost_id", F.explode(F.array_distinct(array_col)).alias("term_code"))
            .filter(F.col("term_code").isNotNull())
            .groupBy("term_code").agg(F.count(F.lit(1)).alias("n_posts")))


def facet_stacks_frames(posts: DataFrame, tag_terms: DataFrame, as_of: str) -> DataFrame:
    counts = _tag_post_counts(fresh_live_posts(posts, as_of), "stack_ids")
    return (tag_terms.filter(F.col("kind") == "stack")
            .join(counts, "term_code")
            .select(F.col("term_code").alias("stack_id"), F.col("name").alias("stack"),
                    "category", "n_posts").orderBy("category", "stack"))


def facet_stacks(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Dictionary stacks carried by fresh live posts, with their post counts, by category and name."""
    t = Tables(spark, root)
    return facet_stacks_frames(t.postings, t.tag_terms, as_of)


def facet_keywords_frames(posts: DataFrame, tag_terms: DataFrame, as_of: str) -> DataFrame:
    counts = _tag_post_counts(fresh_live_posts(posts, as_of), "keyword_codes")
    return (tag_terms.filter(F.col("kind") == "keyword")
            .join(counts, "term_code")
            .select(F.col("term_code").alias("keyword_code"), F.col("name").alias("keyword"), "n_posts")
            .orderBy("keyword"))


def facet_keywords(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Dictionary keywords carried by fresh live posts, with their post counts, by name."""
    t = Tables(spark, root)
    return facet_keywords_frames(t.postings, t.tag_terms, as_of)


def filter_menu(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Every entry of the listing's filter menu that a fresh post has, numbered in display order.

    Entries are sorted without regard to case.  A facet has as many as there are regions
    or dictionary terms, so numbering them in one place is no burden."""
    t = Tables(spark, root)
    posts = fresh_live_posts(t.postings, as_of)
    nothing = F.lit(None).cast("string")
    entry = lambda facet, parent, value: [F.lit(facet).alias("facet"), parent.alias("parent"), value.alias("value")]
    tags = posts.select(F.explode(F.array_distinct(F.concat(
        F.transform(F.coalesce("stack_ids", F.array()), lambda x: F.struct(F.lit("stack").alias("kind"), x.alias("term_code"))),
        F.transform(F.coalesce("keyword_codes", F.array()), lambda x: F.struct(F.lit("keyword").alias("kind"), x.alias("term_code"))))))
        .alias("tag")).distinct().select("tag.*")
    tags = t.tag_terms.select("kind", "term_code", "name", "category").join(tags, ["kind", "term_code"], "left_semi")
    entries = (posts.select(*entry("address_upper", nothing, F.col("address_upper")))
               .union(posts.filter("address_upper is not null").select(*entry("address_lower", F.col("address_upper"), F.col("address_lower"))))
               .union(tags.select("kind", F.when(F.col("kind") == "stack", F.col("category")).alias("parent"), "name"))
               .filter("value is not null").distinct())
    order = Window.partitionBy("facet").orderBy(F.lower("parent"), "parent", F.lower("value"), "value")
    return entries.select("facet", F.row_number().over(order).alias("position"), "parent", "value")


def facet_stacks_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Stack names per category, sorted by code point, for the stack picker."""
    terms = Tables(spark, root).tag_terms
    return (terms.filter((F.col("kind") == "stack") & F.col("category").isNotNull())
            .groupBy("category")
            .agg(F.sort_array(F.collect_list("name")).alias("stacks"),
                 F.count(F.lit(1)).alias("n")))


def facet_typeahead(spark: SparkSession, root: str, q: str = "sc") -> DataFrame:
    """Dictionary entries whose name or an alias contains ``q``, ignoring case."""
    terms = Tables(spark, root).tag_terms
    needle = F.lower(F.lit(q))
    hit = (F.lower("name").contains(needle)
           | F.coalesce(F.exists("aliases", lambda a: F.lower(a).contains(needle)), F.lit(False)))
    return terms.filter(hit).select("kind", "term_code", "name", "category")


def stack_dictionary(spark: SparkSession, root: str) -> DataFrame:
    """The stack dictionary as served to clients."""
    terms = Tables(spark, root).tag_terms
    return terms.filter(F.col("kind") == "stack").select(
        F.col("term_code").alias("stack_id"), F.col("name").alias("stack"), "category",
        F.col("img_url").alias("stack_img_url"), "aliases")


def tag_counts_frames(posts: DataFrame, tag_terms: DataFrame) -> DataFrame:
    posts = live(posts)
    counts = (_tag_post_counts(posts, "stack_ids").withColumn("kind", F.lit("stack"))
              .unionByName(_tag_post_counts(posts, "keyword_codes").withColumn("kind", F.lit("keyword"))))
    return (tag_terms.select("kind", "term_code", "name")
            .join(counts, ["kind", "term_code"], "left")
            .select("kind", "term_code", "name", F.coalesce("n_posts", F.lit(0)).cast("bigint").alias("n_posts")))


def tag_counts(spark: SparkSession, root: str) -> DataFrame:
    """Live posts per dictionary entry, from the posts' stored tag lists."""
    t = Tables(spark, root)
    return tag_counts_frames(t.postings, t.tag_terms)


def post_stacks_frames(posts: DataFrame, d: TagDictionary) -> DataFrame:
    ids = d.known_codes(F.col("stack_ids"), "stack")
    return (live(posts).select("jobpost_id", ids.alias("stack_ids"))
            .filter(F.size("stack_ids") > 0)
            .select("jobpost_id", "stack_ids",
                    d.lookup(F.col("stack_ids"), "stack", "name").alias("stacks"),
                    d.lookup(F.col("stack_ids"), "stack", "img_url").alias("stack_img_urls")))


def post_stacks(spark: SparkSession, root: str) -> DataFrame:
    """Per live post: aligned stack id, name and image lists in id order."""
    t = Tables(spark, root)
    return post_stacks_frames(t.postings, TagDictionary.load(t.tag_terms))


def post_keywords_frames(posts: DataFrame, d: TagDictionary) -> DataFrame:
    codes = d.known_codes(F.col("keyword_codes"), "keyword")
    return (live(posts).select("jobpost_id", codes.alias("keyword_codes"))
            .filter(F.size("keyword_codes") > 0)
            .select("jobpost_id", "keyword_codes",
                    d.lookup(F.col("keyword_codes"), "keyword", "name").alias("keywords")))


def post_keywords(spark: SparkSession, root: str) -> DataFrame:
    """Per live post: aligned keyword code and name lists in code order."""
    t = Tables(spark, root)
    return post_keywords_frames(t.postings, TagDictionary.load(t.tag_terms))


# ---------------------------------------------------------------- reference SQL
# DuckDB SQL stating each facet over the stored tables (used by the tests).

_FRESH_LIVE = ("SELECT * FROM postings WHERE deleted_dtm IS NULL "
               "AND updated_dtm > TIMESTAMP '2024-07-01 00:00:00' - INTERVAL 1 DAY")

FRESH_UPPER_REGIONS_SQL = f"SELECT DISTINCT address_upper FROM ({_FRESH_LIVE}) WHERE address_upper IS NOT NULL"

FRESH_REGION_PAIRS_SQL = f"""
SELECT DISTINCT address_upper, address_lower FROM ({_FRESH_LIVE})
WHERE address_upper IS NOT NULL AND address_lower IS NOT NULL
"""

FRESH_STACK_POST_COUNTS_SQL = f"""
SELECT t.term_code AS stack_id, t.name AS stack, t.category, count(DISTINCT p.jobpost_id) AS n_posts
FROM (SELECT jobpost_id, unnest(stack_ids) AS code FROM ({_FRESH_LIVE})) p
JOIN tag_terms t ON t.kind = 'stack' AND t.term_code = p.code
GROUP BY t.term_code, t.name, t.category
"""

FRESH_KEYWORD_POST_COUNTS_SQL = f"""
SELECT t.term_code AS keyword_code, t.name AS keyword, count(DISTINCT p.jobpost_id) AS n_posts
FROM (SELECT jobpost_id, unnest(keyword_codes) AS code FROM ({_FRESH_LIVE})) p
JOIN tag_terms t ON t.kind = 'keyword' AND t.term_code = p.code
GROUP BY t.term_code, t.name
"""

STACK_NAMES_BY_CATEGORY_SQL = """
SELECT category, list_sort(list(name)) AS stacks, count(*) AS n
FROM tag_terms WHERE kind = 'stack' AND category IS NOT NULL GROUP BY category
"""

TERMS_CONTAINING_SC_SQL = """
SELECT kind, term_code, name, category FROM tag_terms
WHERE contains(lower(name), 'sc') OR len(list_filter(aliases, lambda a: contains(lower(a), 'sc'))) > 0
"""

STACK_DICTIONARY_SQL = """
SELECT term_code AS stack_id, name AS stack, category, img_url AS stack_img_url, aliases
FROM tag_terms WHERE kind = 'stack'
"""

LIVE_POSTS_PER_TERM_SQL = """
WITH live AS (SELECT * FROM postings WHERE deleted_dtm IS NULL),
c AS (
  SELECT 'stack' AS kind, code, count(DISTINCT jobpost_id) AS n
  FROM (SELECT jobpost_id, unnest(stack_ids) AS code FROM live) GROUP BY code
  UNION ALL
  SELECT 'keyword', code, count(DISTINCT jobpost_id)
  FROM (SELECT jobpost_id, unnest(keyword_codes) AS code FROM live) GROUP BY code
)
SELECT t.kind, t.term_code, t.name, coalesce(c.n, 0) AS n_posts
FROM tag_terms t LEFT JOIN c ON c.kind = t.kind AND c.code = t.term_code
"""

POST_STACK_LISTS_SQL = """
SELECT s.jobpost_id, list(t.term_code ORDER BY t.term_code) AS stack_ids,
       list(t.name ORDER BY t.term_code) AS stacks, list(t.img_url ORDER BY t.term_code) AS stack_img_urls
FROM (SELECT DISTINCT jobpost_id, unnest(stack_ids) AS code FROM postings WHERE deleted_dtm IS NULL) s
JOIN tag_terms t ON t.kind = 'stack' AND t.term_code = s.code
GROUP BY s.jobpost_id
"""

POST_KEYWORD_LISTS_SQL = """
SELECT s.jobpost_id, list(t.term_code ORDER BY t.term_code) AS keyword_codes,
       list(t.name ORDER BY t.term_code) AS keywords
FROM (SELECT DISTINCT jobpost_id, unnest(keyword_codes) AS code FROM postings WHERE deleted_dtm IS NULL) s
JOIN tag_terms t ON t.kind = 'keyword' AND t.term_code = s.code
GROUP BY s.jobpost_id
"""

#: The filter menu on 1 July 2024.
FILTER_MENU_SQL = """
WITH fresh AS (SELECT * FROM postings WHERE deleted_dtm IS NULL AND updated_dtm > TIMESTAMP '2024-06-30'),
entries AS (
  SELECT 'address_upper' AS facet, NULL AS parent, address_upper AS value FROM fresh
  UNION SELECT 'address_lower', address_upper, address_lower FROM fresh WHERE address_upper IS NOT NULL
  UNION SELECT 'stack', category, name FROM tag_terms WHERE kind = 'stack' AND term_code IN (SELECT unnest(stack_ids) FROM fresh)
  UNION SELECT 'keyword', NULL, name FROM tag_terms WHERE kind = 'keyword' AND term_code IN (SELECT unnest(keyword_codes) FROM fresh))
SELECT facet, row_number() OVER (PARTITION BY facet ORDER BY lower(parent) NULLS FIRST, parent NULLS FIRST, lower(value), value) AS position,
       parent, value
FROM entries WHERE value IS NOT NULL
"""
