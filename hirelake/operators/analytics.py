"""Reports over the post table: company stats, regional salaries, stack demand,
stack co-occurrence, duplicate and conflicting posts, display text.

Every report is a grouped aggregate with map-side partial aggregation; none
sorts or collects a whole table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hirelake.functions.text import display_text
from hirelake.operators.listing import DEFAULT_AS_OF, is_open
from hirelake.sources.tables import Tables, live

URGENT_PREFIX = "[긴급] "
MIN_PAIR_SUPPORT = 5


def _salaried(c: Column) -> Column:
    return F.when(c.isNotNull() & (c != 0), c)


def company_post_stats_frames(firms: DataFrame, posts: DataFrame, member_likes: DataFrame,
                              as_of: str) -> DataFrame:
    likes = member_likes.groupBy("jobpost_id").agg(F.count(F.lit(1)).alias("likes"))
    per_company = (live(posts)
                   .select("jobpost_id", "company_id", "salary", "views", is_open(as_of).alias("open"))
                   .join(likes, "jobpost_id", "left")
                   .groupBy("company_id")
                   .agg(F.count(F.lit(1)).alias("n_posts"),
                        F.count(F.when(F.col("open"), 1)).alias("n_open"),
                        F.avg(_salaried(F.col("salary"))).alias("avg_salary_posted"),
                        F.sum(F.coalesce("views", F.lit(0))).alias("total_views"),
                        F.sum(F.coalesce("likes", F.lit(0))).alias("total_likes")))
    return (live(firms).select("company_id", "company_name")
            .join(per_company, "company_id", "left")
            .select("company_id", "company_name",
                    F.coalesce("n_posts", F.lit(0)).cast("bigint").alias("n_posts"),
                    F.coalesce("n_open", F.lit(0)).cast("bigint").alias("n_open"),
                    F.col("avg_salary_posted").cast("double"),
                    F.coalesce("total_views", F.lit(0)).cast("bigint").alias("total_views"),
                    F.coalesce("total_likes", F.lit(0)).cast("bigint").alias("total_likes")))


def company_post_stats(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Per live company: post counts, posted salary mean, total views and likes."""
    t = Tables(spark, root)
    return company_post_stats_frames(t.firms, t.postings, t.member_likes, as_of)


def region_salary_summary_frames(posts: DataFrame) -> DataFrame:
    sal = _salaried(F.col("salary"))
    rolled = (live(posts).select("address_upper", "address_lower", sal.alias("sal"))
              .rollup("address_upper", "address_lower")
              .agg(F.grouping_id().alias("gid"),
                   F.count(F.lit(1)).alias("n_posts"),
                   F.count("sal").alias("n_salaried"),
                   F.min("sal").alias("min_salary"),
                   F.max("sal").alias("max_salary"),
                   F.avg("sal").alias("avg_salary")))
    return (rolled.filter(F.col("gid") < 3)
            .select("address_upper", "address_lower", (F.col("gid") == 1).alias("is_total"),
                    "n_posts", "n_salaried", F.col("min_salary").cast("int"),
                    F.col("max_salary").cast("int"), F.col("avg_salary").cast("double")))


def region_salary_summary(spark: SparkSession, root: str) -> DataFrame:
    """Salary statistics of live posts per (upper, lower) region plus per-upper totals."""
    return region_salary_summary_frames(Tables(spark, root).postings)


def stack_demand_weekly_frames(posts: DataFrame, tag_terms: DataFrame) -> DataFrame:
    weekly = live(posts).select(
        "jobpost_id", "stack_ids",
        F.to_date(F.date_trunc("week", F.col("created_dtm"))).alias("week"))
    per_week = weekly.groupBy("week").agg(F.count(F.lit(1)).alias("n_week"))
    stacks = tag_terms.filter(F.col("kind") == "stack").select(
        F.col("term_code").alias("stack_id"), F.col("name").alias("stack"))
    per_stack = (weekly.select("week", F.explode(F.array_distinct("stack_ids")).alias("stack_id"))
                 .join(stacks, "stack_id")
                 .groupBy("stack_id", "stack", "week").agg(F.count(F.lit(1)).alias("n_posts")))
    return (per_stack.join(per_week, "week")
            .select("stack_id", "stack", "week", "n_posts",
                    (F.col("n_posts") / F.col("n_week")).alias("share")))


def stack_demand_weekly(spark: SparkSession, root: str) -> DataFrame:
    """Newly created live posts per stack per week (Monday) and their share of the week."""
    t = Tables(spark, root)
    return stack_demand_weekly_frames(t.postings, t.tag_terms)


def stack_cooccurrence_frames(posts: DataFrame, min_support: int = MIN_PAIR_SUPPORT) -> DataFrame:
    """Stack pairs on the same post.  Pairs are generated inside each post's own
    (short) stack list, then counted with partial aggregation."""
    p = live(posts).select("jobpost_id", F.array_sort(F.array_distinct(
        F.filter("stack_ids", lambda x: x.isNotNull()))).alias("s"))
    n_total = F.lit(live(posts).count()).cast("double")
    singles = (p.select(F.explode("s").alias("stack_id"))
               .groupBy("stack_id").agg(F.count(F.lit(1)).alias("n")))
    pairs = (p.select("s", F.posexplode("s").alias("i", "stack_a"))
             .select("stack_a", F.explode(F.slice("s", F.col("i") + 2, F.size("s"))).alias("stack_b"))
             .groupBy("stack_a", "stack_b").agg(F.count(F.lit(1)).alias("n_both"))
             .filter(F.col("n_both") >= min_support))
    a = singles.select(F.col("stack_id").alias("stack_a"), F.col("n").alias("n_a"))
    b = singles.select(F.col("stack_id").alias("stack_b"), F.col("n").alias("n_b"))
    return (pairs.join(a, "stack_a").join(b, "stack_b")
            .select("stack_a", "stack_b", "n_both", "n_a", "n_b",
                    (F.col("n_both") * n_total / (F.col("n_a") * F.col("n_b"))).alias("lift")))


def stack_cooccurrence(spark: SparkSession, root: str) -> DataFrame:
    """Stack pairs appearing together on at least five live posts, with lift."""
    return stack_cooccurrence_frames(Tables(spark, root).postings)


def title_key(title: Column, drop_urgent: bool, fold_case: bool) -> Column:
    k = F.regexp_replace(title, r"^\s+|\s+$", "")
    if drop_urgent:
        k = F.when(k.startswith(URGENT_PREFIX), k.substr(len(URGENT_PREFIX) + 1, 1 << 30)).otherwise(k)
    return F.lower(k) if fold_case else k


def cross_site_duplicates_frames(posts: DataFrame) -> DataFrame:
    return (live(posts)
            .select("company_id", title_key(F.col("title"), True, True).alias("title_key"),
                    "original_site_name", "jobpost_id")
            .groupBy("company_id", "title_key")
            .agg(F.sort_array(F.collect_set("original_site_name")).alias("sites"),
                 F.sort_array(F.collect_list("jobpost_id")).alias("jobpost_ids"))
            .filter(F.size("sites") >= 2))


def cross_site_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Groups of live posts that look like one job published on several sites."""
    return cross_site_duplicates_frames(Tables(spark, root).postings)


def posting_key_conflicts_frames(posts: DataFrame) -> DataFrame:
    return (live(posts)
            .select("company_id", title_key(F.col("title"), False, False).alias("title_key"), "jobpost_id")
            .groupBy("company_id", "title_key")
            .agg(F.count(F.lit(1)).alias("n_posts"),
                 F.sort_array(F.collect_list("jobpost_id")).alias("jobpost_ids"))
            .filter(F.col("n_posts") >= 2))


def posting_key_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Live posts sharing (company, trimmed title): violations of the natural key."""
    return posting_key_conflicts_frames(Tables(spark, root).postings)


def content_flatten_frames(posts: DataFrame) -> DataFrame:
    text = display_text(F.col("content"))
    return posts.select("jobpost_id", text.alias("display_text"),
                        F.coalesce(F.char_length(text), F.lit(0)).cast("int").alias("n_chars"))


def content_flatten(spark: SparkSession, root: str) -> DataFrame:
    """Display text of every stored post body (deleted posts included)."""
    return content_flatten_frames(Tables(spark, root).postings)


def company_hiring_trend_frames(posts: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Per (company, week of creation): new live posts, how many of them are
    still open, and the company's running total of live posts created.

    The running total is a window per company over its weeks, whose number is
    bounded by the time span, not by the number of posts.
    """
    weekly = (live(posts)
              .select("company_id", F.to_date(F.date_trunc("week", F.col("created_dtm"))).alias("week"),
                      is_open(as_of).alias("open"))
              .groupBy("company_id", "week")
              .agg(F.count(F.lit(1)).alias("new_posts"),
                   F.count(F.when(F.col("open"), 1)).alias("still_open")))
    upto = Window.partitionBy("company_id").orderBy("week").rowsBetween(Window.unboundedPreceding, 0)
    return weekly.select("company_id", "week", "new_posts", "still_open",
                         F.sum("new_posts").over(upto).cast("bigint").alias("posts_to_date"))


def company_hiring_trend(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Weekly new live posts per company, with open counts and a running total."""
    return company_hiring_trend_frames(Tables(spark, root).postings, as_of)


# ---------------------------------------------------------------- reference SQL
# DuckDB SQL stating each report over the stored tables (used by the tests).

COMPANY_POST_STATS_SQL = """
WITH live AS (SELECT * FROM postings WHERE deleted_dtm IS NULL),
lk AS (SELECT jobpost_id, count(*) AS n FROM member_likes GROUP BY jobpost_id),
per AS (
  SELECT p.company_id, count(*) AS n_posts,
         count(*) FILTER (WHERE p.deadline_dtm >= TIMESTAMP '2024-07-01 00:00:00') AS n_open,
         avg(p.salary) FILTER (WHERE p.salary IS NOT NULL AND p.salary <> 0) AS avg_salary_posted,
         sum(coalesce(p.views, 0)) AS total_views, sum(coalesce(lk.n, 0)) AS total_likes
  FROM live p LEFT JOIN lk ON lk.jobpost_id = p.jobpost_id GROUP BY p.company_id
)
SELECT f.company_id, f.company_name, coalesce(n_posts, 0) AS n_posts, coalesce(n_open, 0) AS n_open,
       avg_salary_posted, coalesce(total_views, 0) AS total_views, coalesce(total_likes, 0) AS total_likes
FROM firms f LEFT JOIN per ON per.company_id = f.company_id WHERE f.deleted_dtm IS NULL
"""

REGION_SALARY_SUMMARY_SQL = """
WITH p AS (
  SELECT address_upper, address_lower, CASE WHEN salary IS NOT NULL AND salary <> 0 THEN salary END AS sal
  FROM postings WHERE deleted_dtm IS NULL
)
SELECT address_upper, address_lower, false AS is_total, count(*) AS n_posts, count(sal) AS n_salaried,
       min(sal) AS min_salary, max(sal) AS max_salary, avg(sal) AS avg_salary
FROM p GROUP BY address_upper, address_lower
UNION ALL
SELECT address_upper, NULL, true, count(*), count(sal), min(sal), max(sal), avg(sal)
FROM p GROUP BY address_upper
"""

STACK_DEMAND_WEEKLY_SQL = """
WITH live AS (
  SELECT jobpost_id, stack_ids, CAST(date_trunc('week', created_dtm) AS DATE) AS week
  FROM postings WHERE deleted_dtm IS NULL
), wk AS (SELECT week, count(*) AS n_week FROM live GROUP BY week),
s AS (
  SELECT t.term_code AS stack_id, t.name AS stack, x.week, count(DISTINCT x.jobpost_id) AS n_posts
  FROM (SELECT jobpost_id, week, unnest(stack_ids) AS code FROM live) x
  JOIN tag_terms t ON t.kind = 'stack' AND t.term_code = x.code
  GROUP BY t.term_code, t.name, x.week
)
SELECT s.*, s.n_posts / wk.n_week AS share FROM s JOIN wk ON wk.week = s.week
"""

STACK_PAIRS_WITH_LIFT_SQL = """
WITH live AS (SELECT jobpost_id, list_distinct(stack_ids) AS s FROM postings WHERE deleted_dtm IS NULL),
one AS (SELECT jobpost_id, unnest(s) AS id FROM live),
n AS (SELECT count(*) AS total FROM live),
singles AS (SELECT id, count(*) AS cnt FROM one GROUP BY id),
pairs AS (
  SELECT a.id AS stack_a, b.id AS stack_b, count(*) AS n_both
  FROM one a JOIN one b ON a.jobpost_id = b.jobpost_id AND a.id < b.id
  GROUP BY a.id, b.id HAVING count(*) >= 5
)
SELECT stack_a, stack_b, n_both, sa.cnt AS n_a, sb.cnt AS n_b,
       n_both * (SELECT total FROM n)::DOUBLE / (sa.cnt * sb.cnt) AS lift
FROM pairs JOIN singles sa ON sa.id = stack_a JOIN singles sb ON sb.id = stack_b
"""

CROSS_SITE_DUPLICATES_SQL = """
WITH k AS (
  SELECT company_id, jobpost_id, original_site_name,
         lower(CASE WHEN starts_with(trim(title), '[긴급] ') THEN substr(trim(title), 6) ELSE trim(title) END)
           AS title_key
  FROM postings WHERE deleted_dtm IS NULL
)
SELECT company_id, title_key, list_sort(list_distinct(list(original_site_name))) AS sites,
       list_sort(list(jobpost_id)) AS jobpost_ids
FROM k GROUP BY company_id, title_key HAVING count(DISTINCT original_site_name) >= 2
"""

POSTING_KEY_CONFLICTS_SQL = """
SELECT company_id, trim(title) AS title_key, count(*) AS n_posts, list_sort(list(jobpost_id)) AS jobpost_ids
FROM postings WHERE deleted_dtm IS NULL GROUP BY company_id, trim(title) HAVING count(*) >= 2
"""

DISPLAY_TEXT_SQL = """
SELECT jobpost_id, t AS display_text, CAST(coalesce(length(t), 0) AS INTEGER) AS n_chars
FROM (SELECT jobpost_id,
             replace(replace(replace(replace(content, 'undefined', ''), 'null', ''), chr(13) || chr(10), '<br>'),
                     chr(10), '<br>') AS t
      FROM postings)
"""

COMPANY_HIRING_TREND_SQL = """
WITH w AS (
  SELECT company_id, CAST(date_trunc('week', created_dtm) AS DATE) AS week,
         count(*) AS new_posts,
         count(*) FILTER (WHERE deadline_dtm >= TIMESTAMP '2024-07-01 00:00:00') AS still_open
  FROM postings WHERE deleted_dtm IS NULL GROUP BY 1, 2
)
SELECT company_id, week, new_posts, still_open,
       sum(new_posts) OVER (PARTITION BY company_id ORDER BY week) AS posts_to_date
FROM w
"""
