"""Materialised front page: the top posts of each sort, refreshed at most daily.

The page shows carousels of four posts for the recent, ending and popular
sorts.  Computing it is three top-k queries over the open posts; serving
reads the written snapshot, which is rebuilt only when it is older than the
time-to-live.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hirelake.operators.listing import DEFAULT_AS_OF, is_open, likes_per_post
from hirelake.session import run_dir
from hirelake.sources import store
from hirelake.sources.tables import Tables, live

TOP = 12
PER_SLIDE = 4
TTL = timedelta(hours=24)
SORTS = ("recent", "ending", "popular")


def sort_order(sort: str) -> list:
    if sort == "recent":
        return [F.col("updated_dtm").desc()]
    if sort == "ending":
        return [F.col("deadline_dtm").asc()]
    return [F.col("likes_count").desc(), F.col("views").desc_nulls_last()]


def front_page_frames(posts: DataFrame, firms: DataFrame, member_likes: DataFrame, as_of: str) -> DataFrame:
    open_posts = (live(posts).filter(is_open(as_of))
                  .select("jobpost_id", "company_id", "title", "updated_dtm", "deadline_dtm", "views"))
    with_likes = (open_posts.join(likes_per_post(member_likes), "jobpost_id", "left")
                  .withColumn("likes_count", F.coalesce("likes_count", F.lit(0))))
    out = None
    for sort in SORTS:
        order = sort_order(sort)
        src = with_likes if sort == "popular" else open_posts
        keys = [*order, F.col("jobpost_id").asc()]
        # A top-k (TakeOrderedAndProject); the ranking window then sees 12 rows.
        top = src.orderBy(*keys).limit(TOP)
        ranked = top.select(F.lit(sort).alias("sort"),
                            F.row_number().over(Window.orderBy(*keys)).cast("int").alias("rank"),
                            "jobpost_id", "company_id", "title")
        out = ranked if out is None else out.unionByName(ranked)
    return (out.join(firms.select("company_id", "company_name"), "company_id", "left")
            .select("sort", "rank", "jobpost_id", "title", "company_name",
                    (F.floor((F.col("rank") - 1) / PER_SLIDE) + 1).cast("int").alias("slide"),
                    F.lit(as_of).cast("timestamp_ntz").alias("generated_at")))


def front_page_snapshot(spark: SparkSession, root: str, snapshot_dir: str | None = None,
                        as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """The front-page snapshot as of ``as_of``; rebuilt only when older than 24 hours."""
    snapshot_dir = snapshot_dir or run_dir(spark, "front_page")
    current = store.latest(spark, snapshot_dir)
    now = datetime.fromisoformat(as_of)
    if current is not None:
        generated = current.agg(F.max("generated_at")).first()[0]
        if generated is not None and timedelta(0) <= now - generated <= TTL:
            return current
    versions = store.committed_versions(spark, snapshot_dir)
    t = Tables(spark, root)
    return store.write_version(spark, snapshot_dir, (versions[-1] + 1) if versions else 0,
                               lambda prev: front_page_frames(t.postings, t.firms, t.member_likes, as_of))


#: DuckDB SQL of the snapshot content at the default as-of date (used by the tests).
FRONT_PAGE_TOP_TWELVE_SQL = """
WITH open AS (
  SELECT p.jobpost_id, p.company_id, p.title, p.updated_dtm, p.deadline_dtm, p.views,
         (SELECT count(*) FROM member_likes l WHERE l.jobpost_id = p.jobpost_id) AS likes_count
  FROM postings p WHERE p.deleted_dtm IS NULL AND p.deadline_dtm >= TIMESTAMP '2024-07-01 00:00:00'
), ranked AS (
  SELECT 'recent' AS sort, jobpost_id, company_id, title,
         row_number() OVER (ORDER BY updated_dtm DESC, jobpost_id) AS rank FROM open
  UNION ALL
  SELECT 'ending', jobpost_id, company_id, title,
         row_number() OVER (ORDER BY deadline_dtm ASC, jobpost_id) FROM open
  UNION ALL
  SELECT 'popular', jobpost_id, company_id, title,
         row_number() OVER (ORDER BY likes_count DESC, views DESC NULLS LAST, jobpost_id) FROM open
)
SELECT r.sort, CAST(r.rank AS INTEGER) AS rank, r.jobpost_id, r.title, f.company_name,
       CAST(floor((r.rank - 1) / 4) + 1 AS INTEGER) AS slide, TIMESTAMP '2024-07-01 00:00:00' AS generated_at
FROM ranked r LEFT JOIN firms f ON f.company_id = r.company_id
WHERE r.rank <= 12
"""
