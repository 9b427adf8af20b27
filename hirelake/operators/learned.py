"""Recommendations learned from what members liked and viewed.

Alternating least squares gives every member and post a vector whose product says how
likely the member is to like the post.  Members who have done nothing yet get the most
liked open posts.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hirelake.operators.blocks import Best, compare_in_blocks, groups_of
from hirelake.operators.listing import DEFAULT_AS_OF, is_open, likes_per_post
from hirelake.operators.merge import new_ids, write_table
from hirelake.session import run_dir
from hirelake.sources.tables import Tables, live

#: What a like counts for, in views.
LIKE_WORTH = 8
RANK, ROUNDS, REGULARIZATION, CONFIDENCE = 16, 10, 0.05, 10.0
#: Members whose lists one task builds at most, posts that it takes at a time, and members compared with them at once.
MEMBERS, POSTS, AT_ONCE = 65536, 2048, 256


def signals(members: DataFrame, member_likes: DataFrame, view_log: DataFrame) -> DataFrame:
    """(user_id, jobpost_id, strength): likes, and signed-in views by people, which count less the more there are."""
    views = view_log.filter((F.col("client") != "bot") & F.col("user_id").isNotNull()).groupBy("user_id", "jobpost_id").agg(
        F.log2(F.count_distinct("event_id") + 1.0).alias("strength"))
    likes = member_likes.select("user_id", "jobpost_id").distinct().withColumn("strength", F.lit(float(LIKE_WORTH)))
    return (likes.unionByName(views).join(members.select("user_id"), "user_id", "left_semi")
            .groupBy("user_id", "jobpost_id").agg(F.sum("strength").alias("strength")))


def best_products(users: DataFrame, posts: DataFrame, n_users: int, k: int) -> DataFrame:
    """(user_id, jobpost_id, score): each user's ``k`` posts with the largest products of ``features``.

    Posts with the longest vectors come first.  No product exceeds that of the two lengths, so
    a user is done once the posts to come are too short.  Equal scores go to the smaller id."""
    def vectors(rows):
        found = rows["features"].flatten().to_numpy().reshape(-1, RANK)
        return found, np.linalg.norm(found.astype(np.float64), axis=1) * (1 + 1e-5)

    def compare(own, blocks):
        found, (features, lengths) = Best(own.num_rows, k), vectors(own)
        for posts in blocks:
            ids, (others, longest) = posts["jobpost_id"].to_numpy(), vectors(posts)
            going = np.flatnonzero(lengths * longest.max() >= found.least(0, own.num_rows))
            if not len(going):
                break
            for a in range(0, len(going), AT_ONCE):
                some = going[a:a + AT_ONCE]
                scores = features[some] @ others.T
                row, col = np.nonzero(scores >= np.maximum(found.scores[some, -1:], np.finfo(np.float32).min).astype(np.float32))
                found.add(some[row], ids[col], scores[row, col].astype(np.float64))
        yield found.rows(own["user_id"])

    # Vectors hardly compress, and users are done sooner when all posts come in order, so they aren't packed.
    length = F.aggregate("features", F.lit(0.0), lambda total, x: total + x * x)
    return compare_in_blocks(users, posts.withColumn("length", length), groups_of(users, n_users, MEMBERS), compare,
                             "user_id long, jobpost_id long, score double", (F.desc("length"), "jobpost_id"), POSTS, pack=False)


def learned_recommend_frames(spark: SparkSession, members: DataFrame, member_likes: DataFrame, view_log: DataFrame,
                             posts: DataFrame, k: int = 10, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    known = write_table(spark, signals(members, member_likes, view_log), run_dir(spark, "learned_signals"))
    listed = live(posts).filter(is_open(as_of)).select("jobpost_id")
    # The learner takes 32-bit numbers, so both sides are numbered.
    users = new_ids(known.select("user_id").distinct(), 0, "user_no", ["user_id"])
    items = new_ids(known.select("jobpost_id").distinct(), 0, "post_no", ["jobpost_id"])
    numbered = known.join(users, "user_id").join(items, "jobpost_id").select(
        F.col("user_no").cast("int"), F.col("post_no").cast("int"), F.col("strength").cast("float"))
    n_users = users.count()
    learned = spark.createDataFrame([], "user_id long, jobpost_id long, score double")
    if n_users:
        model = ALS(rank=RANK, maxIter=ROUNDS, regParam=REGULARIZATION, alpha=CONFIDENCE, implicitPrefs=True, seed=1,
                    userCol="user_no", itemCol="post_no", ratingCol="strength").fit(numbered)
        learned = best_products(
            model.userFactors.join(users, F.col("id") == F.col("user_no")).select("user_id", "features"),
            model.itemFactors.join(items, F.col("id") == F.col("post_no")).join(listed, "jobpost_id", "left_semi").select("jobpost_id", "features"),
            n_users, k)
    learned = write_table(spark, learned, run_dir(spark, "learned_lists"))
    popular = (listed.join(likes_per_post(member_likes), "jobpost_id", "left")
               .orderBy(F.desc_nulls_last("likes_count"), "jobpost_id").limit(k).select("jobpost_id").collect())
    nothing = F.array(*[F.lit(r.jobpost_id).cast("long") for r in popular]).cast("array<long>")
    others = members.select("user_id").distinct().join(learned.select("user_id"), "user_id", "left_anti").select(
        "user_id", F.posexplode(nothing).alias("place", "jobpost_id"))
    best = Window.partitionBy("user_id").orderBy(F.desc("score"), "jobpost_id")
    return learned.select("user_id", F.row_number().over(best).alias("rank"), "jobpost_id", "score").unionByName(
        others.select("user_id", (F.col("place") + 1).alias("rank"), "jobpost_id", F.lit(None).cast("double").alias("score")))


def learned_recommend_all(spark: SparkSession, root: str, k: int = 10, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """The ``k`` open posts that each member will most likely like, learned from all members' likes and views.

    ``score`` is null in the lists of members without likes and views: these are the most liked posts."""
    t = Tables(spark, root)
    return learned_recommend_frames(spark, t.members, t.member_likes, t.view_log, t.postings, k, as_of)
