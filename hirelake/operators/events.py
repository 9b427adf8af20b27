"""Like and view event logs: de-duplication, like state, counters, sessions,
daily activity with a watermark.

The logs are the largest tables and one post can hold a large share of all
views, so every job here avoids grouping a hot key into one task where the
rule allows it:

* duplicates are exact copies, so ``max_by`` / ``count_distinct`` aggregate
  through them without a separate de-duplication shuffle;
* the five-second view rule is sequential per post, but its state always
  resets after five quiet seconds: a post's views are cut into runs at such
  gaps, runs are hash-partitioned, sorted inside each partition and folded as
  a stream of Arrow batches, so a hot post spreads over many tasks and no run
  has to fit in memory;
* the arrival-order watermark is a running maximum over the whole log; it is
  computed per minute of arrival (a small table) and inside each minute, never
  as one window over the entire log.
"""

from __future__ import annotations

from collections import Counter

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hirelake.session import run_dir
from hirelake.sources.tables import Tables

VIEW_EXPIRY_SECONDS = 5
ANONYMOUS_VIEWER = 0
SESSION_GAP = "30 minutes"
WATERMARK_DELAY_SECONDS = 24 * 3600
#: Client values of the view log, in report column order.
CLIENTS = ("web", "ios", "android", "bot")


def viewer(user_id: Column) -> Column:
    """All anonymous views share one viewer slot."""
    return F.coalesce(user_id, F.lit(ANONYMOUS_VIEWER).cast("bigint"))


# ---------------------------------------------------------------- dedupe

def event_dedupe_frames(view_log: DataFrame, like_log: DataFrame) -> DataFrame:
    both = (view_log.select(F.lit("view").alias("log"), "event_id")
            .unionByName(like_log.select(F.lit("like").alias("log"), "event_id")))
    return both.groupBy("log", "event_id").agg(F.count(F.lit(1)).alias("n_copies"))


def event_dedupe(spark: SparkSession, root: str) -> DataFrame:
    """One row per (log, event_id) with the number of stored copies."""
    t = Tables(spark, root)
    return event_dedupe_frames(t.view_log, t.like_log)


# ---------------------------------------------------------------- likes

def like_state_frames(like_log: DataFrame) -> DataFrame:
    """Last event per (user, post) by (ts, event_id): liked = it was an 'add'."""
    last = F.struct("ts", "event_id")
    return (like_log.groupBy("user_id", "jobpost_id")
            .agg(F.max_by("op", last).alias("op"), F.max("ts").alias("last_ts"))
            .select("user_id", "jobpost_id", (F.col("op") == "add").alias("liked"), "last_ts"))


def likes_current(spark: SparkSession, root: str) -> DataFrame:
    """Current like state per (user, post) from the like/unlike log (batch form)."""
    return like_state_frames(Tables(spark, root).like_log)


def apply_like_state(member_likes: DataFrame, state: DataFrame) -> DataFrame:
    """Stored pairs without an event, plus pairs whose last event is an add."""
    pairs = ["user_id", "jobpost_id"]
    untouched = member_likes.select(*pairs).join(state.select(*pairs), pairs, "left_anti")
    added = state.filter(F.col("liked")).select(*pairs)
    return untouched.unionByName(added)


def likes_flush_frames(member_likes: DataFrame, like_log: DataFrame, posts: DataFrame) -> DataFrame:
    likes = apply_like_state(member_likes, like_state_frames(like_log))
    return likes.join(posts.select("jobpost_id"), "jobpost_id", "left_semi").select("user_id", "jobpost_id")


def likes_flush(spark: SparkSession, root: str) -> DataFrame:
    """The likes table after applying the like log (batch form)."""
    t = Tables(spark, root)
    return likes_flush_frames(t.member_likes, t.like_log, t.postings)


def likes_after_unlike_frames(member_likes: DataFrame, like_log: DataFrame) -> DataFrame:
    """Stored likes minus the pairs whose last event is a 'remove' (an anti join
    on the pair key); adds of the log are not applied here."""
    pairs = ["user_id", "jobpost_id"]
    removed = like_state_frames(like_log).filter(~F.col("liked")).select(*pairs)
    return member_likes.select(*pairs).join(removed, pairs, "left_anti").distinct()


def likes_after_unlike(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """The stored likes after applying the un-likes of the like log, written as
    a new likes table (under the shared checkpoint folder unless ``out_dir``)."""
    t = Tables(spark, root)
    path = out_dir or run_dir(spark, "likes_after_unlike")
    likes_after_unlike_frames(t.member_likes, t.like_log).write.parquet(path)
    return spark.read.parquet(path)


def user_liked_ids(spark: SparkSession, root: str, user_id: int | None = None) -> DataFrame:
    """One member's liked posts: stored likes with pending events applied."""
    t = Tables(spark, root)
    if user_id is None:
        user_id = t.like_log.agg(F.min("user_id")).first()[0]
    mine = F.col("user_id") == F.lit(user_id)
    likes = apply_like_state(t.member_likes.filter(mine), like_state_frames(t.like_log.filter(mine)))
    return likes.select("jobpost_id").distinct()


# ---------------------------------------------------------------- views

def view_counts_frames(view_log: DataFrame) -> DataFrame:
    return view_log.groupBy("jobpost_id").agg(F.count_distinct("event_id").alias("views"))


def view_counts(spark: SparkSession, root: str) -> DataFrame:
    """Distinct view events per post (batch form of the running counter)."""
    return view_counts_frames(Tables(spark, root).view_log)


def fold_views(ts_micros, event_ids, viewers, expiry_micros=VIEW_EXPIRY_SECONDS * 1_000_000,
               seen=None, expiry=None):
    """Apply the shared-expiry rule to one post's events; returns (count, seen, expiry).

    Events are taken in (ts, event_id) order.  Before each event the viewer set
    is emptied if ts >= expiry; a view counts when its viewer is not in the set,
    and then adds the viewer and moves the expiry to ts + 5 s.
    """
    seen = set() if seen is None else seen
    counted = 0
    for ts, _, v in sorted(zip(ts_micros, event_ids, viewers)):
        if expiry is not None and ts >= expiry:
            seen.clear()
        if v not in seen:
            counted += 1
            seen.add(v)
            expiry = ts + expiry_micros
    return counted, seen, expiry


def micros(ts: pd.Series) -> list[int]:
    """Wall-clock timestamps (no time zone) as integer microseconds."""
    return ts.to_numpy().astype("datetime64[us]").astype("int64").tolist()


DAY_MICROS = 86_400_000_000


def fold_sorted_partition(batches):
    """Fold views already sorted by (jobpost_id, seg, ts, event_id), batch by batch.

    Each (post, segment) starts from an empty viewer set; state is one
    segment's viewer set and expiry, so memory stays bounded by the viewers of
    one five-second window however many views a post has.  Repeated copies of
    an event sit next to each other and are skipped.  Yields the counted views
    of each post and UTC day found in a batch; a key may come several times.
    """
    key, seen, expiry, last_event = None, set(), None, None
    for pdf in batches:
        counted = Counter()
        ids, segs, evs, vs = (pdf[c].tolist() for c in ("jobpost_id", "seg", "event_id", "viewer"))
        for p_id, seg, ev, v, ts in zip(ids, segs, evs, vs, micros(pdf["ts"])):
            if (p_id, seg) != key:
                key, seen, expiry, last_event = (p_id, seg), set(), None, None
            if ev == last_event:
                continue
            last_event = ev
            if expiry is not None and ts >= expiry:
                seen.clear()
            if v not in seen:
                counted[p_id, ts // DAY_MICROS] += 1
                seen.add(v)
                expiry = ts + VIEW_EXPIRY_SECONDS * 1_000_000
        yield pd.DataFrame([(p, d, n) for (p, d), n in counted.items()],
                           columns=["jobpost_id", "day_no", "counted_views"], dtype="int64")


def fold_slots(batches):
    """Count the views of whole slots of time: (jobpost_id, slot, slot_us, views sorted by time and event).

    Runs of views that come within the expiry of a slot's border may go on in the next
    slot.  They are handed on as ``edges``, whole and uncounted; all others are counted."""
    expiry = VIEW_EXPIRY_SECONDS * 1_000_000
    for pdf in batches:
        out = []
        for post, slot, size, views in pdf.itertuples(index=False):
            views = [(v["us"], v["event_id"], v["viewer"]) for v in views]
            cuts = [0, *(i for i in range(1, len(views)) if views[i][0] - views[i - 1][0] >= expiry), len(views)]
            counted, edges = 0, []
            for a, b in zip(cuts, cuts[1:]):
                run = views[a:b]
                if run[0][0] - slot * size < expiry or (slot + 1) * size - run[-1][0] <= expiry:
                    edges += run
                elif b - a == 1:
                    counted += 1
                else:
                    counted += fold_views(*zip(*run))[0]
            out.append((post, slot, counted, [{"us": us, "event_id": e, "viewer": v} for us, e, v in edges]))
        yield pd.DataFrame(out, columns=["jobpost_id", "slot", "counted_views", "edges"])


def quiet_gap_segments(ev: DataFrame, gap_seconds: int = VIEW_EXPIRY_SECONDS) -> DataFrame:
    """Label each view with ``seg``, the run of its post's views it belongs to;
    runs are separated by gaps of ``gap_seconds`` or more between consecutive views.

    The expiry is never more than five seconds after the previous view, so the
    viewer set is always emptied after such a gap and each run folds on its own
    from an empty state: a post with a large share of all views is spread over
    many independent tasks.  Runs come from per-(post, gap-sized bucket) first
    and last times, since only a bucket's first view can follow a gap, and only
    when the previous bucket ends ``gap_seconds`` before it.  The per-post
    window runs over buckets, whose number is bounded by the time span, never
    over the views.
    """
    gap = gap_seconds * 1_000_000
    timed = (ev.withColumn("us", F.unix_micros(F.col("ts").cast("timestamp")))
             .withColumn("b", F.floor(F.col("us") / gap)))
    buckets = timed.groupBy("jobpost_id", "b").agg(F.min("us").alias("first_us"),
                                                    F.max("us").alias("last_us"))
    before = buckets.select("jobpost_id", (F.col("b") + 1).alias("b"), F.col("last_us").alias("prev_last"))
    starts = (buckets.join(before, ["jobpost_id", "b"], "left")
              .select("jobpost_id", "b",
                      F.when(F.col("prev_last").isNull() | (F.col("first_us") - F.col("prev_last") >= gap),
                             F.col("b")).alias("start")))
    upto = Window.partitionBy("jobpost_id").orderBy("b").rowsBetween(Window.unboundedPreceding, 0)
    runs = starts.select("jobpost_id", "b", F.max("start").over(upto).alias("seg"))
    return timed.join(runs, ["jobpost_id", "b"]).drop("b", "us")


def counted_views(view_log: DataFrame) -> DataFrame:
    """(jobpost_id, day_no, counted_views) under the five-second rule; keys repeat."""
    ev = view_log.select("jobpost_id", "event_id", viewer(F.col("user_id")).alias("viewer"), "ts")
    ordered = (quiet_gap_segments(ev)
               .repartition("jobpost_id", "seg")
               .sortWithinPartitions("jobpost_id", "seg", "ts", "event_id"))
    return ordered.mapInPandas(fold_sorted_partition, "jobpost_id long, day_no long, counted_views long")


def view_dedupe_exact_frames(view_log: DataFrame) -> DataFrame:
    return counted_views(view_log).groupBy("jobpost_id").agg(F.sum("counted_views").alias("counted_views"))


def post_engagement_daily_frames(view_log: DataFrame, like_log: DataFrame) -> DataFrame:
    day = F.to_date("ts").alias("day")
    counted = counted_views(view_log).select(
        "jobpost_id", F.date_from_unix_date(F.col("day_no").cast("int")).alias("day"), "counted_views")
    counted = counted.groupBy("jobpost_id", "day").agg(F.sum("counted_views").alias("views"))
    seen = view_log.groupBy("jobpost_id", day).agg(F.count_distinct("user_id").alias("viewers"))
    op = lambda name: F.count_distinct(F.when(F.col("op") == name, F.col("event_id")))
    likes = (like_log.filter(F.col("op").isin("add", "remove")).groupBy("jobpost_id", day)
             .agg(op("add").alias("like_adds"), op("remove").alias("like_removes")))
    key = ["jobpost_id", "day"]
    count = lambda c: F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
    return (seen.join(counted, key, "left").join(likes, key, "full")
            .select(*key, *map(count, ("views", "viewers", "like_adds", "like_removes")))
            .withColumn("likes_per_view", F.when(F.col("views") > 0, F.col("like_adds") / F.col("views"))))


def post_engagement_daily(spark: SparkSession, root: str) -> DataFrame:
    """Counted views, viewers, like changes and likes per view of each post and day,
    to find posts that are gaining attention."""
    t = Tables(spark, root)
    return post_engagement_daily_frames(t.view_log, t.like_log)


def post_views_by_client_frames(view_log: DataFrame) -> DataFrame:
    """Per (post, UTC day of ts): views by client, bot views apart from human
    ones, and distinct signed-in human viewers.  Exact copies of an event are
    removed by one distinct on the event columns (keyed by event id, so the
    hot post does not concentrate it) before the daily counts."""
    ev = (view_log.select("event_id", "jobpost_id", "user_id", "client", F.to_date("ts").alias("day"))
          .distinct())
    human = F.col("client") != "bot"
    return (ev.groupBy("jobpost_id", "day")
            .agg(*[F.count(F.when(F.col("client") == c, 1)).alias(f"{c}_views") for c in CLIENTS],
                 F.count(F.when(human, 1)).alias("human_views"),
                 F.count(F.when(human & F.col("user_id").isNull(), 1)).alias("anonymous_views"),
                 F.count_distinct(F.when(human, F.col("user_id"))).alias("signed_in_viewers"))
            .select("jobpost_id", "day", *[F.col(f"{c}_views").cast("bigint") for c in CLIENTS],
                    F.col("human_views").cast("bigint"), F.col("anonymous_views").cast("bigint"),
                    F.col("signed_in_viewers").cast("bigint")))


def post_views_by_client(spark: SparkSession, root: str) -> DataFrame:
    """Daily views per post split by client, with bot traffic separated."""
    return post_views_by_client_frames(Tables(spark, root).view_log)


def view_dedupe_exact(spark: SparkSession, root: str) -> DataFrame:
    """Views per post counted with the five-second shared-expiry rule (batch form)."""
    return view_dedupe_exact_frames(Tables(spark, root).view_log)


def apply_view_deltas(posts: DataFrame, deltas: DataFrame) -> DataFrame:
    """views = stored + delta for every stored post; deltas of unknown posts drop out."""
    d = deltas.groupBy("jobpost_id").agg(F.sum("delta").alias("delta"))
    return (posts.select("jobpost_id", "views").join(d, "jobpost_id", "left")
            .select("jobpost_id",
                    (F.coalesce("views", F.lit(0)) + F.coalesce("delta", F.lit(0))).cast("bigint").alias("views")))


def views_merge_frames(posts: DataFrame, view_log: DataFrame) -> DataFrame:
    deltas = view_dedupe_exact_frames(view_log).select("jobpost_id", F.col("counted_views").alias("delta"))
    return apply_view_deltas(posts, deltas)


def views_merge(spark: SparkSession, root: str) -> DataFrame:
    """Stored view counters plus the de-duplicated view counts (batch form)."""
    t = Tables(spark, root)
    return views_merge_frames(t.postings, t.view_log)


def view_sessions_frames(view_log: DataFrame, gap: str = SESSION_GAP) -> DataFrame:
    """Views are first counted in slots as long as ``gap``, which no session can
    break inside; only the slots of a viewer are then put in order and joined.
    So a hot post's anonymous views are shuffled as counts, not one by one."""
    ev = view_log.select("jobpost_id", "event_id", viewer(F.col("user_id")).alias("viewer"), "ts")
    slots = ev.groupBy("jobpost_id", "viewer", F.window("ts", gap).alias("slot")).agg(
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"), F.count_distinct("event_id").alias("n"))
    in_order = Window.partitionBy("jobpost_id", "viewer").orderBy("first_ts")
    pause = F.expr(f"INTERVAL {gap}")
    follows = F.col("first_ts") <= F.lag("last_ts").over(in_order) + pause
    return (slots.withColumn("starts", F.when(follows, 0).otherwise(1))
            .withColumn("session", F.sum("starts").over(in_order))
            .groupBy("jobpost_id", "viewer", "session")
            .agg(F.min("first_ts").alias("session_start"), (F.max("last_ts") + pause).alias("session_end"),
                 F.sum("n").alias("n_events"))
            .drop("session"))


def view_sessions(spark: SparkSession, root: str, gap: str = SESSION_GAP) -> DataFrame:
    """Sessions of views per (post, viewer) split at gaps longer than ``gap``."""
    return view_sessions_frames(Tables(spark, root).view_log, gap)


def approx_daily_viewers_frames(view_log: DataFrame, log2_size: int = 14) -> DataFrame:
    """Sketches of 2**``log2_size`` buckets hold small sets exactly."""
    return (view_log.groupBy("jobpost_id", F.to_date("ts").alias("day"))
            .agg((F.hll_sketch_estimate(F.hll_sketch_agg("user_id", log2_size))
                  + F.max(F.col("user_id").isNull().cast("int"))).cast("bigint").alias("viewers")))


def approx_daily_viewers(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct viewers per post per day (anonymous views count once)."""
    return approx_daily_viewers_frames(Tables(spark, root).view_log)


# ---------------------------------------------------------------- watermark

def with_arrival_watermark(log: DataFrame, delay_seconds: int = WATERMARK_DELAY_SECONDS,
                           prior_max=None) -> DataFrame:
    """Add ``watermark``: the largest ts among events that arrived earlier
    (by received_at, then event_id) minus the delay; null for the first event.

    The running maximum is split into the maximum of earlier arrival minutes
    (a prefix over a per-minute table whose size is the log's time span in
    minutes) and the running maximum inside the event's own minute.
    ``prior_max`` continues the maximum from events processed before (an
    earlier micro-batch).
    """
    ev = log.dropDuplicates(["event_id"]).withColumn("minute", F.date_trunc("minute", "received_at"))
    per_minute = ev.groupBy("minute").agg(F.max("ts").alias("minute_max"))
    before = Window.orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)
    prefix = per_minute.select("minute", F.max("minute_max").over(before).alias("prior_max"))
    inside = (Window.partitionBy("minute").orderBy("received_at", "event_id")
              .rowsBetween(Window.unboundedPreceding, -1))
    ev = ev.withColumn("inside_max", F.max("ts").over(inside)).join(prefix, "minute")
    high = F.greatest("prior_max", "inside_max")
    if prior_max is not None:
        high = F.greatest(high, F.lit(prior_max).cast("timestamp_ntz"))
    return (ev.withColumn("watermark", high - F.make_dt_interval(secs=F.lit(delay_seconds)))
            .drop("minute", "prior_max", "inside_max"))


def _late(ev: DataFrame) -> Column:
    return F.coalesce(F.col("ts") < F.col("watermark"), F.lit(False))


def daily_post_activity_frames(view_log: DataFrame, like_log: DataFrame) -> DataFrame:
    views = with_arrival_watermark(view_log)
    likes = with_arrival_watermark(like_log)
    v = (views.filter(~_late(views)).groupBy("jobpost_id", F.to_date("ts").alias("day"))
         .agg(F.count(F.lit(1)).alias("views")))
    lk = (likes.filter(~_late(likes)).groupBy("jobpost_id", F.to_date("ts").alias("day"))
          .agg(F.count(F.when(F.col("op") == "add", 1)).alias("like_adds")))
    return (v.join(lk, ["jobpost_id", "day"], "full")
            .select("jobpost_id", "day",
                    F.coalesce("views", F.lit(0)).cast("bigint").alias("views"),
                    F.coalesce("like_adds", F.lit(0)).cast("bigint").alias("like_adds")))


def daily_post_activity(spark: SparkSession, root: str) -> DataFrame:
    """Daily views and like adds per post; events later than the arrival watermark dropped."""
    t = Tables(spark, root)
    return daily_post_activity_frames(t.view_log, t.like_log)


def late_event_audit_frames(view_log: DataFrame, like_log: DataFrame) -> DataFrame:
    out = []
    for name, log in (("view", view_log), ("like", like_log)):
        ev = with_arrival_watermark(log)
        out.append(ev.filter(_late(ev)).select(
            F.lit(name).alias("log"), "event_id", "jobpost_id", "ts", "received_at",
            F.timestamp_diff("SECOND", F.col("ts"), F.col("watermark")).cast("bigint").alias("lateness_s")))
    return out[0].unionByName(out[1])


def late_event_audit(spark: SparkSession, root: str) -> DataFrame:
    """Events dropped by the daily activity watermark, with how late they were."""
    t = Tables(spark, root)
    return late_event_audit_frames(t.view_log, t.like_log)


# ---------------------------------------------------------------- reference SQL
# DuckDB SQL stating the event jobs over the stored logs (used by the tests).

EVENT_COPIES_SQL = """
SELECT 'view' AS log, event_id, count(*) AS n_copies FROM view_log GROUP BY event_id
UNION ALL
SELECT 'like', event_id, count(*) FROM like_log GROUP BY event_id
"""

LAST_LIKE_EVENT_PER_PAIR_SQL = """
SELECT user_id, jobpost_id, arg_max(op, (ts, event_id)) = 'add' AS liked, max(ts) AS last_ts
FROM like_log GROUP BY user_id, jobpost_id
"""

LIKES_AFTER_EVENTS_SQL = f"""
WITH s AS ({LAST_LIKE_EVENT_PER_PAIR_SQL})
SELECT user_id, jobpost_id FROM (
  SELECT m.user_id, m.jobpost_id FROM member_likes m
  WHERE NOT EXISTS (SELECT 1 FROM s WHERE s.user_id = m.user_id AND s.jobpost_id = m.jobpost_id)
  UNION ALL
  SELECT user_id, jobpost_id FROM s WHERE liked
) WHERE jobpost_id IN (SELECT jobpost_id FROM postings)
"""

FIRST_EVENT_MEMBER_LIKED_IDS_SQL = f"""
WITH s AS ({LAST_LIKE_EVENT_PER_PAIR_SQL}), u AS (SELECT min(user_id) AS id FROM like_log)
SELECT DISTINCT jobpost_id FROM (
  SELECT m.jobpost_id FROM member_likes m
  WHERE m.user_id = (SELECT id FROM u)
    AND NOT EXISTS (SELECT 1 FROM s WHERE s.user_id = m.user_id AND s.jobpost_id = m.jobpost_id)
  UNION ALL
  SELECT jobpost_id FROM s WHERE liked AND user_id = (SELECT id FROM u)
)
"""

DISTINCT_VIEWS_PER_POST_SQL = """
SELECT jobpost_id, count(DISTINCT event_id) AS views FROM view_log GROUP BY jobpost_id
"""

VIEW_SESSIONS_30_MINUTES_SQL = """
WITH e AS (SELECT DISTINCT event_id, jobpost_id, coalesce(user_id, 0) AS viewer, ts FROM view_log),
g AS (
  SELECT *, CASE WHEN lag(ts) OVER w IS NULL OR ts - lag(ts) OVER w > INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS new_s
  FROM e WINDOW w AS (PARTITION BY jobpost_id, viewer ORDER BY ts, event_id)
), s AS (
  SELECT *, sum(new_s) OVER (PARTITION BY jobpost_id, viewer ORDER BY ts, event_id
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid
  FROM g
)
SELECT jobpost_id, viewer, min(ts) AS session_start, max(ts) + INTERVAL 30 MINUTE AS session_end,
       count(*) AS n_events
FROM s GROUP BY jobpost_id, viewer, sid
"""


def _watermarked_sql(log: str) -> str:
    return f"""
SELECT *, max(ts) OVER (ORDER BY received_at, event_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
          - INTERVAL 24 HOUR AS watermark
FROM (SELECT DISTINCT * FROM {log})
"""


DAILY_ACTIVITY_SQL = f"""
WITH v AS (SELECT * FROM ({_watermarked_sql('view_log')}) WHERE watermark IS NULL OR ts >= watermark),
l AS (SELECT * FROM ({_watermarked_sql('like_log')}) WHERE watermark IS NULL OR ts >= watermark),
vd AS (SELECT jobpost_id, CAST(ts AS DATE) AS day, count(*) AS views FROM v GROUP BY ALL),
ld AS (SELECT jobpost_id, CAST(ts AS DATE) AS day, count(*) FILTER (WHERE op = 'add') AS like_adds
       FROM l GROUP BY ALL)
SELECT coalesce(vd.jobpost_id, ld.jobpost_id) AS jobpost_id, coalesce(vd.day, ld.day) AS day,
       coalesce(views, 0) AS views, coalesce(like_adds, 0) AS like_adds
FROM vd FULL JOIN ld ON vd.jobpost_id = ld.jobpost_id AND vd.day = ld.day
"""

LATE_EVENTS_SQL = f"""
SELECT 'view' AS log, event_id, jobpost_id, ts, received_at,
       (epoch_us(watermark) - epoch_us(ts)) // 1000000 AS lateness_s
FROM ({_watermarked_sql('view_log')}) WHERE ts < watermark
UNION ALL
SELECT 'like', event_id, jobpost_id, ts, received_at, (epoch_us(watermark) - epoch_us(ts)) // 1000000
FROM ({_watermarked_sql('like_log')}) WHERE ts < watermark
"""

EXACT_DAILY_VIEWERS_SQL = """
SELECT jobpost_id, CAST(ts AS DATE) AS day,
       count(DISTINCT user_id) + max(CASE WHEN user_id IS NULL THEN 1 ELSE 0 END) AS viewers
FROM view_log GROUP BY ALL
"""

VIEWS_BY_CLIENT_SQL = """
WITH ev AS (
  SELECT DISTINCT event_id, jobpost_id, user_id, client, CAST(ts AS DATE) AS day FROM view_log
)
SELECT jobpost_id, day,
       count(*) FILTER (WHERE client = 'web') AS web_views,
       count(*) FILTER (WHERE client = 'ios') AS ios_views,
       count(*) FILTER (WHERE client = 'android') AS android_views,
       count(*) FILTER (WHERE client = 'bot') AS bot_views,
       count(*) FILTER (WHERE client <> 'bot') AS human_views,
       count(*) FILTER (WHERE client <> 'bot' AND user_id IS NULL) AS anonymous_views,
       count(DISTINCT user_id) FILTER (WHERE client <> 'bot') AS signed_in_viewers
FROM ev GROUP BY jobpost_id, day
"""

LIKES_AFTER_REMOVALS_SQL = """
WITH last AS (
  SELECT user_id, jobpost_id, arg_max(op, (ts, event_id)) AS op FROM like_log GROUP BY user_id, jobpost_id
)
SELECT DISTINCT m.user_id, m.jobpost_id FROM member_likes m
WHERE NOT EXISTS (SELECT 1 FROM last WHERE last.user_id = m.user_id AND last.jobpost_id = m.jobpost_id
                                         AND last.op = 'remove')
"""
