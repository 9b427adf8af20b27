"""Post recommendations: a weighted five-term score per (member, post).

For a member u and a candidate post p (a live post whose company exists):

* ``dist``    0.4 * (1 - norm(distance km))   population: all candidates
* ``stack``   0.5 * norm(#shared stack ids)   population: candidates sharing >= 1 stack
* ``keyword`` 0.3 * norm(#keyword codes of p in u's liked-keyword profile)
                                              population: candidates with >= 1 such code
* ``salary``  0.1 * norm(post salary)         population: all candidates
* ``company`` 0.05 * norm(company avg salary) population: all candidates

``norm(x) = (x - min) / (max - min)``, null when x is null or max = min; null
terms count 0.  A candidate is kept when it shares a stack (if u has stacks)
and a liked keyword (if u has a keyword profile; otherwise it must carry at
least one keyword code).  Minimums and maximums are taken before any listing
filter, so filters never change a post's score.

Two entry points share the same column arithmetic:

* :func:`score_breakdown` scores one member.  The member's stacks, keyword
  profile and location are a handful of values, so they become literals and
  the whole job is one scan of the posts plus one aggregate for the ranges.
* :func:`recommend_all` scores every member in one job.  Members are compared
  with all posts block by block inside the tasks
  (:mod:`hirelake.operators.blocks`), which keep only the best posts of each
  member, so the pairs are never stored or shuffled.  Members with neither stacks
  nor likes differ by their place alone, so one of them is compared for all who
  share it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hirelake.functions.geo import EARTH_RADIUS_KM, great_circle_km
from hirelake.operators.blocks import MEMBERS, Best, compare_in_blocks, groups_of, marked, shared
from hirelake.operators.listing import (DEFAULT_AS_OF, ListingQuery, as_of_ts, fresh, is_open, name_predicate,
                                         post_predicate)
from hirelake.operators.merge import write_table
from hirelake.session import run_dir
from hirelake.sources.dictionary import TagDictionary
from hirelake.sources.tables import Tables, live

W_DIST, W_STACK, W_KEYWORD, W_SALARY, W_COMPANY = 0.4, 0.5, 0.3, 0.1, 0.05


# ---------------------------------------------------------------- building blocks

def candidates(posts: DataFrame, firms: DataFrame) -> DataFrame:
    """Live posts inner-joined to their company (posts without one drop out)."""
    return (live(posts)
            .select("jobpost_id", "company_id", "stack_ids", "keyword_codes",
                    "longitude", "latitude", "salary")
            .join(firms.select("company_id", "avg_salary"), "company_id", "inner"))


def liked_keyword_profile(posts: DataFrame, member_likes: DataFrame) -> DataFrame:
    """(user_id, keyword_code): distinct codes of the live posts a member liked."""
    post_codes = live(posts).select(
        "jobpost_id", F.explode(F.array_distinct("keyword_codes")).alias("keyword_code"))
    return (member_likes.select("user_id", "jobpost_id")
            .join(post_codes.filter(F.col("keyword_code").isNotNull()), "jobpost_id")
            .select("user_id", "keyword_code")
            .distinct())


def distinct_values(values: str) -> Column:
    return F.array_distinct(F.array_compact(F.coalesce(values, F.array().cast("array<long>"))))


def _shared_counts(members: DataFrame, posts: DataFrame) -> DataFrame:
    """(user_id, jobpost_id, n): how many ``tags`` a member and a post share, for those that share any."""
    def compare(own, blocks):
        for posts in blocks:
            ids, marks = posts["jobpost_id"].to_numpy(), marked(posts["post_tags"])
            for a in range(0, own.num_rows, MEMBERS):
                some = own.slice(a, MEMBERS)
                n = shared(some["tags"], marks)
                found = n > 0
                per_member, at = np.count_nonzero(found, axis=1), np.flatnonzero(found)
                row = np.repeat(np.arange(len(n)), per_member)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(some["user_id"].to_numpy()[row]), pa.array(ids[at - row * len(ids)]), pa.array(n.ravel()[at].astype(np.int64))],
                    names=["user_id", "jobpost_id", "n"])

    members = members.filter(F.size("tags") > 0)
    return compare_in_blocks(members, posts.filter(F.size("post_tags") > 0), groups_of(members, members.count()), compare,
                             "user_id long, jobpost_id long, n long")


def stack_matches(posts: DataFrame, members: DataFrame) -> DataFrame:
    """(user_id, jobpost_id, n): number of distinct stack ids a member and a live post share."""
    return _shared_counts(members.select("user_id", distinct_values("stack_ids").alias("tags")),
                          live(posts).select("jobpost_id", distinct_values("stack_ids").alias("post_tags")))


def keyword_matches(posts: DataFrame, member_likes: DataFrame) -> DataFrame:
    """(user_id, jobpost_id, n): post keyword codes found in the member's liked-keyword profile."""
    profile = liked_keyword_profile(posts, member_likes).groupBy("user_id").agg(F.collect_list("keyword_code").alias("tags"))
    return _shared_counts(profile, live(posts).select("jobpost_id", distinct_values("keyword_codes").alias("post_tags")))


def norm(x: Column, lo: Column, hi: Column) -> Column:
    """Min-max normalisation; null when x is null or the range is empty."""
    x, lo, hi = x.cast("double"), lo.cast("double"), hi.cast("double")
    return F.when(x.isNotNull() & (hi > lo), (x - lo) / (hi - lo))


def score_terms(d, d_lo, d_hi, sm, sm_lo, sm_hi, km, km_lo, km_hi,
                sal, sal_lo, sal_hi, avg, avg_lo, avg_hi) -> dict[str, Column]:
    """The five weighted terms (nulls as 0) and their sum, in a fixed order."""
    terms = {
        "dist_term": F.coalesce(F.lit(W_DIST) * (F.lit(1.0) - norm(d, d_lo, d_hi)), F.lit(0.0)),
        "stack_term": F.coalesce(F.lit(W_STACK) * norm(sm, sm_lo, sm_hi), F.lit(0.0)),
        "keyword_term": F.coalesce(F.lit(W_KEYWORD) * norm(km, km_lo, km_hi), F.lit(0.0)),
        "salary_term": F.coalesce(F.lit(W_SALARY) * norm(sal, sal_lo, sal_hi), F.lit(0.0)),
        "company_term": F.coalesce(F.lit(W_COMPANY) * norm(avg, avg_lo, avg_hi), F.lit(0.0)),
    }
    return terms


def rest_of_score() -> Column:
    """Every term but distance, summed left to right."""
    return F.col("stack_term") + F.col("keyword_term") + F.col("salary_term") + F.col("company_term")


def total_score(df: DataFrame) -> DataFrame:
    """score = dist_term + rest, added in this order."""
    return df.withColumn("score", F.col("dist_term") + rest_of_score())


def default_user(members: DataFrame, member_likes: DataFrame) -> int | None:
    """Smallest member with a location, stacks and at least one like."""
    row = (members
           .filter(F.col("longitude").isNotNull() & F.col("latitude").isNotNull()
                   & (F.size("stack_ids") > 0))
           .join(member_likes.select("user_id"), "user_id", "left_semi")
           .agg(F.min("user_id").alias("u"))
           .first())
    return None if row is None else row["u"]


# ---------------------------------------------------------------- one member

@dataclass
class MemberFacts:
    user_id: int
    stacks: list[int]
    codes: list[int]
    longitude: float | None
    latitude: float | None

    @property
    def located(self) -> bool:
        return self.longitude is not None and self.latitude is not None


def member_facts(user_id: int, posts: DataFrame, members: DataFrame,
                 member_likes: DataFrame) -> MemberFacts:
    """The one member's stacks, liked-keyword profile and location (an unknown id has none)."""
    row = members.filter(F.col("user_id") == F.lit(user_id)).select(
        "longitude", "latitude", "stack_ids").first()
    codes = [r["keyword_code"] for r in
             liked_keyword_profile(posts, member_likes.filter(F.col("user_id") == F.lit(user_id)))
             .select("keyword_code").collect()]  # distinct, so at most the dictionary's keywords
    if row is None:
        return MemberFacts(user_id, [], sorted(codes), None, None)
    stacks = sorted({s for s in (row["stack_ids"] or []) if s is not None})
    return MemberFacts(user_id, stacks, sorted(codes), row["longitude"], row["latitude"])


def _lit_array(values: list[int]) -> Column:
    return F.array(*[F.lit(v).cast("bigint") for v in values]) if values else F.array().cast("array<bigint>")


def score_member(cand: DataFrame, facts: MemberFacts) -> DataFrame:
    """Score every kept candidate for one member; extra candidate columns pass through."""
    return score_member_counted(cand, facts)[0]


def score_member_counted(cand: DataFrame, facts: MemberFacts,
                         count_when: Column | None = None) -> tuple[DataFrame, int | None]:
    """score_member, plus the number of kept candidates meeting ``count_when``,
    taken in the same aggregate as the score ranges (one pass over the posts)."""
    stacks, codes = _lit_array(facts.stacks), _lit_array(facts.codes)
    if facts.located:
        d = F.when(F.col("longitude").isNotNull() & F.col("latitude").isNotNull(),
                   great_circle_km(F.lit(facts.latitude), F.lit(facts.longitude),
                                   F.col("latitude"), F.col("longitude")))
    else:
        d = F.lit(None).cast("double")
    base = (cand
            .withColumn("d", d)
            .withColumn("sm", F.size(F.array_intersect(F.array_distinct("stack_ids"), stacks)).cast("long"))
            .withColumn("km", F.size(F.array_intersect(F.array_distinct("keyword_codes"), codes)).cast("long")))
    keep = F.lit(True)
    if facts.stacks:
        keep = keep & (F.col("sm") >= 1)
    keep = keep & ((F.col("km") >= 1) if facts.codes else (F.size("keyword_codes") > 0))
    s = base.agg(
        F.min("d").alias("d_lo"), F.max("d").alias("d_hi"),
        F.min(F.when(F.col("sm") >= 1, F.col("sm"))).alias("sm_lo"),
        F.max(F.when(F.col("sm") >= 1, F.col("sm"))).alias("sm_hi"),
        F.min(F.when(F.col("km") >= 1, F.col("km"))).alias("km_lo"),
        F.max(F.when(F.col("km") >= 1, F.col("km"))).alias("km_hi"),
        F.min("salary").alias("sal_lo"), F.max("salary").alias("sal_hi"),
        F.min("avg_salary").alias("avg_lo"), F.max("avg_salary").alias("avg_hi"),
        F.count(F.when(keep & count_when, 1) if count_when is not None else F.lit(None)).alias("n_counted"),
    ).first()

    def lit(name: str) -> Column:
        v = s[name]
        return F.lit(None).cast("double") if v is None else F.lit(float(v))

    kept = base.filter(keep)
    terms = score_terms(F.col("d"), lit("d_lo"), lit("d_hi"),
                        F.when(F.col("sm") >= 1, F.col("sm")), lit("sm_lo"), lit("sm_hi"),
                        F.when(F.col("km") >= 1, F.col("km")), lit("km_lo"), lit("km_hi"),
                        F.col("salary"), lit("sal_lo"), lit("sal_hi"),
                        F.col("avg_salary"), lit("avg_lo"), lit("avg_hi"))
    return (total_score(kept.select("*", *[c.alias(n) for n, c in terms.items()])),
            s["n_counted"] if count_when is not None else None)


TERM_COLUMNS = ["dist_term", "stack_term", "keyword_term", "salary_term", "company_term", "score"]


def score_breakdown_frames(posts: DataFrame, firms: DataFrame, members: DataFrame,
                           member_likes: DataFrame, user_id: int) -> DataFrame:
    facts = member_facts(user_id, posts, members, member_likes)
    return score_member(candidates(posts, firms), facts).select("jobpost_id", *TERM_COLUMNS)


def score_breakdown(spark: SparkSession, root: str, user_id: int | None = None) -> DataFrame:
    """The five terms and total score of every kept candidate for one member."""
    t = Tables(spark, root)
    if user_id is None:
        user_id = default_user(t.members, t.member_likes)
    return score_breakdown_frames(t.postings, t.firms, t.members, t.member_likes, user_id)


def recommend_user(spark: SparkSession, root: str, user_id: int | None = None,
                   as_of: str = DEFAULT_AS_OF, limit: int = 16, offset: int = 0,
                   only: ListingQuery | None = None) -> DataFrame:
    """Top fresh, open posts for one member by score, with the total count.

    ``only`` narrows the posts as in a listing, by its search text, stacks,
    keyword codes, regions and equal values (its sort and page are not used).
    Scores are those of the whole list."""
    t = Tables(spark, root)
    if user_id is None:
        user_id = default_user(t.members, t.member_likes)
    facts = member_facts(user_id, t.postings, t.members, t.member_likes)
    d = TagDictionary.load(t.tag_terms)
    cand = live(t.postings).join(t.firms.select("company_id", "company_name", "avg_salary"), "company_id")
    shown = fresh(as_of) & is_open(as_of)
    if only is not None:
        cand = (cand.withColumn("stacks", d.names(F.col("stack_ids"), "stack"))
                .withColumn("keyword_names", d.names(F.col("keyword_codes"), "keyword")))
        shown = shown & post_predicate(only) & name_predicate(only)
    scored, total = score_member_counted(cand, facts, count_when=shown)
    scored = scored.filter(shown)
    page = (scored.orderBy(F.col("score").desc(), F.col("jobpost_id").asc())
            .offset(offset).limit(limit))
    return page.select(
        "jobpost_id", "title", "company_name", "salary", "score",
        F.array_sort(F.array_distinct(F.filter("keyword_codes", lambda x: x.isNotNull()))).alias("keyword_codes"),
        d.names(F.col("stack_ids"), "stack").alias("stacks"),
        F.lit(total).cast("bigint").alias("total_count"),
    )


def recommend_filtered(spark: SparkSession, root: str, user_id: int | None = None, search: str = "개발",
                       stacks: tuple[str, ...] = ("Java",), keyword_codes: tuple[int, ...] = (),
                       equals: dict[str, object] | None = None, page: int = 1, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """One page of a member's recommendations, narrowed as the listing is; scores stay those of the whole list."""
    only = ListingQuery(search=search, stacks=list(stacks), codes=list(keyword_codes), equals=equals or {})
    return recommend_user(spark, root, user_id, as_of, only.limit, (page - 1) * only.limit, only)


def branch_member(posts: DataFrame, members: DataFrame, member_likes: DataFrame,
                  located: bool, stacks: bool, likes: bool) -> int | None:
    """Smallest member whose profile has exactly the given parts: a location,
    stacks, a liked-keyword profile.  Each combination is one branch of the
    score (which terms apply and which posts are kept)."""
    profile = liked_keyword_profile(posts, member_likes).select("user_id").distinct()
    flags = (members.select(
        "user_id",
        (F.col("longitude").isNotNull() & F.col("latitude").isNotNull()).alias("has_l"),
        (F.size(F.filter(F.coalesce("stack_ids", F.array()), lambda x: x.isNotNull())) > 0).alias("has_s"))
        .join(profile.withColumn("has_k", F.lit(True)), "user_id", "left")
        .withColumn("has_k", F.coalesce("has_k", F.lit(False))))
    row = (flags.filter((F.col("has_l") == located) & (F.col("has_s") == stacks) & (F.col("has_k") == likes))
           .agg(F.min("user_id").alias("u")).first())
    return None if row is None else row["u"]


def recommend_branch(spark: SparkSession, root: str, located: bool, stacks: bool, likes: bool,
                     as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """recommend_user for the smallest member of one profile branch (empty when
    no member has that profile)."""
    t = Tables(spark, root)
    user_id = branch_member(t.postings, t.members, t.member_likes, located, stacks, likes)
    if user_id is None:
        return recommend_user(spark, root, user_id=-1, as_of=as_of).limit(0)
    return recommend_user(spark, root, user_id=user_id, as_of=as_of)


def recommend_noloc_stack(spark: SparkSession, root: str) -> DataFrame:
    """Member with stacks only: stack, salary and company terms."""
    return recommend_branch(spark, root, located=False, stacks=True, likes=False)


def recommend_noloc_stack_like(spark: SparkSession, root: str) -> DataFrame:
    """Member with stacks and likes, no location."""
    return recommend_branch(spark, root, located=False, stacks=True, likes=True)


def recommend_loc(spark: SparkSession, root: str) -> DataFrame:
    """Member with a location only: distance, salary and company terms."""
    return recommend_branch(spark, root, located=True, stacks=False, likes=False)


def recommend_loc_like(spark: SparkSession, root: str) -> DataFrame:
    """Member with a location and likes, no stacks."""
    return recommend_branch(spark, root, located=True, stacks=False, likes=True)


def recommend_loc_stack(spark: SparkSession, root: str) -> DataFrame:
    """Member with a location and stacks, no likes."""
    return recommend_branch(spark, root, located=True, stacks=True, likes=False)


def recommend_none(spark: SparkSession, root: str) -> DataFrame:
    """Member with no profile parts: salary and company terms on posts with keywords."""
    return recommend_branch(spark, root, located=False, stacks=False, likes=False)


def recommend_like(spark: SparkSession, root: str) -> DataFrame:
    """Member with likes only: keyword, salary and company terms."""
    return recommend_branch(spark, root, located=False, stacks=False, likes=True)


# ---------------------------------------------------------------- every member

def _location_pairs(member_locs: DataFrame, post_locs: DataFrame) -> DataFrame:
    """Distance between every distinct member location and every distinct post location.

    Both sides are distinct coordinates (including one null row each), which
    the geocoder bounds to its list of places.
    """
    pairs = post_locs.join(member_locs, how="cross")
    return pairs.withColumn(
        "d", F.when(F.col("ulat").isNotNull() & F.col("ulon").isNotNull()
                    & F.col("plat").isNotNull() & F.col("plon").isNotNull(),
                    great_circle_km(F.col("ulat"), F.col("ulon"), F.col("plat"), F.col("plon"))))


def _null_safe_join(left: DataFrame, right: DataFrame, cols: list[str], how: str = "inner") -> DataFrame:
    cond = None
    for c in cols:
        e = left[c].eqNullSafe(right[c])
        cond = e if cond is None else cond & e
    out = left.join(right, cond, how)
    for c in cols:
        out = out.drop(right[c])
    return out


def all_candidates(posts: DataFrame, firms: DataFrame) -> DataFrame:
    return candidates(posts, firms).select(
        "jobpost_id", distinct_values("stack_ids").alias("post_stacks"), distinct_values("keyword_codes").alias("post_codes"),
        "salary", "avg_salary", F.col("longitude").alias("plon"), F.col("latitude").alias("plat"),
        F.size("keyword_codes").alias("n_codes"))


@dataclass
class EveryMember:
    """All members' profiles with the ranges that their scores need, and the posts to score."""

    users: DataFrame
    cand: DataFrame
    ranges: dict[str, Column]

    def score(self, pairs: DataFrame, users: DataFrame | None = None) -> DataFrame:
        """(user_id, jobpost_id, score) of those of the given pairs that the score keeps."""
        both = pairs.select("user_id", "jobpost_id").join(self.users if users is None else users, "user_id").join(self.cand, "jobpost_id")
        both = both.select(
            "*", F.size(F.array_intersect("stacks", "post_stacks")).alias("sm"), F.size(F.array_intersect("codes", "post_codes")).alias("km"),
            F.when(F.col("ulat").isNotNull() & F.col("plat").isNotNull() & F.col("ulon").isNotNull() & F.col("plon").isNotNull(),
                   great_circle_km(F.col("ulat"), F.col("ulon"), F.col("plat"), F.col("plon"))).alias("d"))
        kept = both.filter((~F.col("has_s") | (F.col("sm") > 0)) & (~F.col("has_k") | (F.col("km") > 0)) & (F.col("n_codes") > 0))
        r, some = self.ranges, lambda n: F.when(F.col(n) > 0, F.col(n))
        terms = score_terms(F.col("d"), F.col("d_lo"), F.col("d_hi"), some("sm"), F.col("sm_lo"), F.col("sm_hi"),
                            some("km"), F.col("km_lo"), F.col("km_hi"), F.col("salary"), r["sal_lo"], r["sal_hi"],
                            F.col("avg_salary"), r["avg_lo"], r["avg_hi"])
        return total_score(kept.select("user_id", "jobpost_id", *[c.alias(n) for n, c in terms.items()])).select(
            "user_id", "jobpost_id", "score")

    def compare(self, users: DataFrame, posts: DataFrame, compare, schema: str) -> DataFrame:
        """compare_in_blocks with what :func:`block_scores` needs of these members and posts."""
        r = self.ranges
        terms = score_terms(*[F.lit(None)] * 9, F.col("salary"), r["sal_lo"], r["sal_hi"], F.col("avg_salary"), r["avg_lo"], r["avg_hi"])
        posts = posts.filter("n_codes > 0").select("jobpost_id", "post_stacks", "post_codes", "plon", "plat",
                                                   *[terms[n].alias(n) for n in ("salary_term", "company_term")])
        return compare_in_blocks(users, posts, groups_of(users, users.count()), compare, schema, ("ulon", "ulat", "jobpost_id"))

    def best(self, posts: DataFrame, k: int, liked: DataFrame | None = None) -> DataFrame:
        """(user_id, rank, jobpost_id, score): the ``k`` best of these posts for every member, without the pairs in ``liked``.

        Members with neither stacks nor liked keywords get the posts of the first such member at their place."""
        users, alone = self.users, F.col("has_s") | F.col("has_k")
        skips = liked is not None
        if skips:
            users = users.join(liked.groupBy("user_id").agg(F.collect_set("jobpost_id").alias("liked")), "user_id", "left")
            alone = alone | F.col("liked").isNotNull()
        plain = users.filter(~alone)
        first = plain.groupBy("ulon", "ulat").agg(F.min_by(F.struct(*users.columns), "user_id").alias("first")).select("first.*")
        asked = (_null_safe_join(plain.select("user_id", "ulon", "ulat"), first.select(F.col("user_id").alias("first_id"), "ulon", "ulat"), ["ulon", "ulat"])
                 .select("first_id", "user_id").unionByName(users.filter(alone).select(F.col("user_id").alias("first_id"), "user_id").distinct()))
        users = users.filter(alone).unionByName(first)
        # Distances are rounded differently outside Spark, so a few more are found and scored again.
        reach = k + 5

        def compare(own, blocks):
            found = Best(own.num_rows, reach)
            for posts in blocks:
                ids = posts["jobpost_id"].to_numpy()
                for a, row, col, scores in block_scores(own, posts, found):
                    if skips:
                        lists = own["liked"].slice(a, MEMBERS)
                        post = lists.flatten().to_numpy()
                        at = np.minimum(np.searchsorted(ids, post), len(ids) - 1)
                        liked_at = np.repeat(np.arange(len(lists)), lists.value_lengths().fill_null(0).to_numpy()) * len(ids) + at
                        new = ~np.isin(row * len(ids) + col, liked_at[ids[at] == post])
                        row, col, scores = row[new], col[new], scores[new]
                    found.add(a + row, ids[col], scores)
            yield found.rows(own["user_id"])

        by_user = Window.partitionBy("user_id").orderBy(F.col("score").desc(), F.col("jobpost_id").asc())
        ranked = (self.score(self.compare(users, posts, compare, "user_id long, jobpost_id long, score double"), users)
                  .withColumn("rank", F.row_number().over(by_user)).filter(F.col("rank") <= k))
        return ranked.withColumnRenamed("user_id", "first_id").join(asked, "first_id").select("user_id", "rank", "jobpost_id", "score")


def block_scores(own: pa.RecordBatch, posts: pa.RecordBatch, found: Best | None = None
                 ) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Scores of a block of posts, for some members after others: the place of the first member, and
    for each kept pair the member counted from there, the post and the score.

    With ``found`` only pairs that can still be among a member's best are returned.  They are
    told by a rough score of all pairs, which is a product of two small matrices."""
    number = lambda rows, name: rows[name].to_numpy(zero_copy_only=False).astype(np.float64)

    def places(rows, lon, lat):
        """Distinct places in radians (infinite where unknown), the first row of each, and the place of each row."""
        found, first, at = np.unique(np.nan_to_num(np.stack([number(rows, lon), number(rows, lat)], 1), nan=np.inf),
                                     axis=0, return_index=True, return_inverse=True)
        return np.radians(found), first, at.ravel()

    there, _, post_at = places(posts, "plon", "plat")
    salary, company = number(posts, "salary_term"), number(posts, "company_term")
    stacks, codes = marked(posts["post_stacks"]), marked(posts["post_codes"])
    for a in range(0, own.num_rows, MEMBERS):
        some = own.slice(a, MEMBERS)
        has_s, has_k, s_lo, s_hi, k_lo, k_hi = (np.nan_to_num(number(some, c)) for c in (
            "has_s", "has_k", "sm_lo", "sm_hi", "km_lo", "km_hi"))
        # Members come in the order of their places, so there are few distances to work out.
        here, first, at = places(some, "ulon", "ulat")
        lon, lat, lo, hi = here[:, :1], here[:, 1:], number(some, "d_lo")[first, None], number(some, "d_hi")[first, None]
        with np.errstate(invalid="ignore"):
            cosine = np.cos(lat) * np.cos(there[:, 1]) * np.cos(there[:, 0] - lon) + np.sin(lat) * np.sin(there[:, 1])
        apart = (EARTH_RADIUS_KM * np.arccos(np.clip(cosine, -1, 1)) - lo) / np.where(hi > lo, hi - lo, np.nan)
        near = np.nan_to_num(W_DIST * (1 - apart))

        # Where all kept posts share equally many, any worth tells them from those that share none.
        s_worth, k_worth = (np.where(hi > lo, weight / np.maximum(hi - lo, 1), 1.0)
                            for weight, lo, hi in ((W_STACK, s_lo, s_hi), (W_KEYWORD, k_lo, k_hi)))
        by_stack = shared(some["stacks"], stacks, s_worth)
        by_code = shared(some["codes"], codes, k_worth)
        if found is None:
            row, col = np.nonzero(((by_stack > 0) | (has_s == 0)[:, None]) & ((by_code > 0) | (has_k == 0)[:, None]))
        else:
            rough = by_stack + by_code
            cuts = np.r_[0, np.flatnonzero(np.diff(at)) + 1, len(at)]
            for start, end in zip(cuts[:-1], cuts[1:]):
                rough[start:end] += (near[at[start]][post_at] + salary + company).astype(np.float32)
            least = np.maximum(found.least(a, len(at)) + s_worth * s_lo + k_worth * k_lo - 1e-4, np.finfo(np.float32).min)
            row, col = np.divmod(np.flatnonzero(rough >= least.astype(np.float32)[:, None]), rough.shape[1])
        sm, km = np.rint(by_stack[row, col] / s_worth[row]), np.rint(by_code[row, col] / k_worth[row])
        kept = (sm >= has_s[row]) & (km >= has_k[row])
        row, col, sm, km = row[kept], col[kept], sm[kept], km[kept]
        part = lambda weight, n, lo, hi: weight * ((n - lo[row]) / np.where(hi > lo, hi - lo, np.inf)[row])
        rest = part(W_STACK, sm, s_lo, s_hi) + part(W_KEYWORD, km, k_lo, k_hi) + salary[col] + company[col]
        yield a, row, col, near[at[row], post_at[col]] + rest


def shared_ranges(users: DataFrame, cand: DataFrame) -> DataFrame:
    """Each member's smallest and largest number of shared stacks and of shared keywords, over the posts that share any."""
    def compare(own, blocks):
        lo, hi = np.full((2, own.num_rows), np.inf), np.zeros((2, own.num_rows))
        for posts in blocks:
            marks = marked(posts["post_stacks"]), marked(posts["post_codes"])
            for a in range(0, own.num_rows, MEMBERS):
                some, at = own.slice(a, MEMBERS), slice(a, a + MEMBERS)
                for i, tags in enumerate(("stacks", "codes")):
                    if not len(marks[i][0]):
                        continue
                    n = shared(some[tags], marks[i])
                    hi[i, at] = np.maximum(hi[i, at], n.max(1))
                    more = np.flatnonzero(lo[i, at] > 1)  # nobody shares less than one
                    lo[i, a + more] = np.minimum(lo[i, a + more], np.where(n[more] > 0, n[more], np.inf).min(1))
        bounds = [pa.array(x.astype(np.int64), mask=~np.isfinite(lo[i])) for i in range(2) for x in (np.where(np.isfinite(lo[i]), lo[i], 0), hi[i])]
        yield pa.RecordBatch.from_arrays([own["user_id"], *bounds], names=["user_id", "sm_lo", "sm_hi", "km_lo", "km_hi"])

    users = users.filter("has_s or has_k").select("user_id", "stacks", "codes")
    # Far fewer lists of each kind differ than pairs of them, so the two kinds come in rows of their own.
    none = F.array().cast("array<long>")
    lists = [cand.select(F.sort_array(tags).alias(tags)).filter(F.size(tags) > 0).distinct().withColumn(other, none)
             for tags, other in (("post_stacks", "post_codes"), ("post_codes", "post_stacks"))]
    return compare_in_blocks(users, lists[0].unionByName(lists[1]), groups_of(users, users.count()), compare,
                             "user_id long, sm_lo long, sm_hi long, km_lo long, km_hi long", ("post_stacks", "post_codes"))


def score_everyone(cand: DataFrame, members: DataFrame, profile: DataFrame) -> EveryMember:
    spark = cand.sparkSession
    cand = write_table(spark, cand, run_dir(spark, "scored_posts"))
    g = cand.agg(F.min("salary").alias("sal_lo"), F.max("salary").alias("sal_hi"),
                 F.min("avg_salary").alias("avg_lo"), F.max("avg_salary").alias("avg_hi")).first()
    ranges = {name: F.lit(None).cast("double") if g[name] is None else F.lit(float(g[name]))
              for name in ("sal_lo", "sal_hi", "avg_lo", "avg_hi")}

    located = F.col("longitude").isNotNull() & F.col("latitude").isNotNull()
    codes = profile.groupBy("user_id").agg(F.collect_list("keyword_code").alias("codes"))
    users = (members.select("user_id", F.when(located, F.col("longitude")).alias("ulon"), F.when(located, F.col("latitude")).alias("ulat"),
                            distinct_values("stack_ids").alias("stacks"))
             .join(codes, "user_id", "left")
             .withColumn("codes", F.coalesce("codes", F.array().cast("array<long>")))
             .withColumns({"has_s": F.size("stacks") > 0, "has_k": F.size("codes") > 0}))
    users = write_table(spark, users, run_dir(spark, "scored_members"))

    loc = _location_pairs(users.select("ulon", "ulat").distinct(), cand.select("plon", "plat").distinct())
    loc_stats = loc.groupBy("ulon", "ulat").agg(F.min("d").alias("d_lo"), F.max("d").alias("d_hi"))
    ranged = _null_safe_join(users.join(shared_ranges(users, cand), "user_id", "left"), loc_stats, ["ulon", "ulat"], "left")
    return EveryMember(write_table(spark, ranged, run_dir(spark, "member_ranges")), cand, ranges)


def recommend_all_frames(posts: DataFrame, firms: DataFrame, members: DataFrame,
                         member_likes: DataFrame, k: int = 10) -> DataFrame:
    every = score_everyone(all_candidates(posts, firms), members, liked_keyword_profile(posts, member_likes))
    return every.best(every.cand, k).select("user_id", F.col("rank").cast("int"), "jobpost_id", "score")


def recommend_all(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Top ``k`` posts for every member in one job (no freshness filter)."""
    t = Tables(spark, root)
    return recommend_all_frames(t.postings, t.firms, t.members, t.member_likes, k)


def recommendation_quality_frames(posts: DataFrame, firms: DataFrame, members: DataFrame, member_likes: DataFrame) -> DataFrame:
    cand = all_candidates(posts, firms)
    usable = member_likes.join(members.select("user_id"), "user_id", "left_semi").join(cand.select("jobpost_id"), "jobpost_id", "left_semi")
    held = (usable.groupBy("user_id").agg(F.max(F.struct("created_dtm", "jobpost_id")).alias("last"), F.count("*").alias("n"))
            .filter("n > 1").select("user_id", F.col("last.jobpost_id").alias("held_out_id")))
    earlier = member_likes.join(held, "user_id").filter("jobpost_id <> held_out_id")
    every = score_everyone(cand, members.join(held, "user_id", "left_semi"), liked_keyword_profile(posts, earlier))
    own_score = every.score(held.withColumnRenamed("held_out_id", "jobpost_id")).select("user_id", F.col("score").alias("own_score"))

    def compare(own, blocks):
        least = np.nan_to_num(own["own_score"].to_numpy(zero_copy_only=False).astype(np.float64), nan=np.inf) + 1e-9
        kept, above = np.zeros((2, own.num_rows), np.int64)
        for posts in blocks:
            for a, row, _, scores in block_scores(own, posts):
                kept += np.bincount(a + row, minlength=len(kept))
                above += np.bincount(a + row[scores > least[a + row]], minlength=len(kept))
        yield pa.RecordBatch.from_arrays([own["user_id"], pa.array(kept), pa.array(above + 1, mask=np.isinf(least))], names=["user_id", "n_kept", "rank"])

    ranks = every.compare(every.users.join(own_score, "user_id", "left"), every.cand, compare, "user_id long, n_kept long, rank long")
    return held.join(ranks, "user_id", "left").select(
        "user_id", "held_out_id", F.coalesce("n_kept", F.lit(0)).cast("bigint").alias("n_kept"), F.col("rank").cast("bigint"))


def recommendation_quality(spark: SparkSession, root: str) -> DataFrame:
    """Where the score ranks each member's last like when it only knows the earlier ones.

    Members with one like have nothing to learn from and are left out; ``rank`` is null
    where the score would not have kept the post at all."""
    t = Tables(spark, root)
    return recommendation_quality_frames(t.postings, t.firms, t.members, t.member_likes)


def member_digest_frames(posts: DataFrame, firms: DataFrame, members: DataFrame, member_likes: DataFrame,
                         as_of: str = DEFAULT_AS_OF, days: int = 7, k: int = 5) -> DataFrame:
    shown = live(posts).filter(is_open(as_of)).select("jobpost_id", "title", "deadline_dtm", "updated_dtm")
    new = shown.filter(fresh(as_of))
    likes = member_likes.select("user_id", "jobpost_id").distinct()

    soon = F.col("deadline_dtm") < as_of_ts(as_of) + F.make_dt_interval(F.lit(days))
    by_deadline = Window.partitionBy("user_id").orderBy("deadline_dtm", "jobpost_id")
    closing = (likes.join(members.select("user_id"), "user_id", "left_semi").join(shown.filter(soon), "jobpost_id")
               .select("user_id", F.lit("closing").alias("section"), F.row_number().over(by_deadline).alias("position"),
                       "jobpost_id", "title", "deadline_dtm", F.lit(None).cast("double").alias("score")))

    every = score_everyone(all_candidates(posts, firms), members, liked_keyword_profile(posts, member_likes))
    cand = every.cand.join(new.select("jobpost_id"), "jobpost_id", "left_semi")
    liked_new = likes.join(new.select("jobpost_id"), "jobpost_id", "left_semi")
    best = every.best(cand, k, liked_new).withColumnRenamed("rank", "position").join(new, "jobpost_id")
    return closing.unionByName(best.select("user_id", F.lit("new").alias("section"), "position", "jobpost_id", "title",
                                           "deadline_dtm", "score"))


def member_digest(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF, days: int = 7) -> DataFrame:
    """The daily message to every member: liked posts that close within ``days``, soonest
    first, and the five best fresh open posts that the member hasn't liked yet."""
    t = Tables(spark, root)
    return member_digest_frames(t.postings, t.firms, t.members, t.member_likes, as_of, days)


# ---------------------------------------------------------------- profile queries

def profile_hint_frames(members: DataFrame, member_likes: DataFrame, posts: DataFrame) -> DataFrame:
    liked_live = (member_likes.select("user_id", "jobpost_id")
                  .join(live(posts).select("jobpost_id"), "jobpost_id", "left_semi")
                  .select("user_id").distinct().withColumn("has_likes", F.lit(True)))
    out = (members.select(
        "user_id",
        (F.col("longitude").isNotNull() & F.col("latitude").isNotNull()).alias("has_location"),
        (F.coalesce(F.size("stack_ids"), F.lit(0)) > 0).alias("has_stacks"))
        .join(liked_live, "user_id", "left")
        .withColumn("has_likes", F.coalesce("has_likes", F.lit(False))))
    missing = F.concat_ws("+",
                          F.when(~F.col("has_location"), F.lit("address")),
                          F.when(~F.col("has_stacks"), F.lit("stacks")),
                          F.when(~F.col("has_likes"), F.lit("likes")))
    return out.select("user_id", "has_location", "has_stacks", "has_likes",
                      F.when(missing == "", F.lit("none")).otherwise(missing).alias("hint"))


def profile_hint(spark: SparkSession, root: str) -> DataFrame:
    """Per member: which profile parts (address, stacks, likes) are missing."""
    t = Tables(spark, root)
    return profile_hint_frames(t.members, t.member_likes, t.postings)


def stack_matches_query(spark: SparkSession, root: str) -> DataFrame:
    """Shared stack count for every (member, live post) pair sharing a stack."""
    t = Tables(spark, root)
    return stack_matches(t.postings, t.members)


def keyword_matches_query(spark: SparkSession, root: str) -> DataFrame:
    """Liked-keyword overlap for every (member, live post) pair with an overlap."""
    t = Tables(spark, root)
    return keyword_matches(t.postings, t.member_likes)


def liked_keyword_profile_query(spark: SparkSession, root: str) -> DataFrame:
    """Distinct keyword codes of the live posts each member liked."""
    t = Tables(spark, root)
    return liked_keyword_profile(t.postings, t.member_likes)


def user_post_distance(spark: SparkSession, root: str, user_id: int | None = None) -> DataFrame:
    """Distance in km from one member to every located live post."""
    t = Tables(spark, root)
    if user_id is None:
        user_id = default_user(t.members, t.member_likes)
    row = t.members.filter(F.col("user_id") == F.lit(user_id)).select("longitude", "latitude").first()
    posts = live(t.postings).filter(F.col("longitude").isNotNull() & F.col("latitude").isNotNull())
    if row is None or row["longitude"] is None or row["latitude"] is None:
        return posts.select("jobpost_id", F.lit(None).cast("double").alias("distance_km")).limit(0)
    return posts.select("jobpost_id", great_circle_km(
        F.lit(row["latitude"]), F.lit(row["longitude"]), F.col("latitude"), F.col("longitude"))
        .alias("distance_km"))


# ---------------------------------------------------------------- reference SQL
# DuckDB SQL stating the scores for every member (used by the tests).

SCORED_PAIRS_SQL = """
WITH c AS (
  SELECT p.jobpost_id, p.title, p.stack_ids, p.keyword_codes, p.longitude, p.latitude, p.salary,
         p.updated_dtm, p.deadline_dtm, f.avg_salary, f.company_name
  FROM postings p JOIN firms f ON f.company_id = p.company_id
  WHERE p.deleted_dtm IS NULL
), g AS (
  SELECT min(salary) AS sal_lo, max(salary) AS sal_hi, min(avg_salary) AS avg_lo, max(avg_salary) AS avg_hi FROM c
), prof AS (
  SELECT l.user_id, list(DISTINCT pk.code) AS k
  FROM member_likes l
  JOIN (SELECT jobpost_id, unnest(keyword_codes) AS code FROM postings WHERE deleted_dtm IS NULL) pk
    ON pk.jobpost_id = l.jobpost_id
  GROUP BY l.user_id
), u AS (
  SELECT m.user_id,
         CASE WHEN m.longitude IS NOT NULL AND m.latitude IS NOT NULL THEN m.longitude END AS ulon,
         CASE WHEN m.longitude IS NOT NULL AND m.latitude IS NOT NULL THEN m.latitude END AS ulat,
         list_distinct(list_filter(m.stack_ids, lambda x: x IS NOT NULL)) AS s,
         coalesce(prof.k, []::BIGINT[]) AS k
  FROM members m LEFT JOIN prof ON prof.user_id = m.user_id
), pairs AS (
  SELECT u.user_id, len(u.s) AS ns, len(u.k) AS nk, c.*, len(c.keyword_codes) AS ncodes,
         CASE WHEN u.ulat IS NOT NULL AND c.longitude IS NOT NULL AND c.latitude IS NOT NULL THEN
           6371.0 * acos(greatest(-1.0, least(1.0,
             cos(radians(u.ulat)) * cos(radians(c.latitude)) * cos(radians(c.longitude) - radians(u.ulon))
             + sin(radians(u.ulat)) * sin(radians(c.latitude))))) END AS d,
         len(list_intersect(list_distinct(c.stack_ids), u.s)) AS sm,
         len(list_intersect(list_distinct(c.keyword_codes), u.k)) AS km
  FROM u CROSS JOIN c
), st AS (
  SELECT user_id, min(d) AS d_lo, max(d) AS d_hi,
         min(sm) FILTER (WHERE sm >= 1) AS sm_lo, max(sm) FILTER (WHERE sm >= 1) AS sm_hi,
         min(km) FILTER (WHERE km >= 1) AS km_lo, max(km) FILTER (WHERE km >= 1) AS km_hi
  FROM pairs GROUP BY user_id
), terms AS (
  SELECT pairs.*,
    coalesce(0.4 * (1.0 - CASE WHEN d IS NOT NULL AND d_hi > d_lo THEN (d - d_lo) / (d_hi - d_lo) END), 0.0) AS dist_term,
    coalesce(0.5 * CASE WHEN sm >= 1 AND sm_hi > sm_lo THEN (sm - sm_lo)::DOUBLE / (sm_hi - sm_lo) END, 0.0) AS stack_term,
    coalesce(0.3 * CASE WHEN km >= 1 AND km_hi > km_lo THEN (km - km_lo)::DOUBLE / (km_hi - km_lo) END, 0.0) AS keyword_term,
    coalesce(0.1 * CASE WHEN salary IS NOT NULL AND sal_hi > sal_lo
                        THEN (salary - sal_lo)::DOUBLE / (sal_hi - sal_lo) END, 0.0) AS salary_term,
    coalesce(0.05 * CASE WHEN avg_salary IS NOT NULL AND avg_hi > avg_lo
                         THEN (avg_salary - avg_lo)::DOUBLE / (avg_hi - avg_lo) END, 0.0) AS company_term
  FROM pairs JOIN st ON st.user_id = pairs.user_id CROSS JOIN g
  WHERE (ns = 0 OR sm >= 1) AND (CASE WHEN nk > 0 THEN km >= 1 ELSE ncodes > 0 END)
)
SELECT *, dist_term + (((stack_term + keyword_term) + salary_term) + company_term) AS score FROM terms
"""

DEFAULT_MEMBER_SQL = """
SELECT min(user_id) FROM members
WHERE longitude IS NOT NULL AND latitude IS NOT NULL AND len(stack_ids) > 0
  AND user_id IN (SELECT user_id FROM member_likes)
"""

DEFAULT_MEMBER_SCORE_TERMS_SQL = f"""
SELECT jobpost_id, dist_term, stack_term, keyword_term, salary_term, company_term, score
FROM ({SCORED_PAIRS_SQL}) WHERE user_id = ({DEFAULT_MEMBER_SQL})
"""

def fresh_open_top_sql(member_sql: str) -> str:
    """DuckDB SQL of the recommend_user page for the member chosen by ``member_sql``."""
    return f"""
WITH s AS (
  SELECT * FROM ({SCORED_PAIRS_SQL})
  WHERE user_id = ({member_sql})
    AND updated_dtm > TIMESTAMP '2024-07-01 00:00:00' - INTERVAL 1 DAY
    AND deadline_dtm >= TIMESTAMP '2024-07-01 00:00:00'
), names AS (
  SELECT x.jobpost_id, list(t.name ORDER BY t.term_code) AS stacks
  FROM (SELECT DISTINCT jobpost_id, unnest(stack_ids) AS sid FROM s) x
  JOIN tag_terms t ON t.kind = 'stack' AND t.term_code = x.sid GROUP BY x.jobpost_id
)
SELECT s.jobpost_id, title, company_name, salary, score,
       list_sort(list_distinct(keyword_codes)) AS keyword_codes,
       coalesce(names.stacks, []::VARCHAR[]) AS stacks, count(*) OVER () AS total_count
FROM s LEFT JOIN names ON names.jobpost_id = s.jobpost_id
ORDER BY score DESC, s.jobpost_id LIMIT 16
"""


def branch_member_sql(located: bool, stacks: bool, likes: bool) -> str:
    """DuckDB SQL of the smallest member with exactly the given profile parts."""
    l_test = "longitude IS NOT NULL AND latitude IS NOT NULL"
    s_test = "len(list_filter(stack_ids, lambda x: x IS NOT NULL)) > 0"
    k_test = """user_id IN (
    SELECT l.user_id FROM member_likes l JOIN postings p ON p.jobpost_id = l.jobpost_id
    WHERE p.deleted_dtm IS NULL AND len(list_filter(p.keyword_codes, lambda x: x IS NOT NULL)) > 0)"""
    tests = [t if keep else f"NOT ({t})" for t, keep in ((l_test, located), (s_test, stacks), (k_test, likes))]
    return "SELECT min(user_id) FROM members WHERE " + "\n  AND ".join(tests)


DEFAULT_MEMBER_FRESH_OPEN_TOP_SQL = fresh_open_top_sql(DEFAULT_MEMBER_SQL)
STACKS_ONLY_MEMBER_TOP_SQL = fresh_open_top_sql(branch_member_sql(False, True, False))
STACKS_AND_LIKES_MEMBER_TOP_SQL = fresh_open_top_sql(branch_member_sql(False, True, True))
LOCATION_ONLY_MEMBER_TOP_SQL = fresh_open_top_sql(branch_member_sql(True, False, False))
LOCATION_AND_LIKES_MEMBER_TOP_SQL = fresh_open_top_sql(branch_member_sql(True, False, True))
LOCATION_AND_STACKS_MEMBER_TOP_SQL = fresh_open_top_sql(branch_member_sql(True, True, False))
NO_PROFILE_MEMBER_TOP_SQL = fresh_open_top_sql(branch_member_sql(False, False, False))
LIKES_ONLY_MEMBER_TOP_SQL = fresh_open_top_sql(branch_member_sql(False, False, True))

TOP_TEN_PER_MEMBER_SQL = f"""
SELECT user_id, rank, jobpost_id, score FROM (
  SELECT user_id, jobpost_id, score,
         CAST(row_number() OVER (PARTITION BY user_id ORDER BY score DESC, jobpost_id) AS INTEGER) AS rank
  FROM ({SCORED_PAIRS_SQL})
) WHERE rank <= 10
"""

CLOSING_LIKES_AND_FIVE_NEW_POSTS_SQL = f"""
SELECT l.user_id, 'closing' AS section,
       CAST(row_number() OVER (PARTITION BY l.user_id ORDER BY p.deadline_dtm, p.jobpost_id) AS INTEGER) AS position,
       p.jobpost_id, p.title, p.deadline_dtm, CAST(NULL AS DOUBLE) AS score
FROM (SELECT DISTINCT user_id, jobpost_id FROM member_likes) l
JOIN members m ON m.user_id = l.user_id
JOIN postings p ON p.jobpost_id = l.jobpost_id
WHERE p.deleted_dtm IS NULL AND p.deadline_dtm >= TIMESTAMP '2024-07-01 00:00:00'
  AND p.deadline_dtm < TIMESTAMP '2024-07-01 00:00:00' + INTERVAL 7 DAY
UNION ALL
SELECT * FROM (
  SELECT user_id, 'new' AS section,
         CAST(row_number() OVER (PARTITION BY user_id ORDER BY score DESC, jobpost_id) AS INTEGER) AS position,
         jobpost_id, title, deadline_dtm, score
  FROM ({SCORED_PAIRS_SQL}) s
  WHERE updated_dtm > TIMESTAMP '2024-07-01 00:00:00' - INTERVAL 1 DAY
    AND deadline_dtm >= TIMESTAMP '2024-07-01 00:00:00'
    AND NOT EXISTS (SELECT 1 FROM member_likes l WHERE l.user_id = s.user_id AND l.jobpost_id = s.jobpost_id)
) WHERE position <= 5
"""

SHARED_STACK_COUNTS_SQL = """
SELECT m.user_id, p.jobpost_id, count(*) AS n
FROM (SELECT DISTINCT user_id, unnest(stack_ids) AS sid FROM members) m
JOIN (SELECT DISTINCT jobpost_id, unnest(stack_ids) AS sid FROM postings WHERE deleted_dtm IS NULL) p
  ON p.sid = m.sid
GROUP BY m.user_id, p.jobpost_id
"""

LIKED_KEYWORD_PROFILE_SQL = """
SELECT DISTINCT l.user_id, pk.code AS keyword_code
FROM member_likes l
JOIN (SELECT jobpost_id, unnest(keyword_codes) AS code FROM postings WHERE deleted_dtm IS NULL) pk
  ON pk.jobpost_id = l.jobpost_id
"""

LIKED_KEYWORD_OVERLAP_SQL = f"""
SELECT prof.user_id, p.jobpost_id, count(*) AS n
FROM ({LIKED_KEYWORD_PROFILE_SQL}) prof
JOIN (SELECT DISTINCT jobpost_id, unnest(keyword_codes) AS code FROM postings WHERE deleted_dtm IS NULL) p
  ON p.code = prof.keyword_code
GROUP BY prof.user_id, p.jobpost_id
"""

DEFAULT_MEMBER_DISTANCES_SQL = f"""
SELECT p.jobpost_id,
       6371.0 * acos(greatest(-1.0, least(1.0,
         cos(radians(m.latitude)) * cos(radians(p.latitude)) * cos(radians(p.longitude) - radians(m.longitude))
         + sin(radians(m.latitude)) * sin(radians(p.latitude))))) AS distance_km
FROM postings p, members m
WHERE p.deleted_dtm IS NULL AND p.longitude IS NOT NULL AND p.latitude IS NOT NULL
  AND m.user_id = ({DEFAULT_MEMBER_SQL})
"""

MISSING_PROFILE_PARTS_SQL = """
WITH f AS (
  SELECT m.user_id,
         m.longitude IS NOT NULL AND m.latitude IS NOT NULL AS has_location,
         coalesce(len(m.stack_ids), 0) > 0 AS has_stacks,
         EXISTS (SELECT 1 FROM member_likes l JOIN postings p ON p.jobpost_id = l.jobpost_id
                 WHERE l.user_id = m.user_id AND p.deleted_dtm IS NULL) AS has_likes
  FROM members m
)
SELECT *, CASE WHEN has_location AND has_stacks AND has_likes THEN 'none'
          ELSE concat_ws('+', CASE WHEN NOT has_location THEN 'address' END,
                              CASE WHEN NOT has_stacks THEN 'stacks' END,
                              CASE WHEN NOT has_likes THEN 'likes' END) END AS hint
FROM f
"""
