"""Filtered, searched, sorted and paged post listings with a total count.

A listing is one :class:`ListingQuery` applied to the live posts:

1. post-level predicates (freshness, open deadline, region, keyword codes)
   are applied first so they reach the parquet scan;
2. predicates that need joined data (company name, tag names for search and
   stack filters) follow; tag names come from the dictionary as a projection,
   so no shuffle of the post table is needed for them;
3. the total is an aggregate of the filtered rows; the page is a top-k
   (``TakeOrderedAndProject``) so no global sort of the table happens;
4. per-row extras (company name, likes, stack names, liked flag) are joined to
   the page rows only, except when the order itself needs them (popular).
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelake.sources.dictionary import TagDictionary
from hirelake.sources.tables import Tables, live

#: Business date of the bundled sample; every date rule takes ``as_of``.
DEFAULT_AS_OF = "2024-07-01 00:00:00"
PAGE_SIZE = 16

LISTING_COLUMNS = ["jobpost_id", "title", "company_name", "salary", "deadline_dtm",
                   "updated_dtm", "views", "likes_count", "stacks", "total_count"]


def as_of_ts(as_of: str) -> Column:
    return F.lit(as_of).cast("timestamp_ntz")


def fresh(as_of: str, days: int = 1) -> Column:
    """Updated after ``as_of`` minus ``days`` days (the start of the day before, by default)."""
    return F.col("updated_dtm") > as_of_ts(as_of) - F.make_dt_interval(F.lit(days))


def is_open(as_of: str) -> Column:
    """Deadline not passed; always-open posts (null deadline) are excluded."""
    return F.col("deadline_dtm") >= as_of_ts(as_of)


SORTS = ("recent", "popular", "ending", "ending_desc", "default")


@dataclass
class ListingQuery:
    """What a listing page asks for.

    ``sort`` picks both the order and the base filter: recent, popular and
    ending list open posts; ending_desc and any other sort list fresh posts.
    A search always lists fresh posts.
    """

    sort: str = "recent"
    search: str | None = None
    stacks: list[str] = field(default_factory=list)
    codes: list[int] = field(default_factory=list)
    address_upper: str | None = None
    address_lower: str | None = None
    liked_by: int | None = None
    #: ``exact`` membership of stacks / codes, or ``substring``: the requested
    #: text occurs in the comma-joined list (so "Java" also finds JavaScript).
    match: str = "exact"
    #: Values that columns of the post table must have.
    equals: dict[str, object] = field(default_factory=dict)
    #: ``asc`` or ``desc`` instead of the sort's own direction.
    direction: str | None = None
    #: ``open`` or ``fresh`` posts, whatever the sort and search would list.
    show: str | None = None
    limit: int = PAGE_SIZE
    page: int = 1
    as_of: str = DEFAULT_AS_OF
    with_last_page: bool = False

    @property
    def offset(self) -> int:
        return (self.page - 1) * self.limit

    def base_filter(self) -> Column:
        if self.show is not None:
            return is_open(self.as_of) if self.show == "open" else fresh(self.as_of)
        if self.search is not None:
            return fresh(self.as_of)
        if self.sort in ("recent", "popular", "ending"):
            return is_open(self.as_of)
        return fresh(self.as_of)

    def order(self) -> list[Column]:
        columns = {"popular": ["likes_count", "views"], "ending": ["deadline_dtm"],
                   "ending_desc": ["deadline_dtm"]}.get(self.sort, ["updated_dtm"])
        ascending = self.sort == "ending" if self.direction is None else self.direction == "asc"
        keys = [F.col(c).asc() if ascending else F.col(c).desc_nulls_last() for c in columns]
        return keys + [F.col("jobpost_id").asc()]


def search_words(q: str) -> list[str]:
    return [w for w in q.split(" ") if w]


def _contains_ci(c: Column, word: str) -> Column:
    return F.coalesce(F.lower(c).contains(F.lower(F.lit(word))), F.lit(False))


def search_predicate(words: list[str]) -> Column:
    """Every word occurs (ignoring case) in one of the seven searchable fields."""
    def one(w: str) -> Column:
        return reduce(lambda a, b: a | b, [
            _contains_ci(F.col("company_name"), w),
            _contains_ci(F.col("title"), w),
            F.coalesce(F.exists("keyword_names", lambda x: F.lower(x).contains(F.lower(F.lit(w)))), F.lit(False)),
            F.coalesce(F.exists("stacks", lambda x: F.lower(x).contains(F.lower(F.lit(w)))), F.lit(False)),
            _contains_ci(F.col("address_upper"), w),
            _contains_ci(F.col("address_lower"), w),
            _contains_ci(F.col("content"), w),
        ])
    return reduce(lambda a, b: a & b, [one(w) for w in words], F.lit(True))


def post_predicate(q: ListingQuery) -> Column:
    """The query's filters on columns of the post table: regions, equal values, keyword codes."""
    tests = [F.col(name) == F.lit(value) for name, value in
             {"address_upper": q.address_upper, "address_lower": q.address_lower}.items() if value is not None]
    tests += [F.col(name) == F.lit(value) for name, value in q.equals.items()]
    for code in q.codes:
        if q.match == "substring":
            tests.append(F.array_join("keyword_codes", ",").contains(str(code)))
        else:
            tests.append(F.coalesce(F.array_contains("keyword_codes", F.lit(code)), F.lit(False)))
    return reduce(lambda a, b: a & b, tests, F.lit(True))


def name_predicate(q: ListingQuery) -> Column:
    """The query's search and stack filters, which need the company's name and the tags' names
    (``stacks``, ``keyword_names``) beside the post."""
    found = search_predicate(search_words(q.search or ""))
    for name in q.stacks:
        if q.match == "substring":
            found = found & F.lower(F.array_join("stacks", ",")).contains(name.lower())
        else:
            found = found & F.array_contains("stacks", F.lit(name))
    return found


def likes_per_post(member_likes: DataFrame) -> DataFrame:
    """jobpost_id → number of like rows (partial aggregation before the shuffle)."""
    return member_likes.groupBy("jobpost_id").agg(F.count(F.lit(1)).alias("likes_count"))


def listing_frames(posts: DataFrame, firms: DataFrame, member_likes: DataFrame,
                   dictionary: TagDictionary, q: ListingQuery) -> DataFrame:
    cols = ["jobpost_id", "company_id", "title", "salary", "deadline_dtm", "updated_dtm",
            "views", "stack_ids"]
    rows = live(posts).filter(q.base_filter() & post_predicate(q))

    words = search_words(q.search) if q.search is not None else []
    needs_company = bool(words)
    if needs_company:
        rows = rows.select(*cols, "keyword_codes", "address_upper", "address_lower", "content")
        rows = rows.join(firms.select("company_id", "company_name"), "company_id", "left")
    else:
        rows = rows.select(*cols)
    rows = rows.withColumn("stacks", dictionary.names(F.col("stack_ids"), "stack"))
    if words:
        rows = rows.withColumn("keyword_names", dictionary.names(F.col("keyword_codes"), "keyword"))
    rows = rows.filter(name_predicate(q))

    total = rows.count()
    if q.sort == "popular":
        rows = (rows.join(likes_per_post(member_likes), "jobpost_id", "left")
                .withColumn("likes_count", F.coalesce("likes_count", F.lit(0)).cast("bigint")))
    page = rows.orderBy(*q.order()).offset(q.offset).limit(q.limit)

    if "likes_count" not in page.columns:
        page_likes = (member_likes.join(page.select("jobpost_id"), "jobpost_id", "left_semi")
                      .groupBy("jobpost_id").agg(F.count(F.lit(1)).alias("likes_count")))
        page = (page.join(page_likes, "jobpost_id", "left")
                .withColumn("likes_count", F.coalesce("likes_count", F.lit(0)).cast("bigint")))
    if "company_name" not in page.columns:
        page = page.join(firms.select("company_id", "company_name"), "company_id", "left")
    out = [*LISTING_COLUMNS[:-1], F.lit(total).cast("bigint").alias("total_count")]
    if q.with_last_page:
        out.append(F.lit(math.ceil(total / q.limit) if total else 0).cast("bigint").alias("last_page"))
    if q.liked_by is not None:
        mine = (member_likes.filter(F.col("user_id") == F.lit(q.liked_by))
                .select("jobpost_id").distinct().withColumn("liked", F.lit(True)))
        page = page.join(mine, "jobpost_id", "left").withColumn("liked", F.coalesce("liked", F.lit(False)))
        out.append("liked")
    return page.select(*out).orderBy(*q.order())


def listing(spark: SparkSession, root: str, q: ListingQuery) -> DataFrame:
    t = Tables(spark, root)
    return listing_frames(t.postings, t.firms, t.member_likes, TagDictionary.load(t.tag_terms), q)


def browse_posts(spark: SparkSession, root: str, sort: str = "popular", order: str = "asc", search: str = "개발",
                 stacks: tuple[str, ...] = ("Java",), keyword_codes: tuple[int, ...] = (), equals: dict[str, object] | None = None,
                 page: int = 1, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """One page of the listing with every filter at once, in either direction.

    Recent, popular and soon ending posts are open ones; posts by latest deadline and
    any other sort list fresh ones.  Without ``equals`` the posts of site A are listed;
    pass {} for all sites."""
    opened = sort in ("recent", "popular") or sort == "ending" and order == "asc"
    return listing(spark, root, ListingQuery(
        sort=sort, direction=order, show="open" if opened else "fresh", search=search or None, stacks=list(stacks),
        codes=list(keyword_codes), equals={"original_site_name": "site_a"} if equals is None else equals, page=page, as_of=as_of))


def stale_open_posts(spark: SparkSession, root: str, days: int = 7, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Open posts that no load has updated for more than ``days`` days, for re-checking at their source site.

    Always-open posts count as open; ``site_total`` is the number of listed posts of the site."""
    now = as_of_ts(as_of)
    posts = live(Tables(spark, root).postings).filter(
        (F.col("deadline_dtm").isNull() | (F.col("deadline_dtm") >= now))
        & (F.col("updated_dtm") < now - F.make_dt_interval(F.lit(days))))
    totals = posts.groupBy(F.col("original_site_name").alias("site")).agg(F.count("*").alias("site_total"))
    return posts.join(totals, F.col("original_site_name").eqNullSafe(F.col("site"))).select(
        "jobpost_id", "original_site_name", "original_url", "updated_dtm", "deadline_dtm",
        F.timestamp_diff("DAY", F.col("updated_dtm"), now).cast("int").alias("days_since_update"), "site_total")


# ---------------------------------------------------------------- named listings

def list_recent(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """First page of open posts, most recently updated first."""
    return listing(spark, root, ListingQuery(sort="recent", as_of=as_of))


def list_popular(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """First page of open posts by likes, then views."""
    return listing(spark, root, ListingQuery(sort="popular", as_of=as_of))


def list_ending(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """First page of open posts closing soonest."""
    return listing(spark, root, ListingQuery(sort="ending", as_of=as_of))


def list_ending_desc(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """First page of fresh posts by latest deadline, always-open posts last."""
    return listing(spark, root, ListingQuery(sort="ending_desc", as_of=as_of))


def list_default(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """First page of fresh posts for an unknown or absent sort."""
    return listing(spark, root, ListingQuery(sort="default", as_of=as_of))


def list_page_2(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Second page of the open-post listing with the number of the last page."""
    return listing(spark, root, ListingQuery(sort="recent", page=2, as_of=as_of, with_last_page=True))


def search_posts(spark: SparkSession, root: str, q: str = "spring 서울",
                 as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Fresh posts matching every word of ``q`` in any searchable field."""
    return listing(spark, root, ListingQuery(sort="recent", search=q, as_of=as_of))


def filter_stacks_all(spark: SparkSession, root: str, stacks: list[str] | None = None,
                      as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Open posts carrying every requested stack name (exact, case-sensitive)."""
    return listing(spark, root, ListingQuery(sort="recent", stacks=stacks or ["Java", "Spring"], as_of=as_of))


def filter_keywords_all(spark: SparkSession, root: str, codes: list[int] | None = None,
                        as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Open posts carrying every requested keyword code."""
    return listing(spark, root, ListingQuery(sort="recent", codes=codes or [7001, 9001], as_of=as_of))


def filter_address(spark: SparkSession, root: str, address_upper: str = "서울",
                   address_lower: str = "가람구", as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Open posts in one upper and lower region."""
    return listing(spark, root, ListingQuery(sort="recent", address_upper=address_upper,
                                             address_lower=address_lower, as_of=as_of))


def list_with_liked_flag(spark: SparkSession, root: str, user_id: int | None = None,
                         as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """First page of open posts, flagged when ``user_id`` liked them."""
    t = Tables(spark, root)
    if user_id is None:
        user_id = t.member_likes.agg(F.min("user_id")).first()[0]
    return listing(spark, root, ListingQuery(sort="recent", liked_by=user_id, as_of=as_of))


# ---------------------------------------------------------------- reference SQL
# DuckDB SQL stating each listing over the stored tables (used by the tests).

POST_STATE_COLUMNS = ["jobpost_id", "company_id", "title", "updated_dtm", "deadline_dtm"]


def fresh_posts(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF,
                freshness_days: int = 1) -> DataFrame:
    """Live posts updated within ``freshness_days`` days before ``as_of``."""
    return live(Tables(spark, root).postings).filter(fresh(as_of, freshness_days)).select(*POST_STATE_COLUMNS)


def open_posts(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF,
               keep_open_ended: bool = False) -> DataFrame:
    """Live posts whose deadline is not past; always-open posts (no deadline)
    only when ``keep_open_ended``."""
    cond = is_open(as_of)
    if keep_open_ended:
        cond = cond | F.col("deadline_dtm").isNull()
    return live(Tables(spark, root).postings).filter(cond).select(*POST_STATE_COLUMNS)


def _listing_sql(where: str, order: str, offset: int = 0, extra: str = "", joins: str = "") -> str:
    return f"""
WITH p AS (
  SELECT * FROM postings WHERE deleted_dtm IS NULL AND ({where})
), lk AS (
  SELECT jobpost_id, count(*) AS likes_count FROM member_likes GROUP BY jobpost_id
), st AS (
  SELECT s.jobpost_id, list(t.name ORDER BY t.term_code) AS stacks
  FROM (SELECT DISTINCT jobpost_id, unnest(stack_ids) AS sid FROM p) s
  JOIN tag_terms t ON t.kind = 'stack' AND t.term_code = s.sid
  GROUP BY s.jobpost_id
), rows AS (
  SELECT p.jobpost_id, p.title, f.company_name, p.salary, p.deadline_dtm, p.updated_dtm, p.views,
         coalesce(lk.likes_count, 0) AS likes_count, coalesce(st.stacks, []::VARCHAR[]) AS stacks
  FROM p LEFT JOIN firms f ON f.company_id = p.company_id
         LEFT JOIN lk ON lk.jobpost_id = p.jobpost_id
         LEFT JOIN st ON st.jobpost_id = p.jobpost_id {joins}
)
SELECT *, count(*) OVER () AS total_count {extra}
FROM rows
ORDER BY {order}, jobpost_id
LIMIT 16 OFFSET {offset}
"""


_OPEN = "deadline_dtm >= TIMESTAMP '2024-07-01 00:00:00'"
_FRESH = "updated_dtm > TIMESTAMP '2024-07-01 00:00:00' - INTERVAL 1 DAY"

OPEN_POSTS_NEWEST_SQL = _listing_sql(_OPEN, "updated_dtm DESC")
OPEN_POSTS_MOST_LIKED_SQL = _listing_sql(_OPEN, "likes_count DESC, views DESC NULLS LAST")
OPEN_POSTS_CLOSING_FIRST_SQL = _listing_sql(_OPEN, "deadline_dtm ASC")
FRESH_POSTS_LATEST_DEADLINE_SQL = _listing_sql(_FRESH, "deadline_dtm DESC NULLS LAST")
FRESH_POSTS_NEWEST_SQL = _listing_sql(_FRESH, "updated_dtm DESC")
OPEN_POSTS_SECOND_PAGE_SQL = _listing_sql(
    _OPEN, "updated_dtm DESC", offset=16, extra=", CAST(ceil(count(*) OVER () / 16.0) AS BIGINT) AS last_page")
OPEN_POSTS_WITH_JAVA_AND_SPRING_SQL = _listing_sql(
    _OPEN + " AND jobpost_id IN (SELECT s.jobpost_id FROM (SELECT jobpost_id, unnest(stack_ids) AS sid FROM postings) s"
    " JOIN tag_terms t ON t.kind = 'stack' AND t.term_code = s.sid AND t.name IN ('Java', 'Spring')"
    " GROUP BY s.jobpost_id HAVING count(DISTINCT t.name) = 2)", "updated_dtm DESC")
OPEN_POSTS_WITH_CODES_7001_9001_SQL = _listing_sql(
    _OPEN + " AND list_contains(keyword_codes, 7001) AND list_contains(keyword_codes, 9001)", "updated_dtm DESC")
OPEN_POSTS_IN_SEOUL_GARAMGU_SQL = _listing_sql(
    _OPEN + " AND address_upper = '서울' AND address_lower = '가람구'", "updated_dtm DESC")
OPEN_POSTS_LIKED_BY_FIRST_LIKER_SQL = _listing_sql(
    _OPEN, "updated_dtm DESC",
    extra=", EXISTS (SELECT 1 FROM member_likes m WHERE m.jobpost_id = rows.jobpost_id"
          " AND m.user_id = (SELECT min(user_id) FROM member_likes)) AS liked")


def _word_hits(word: str) -> str:
    w = word.lower().replace("'", "''")
    fields = ["company_name", "title", "address_upper", "address_lower", "content"]
    parts = [f"coalesce(contains(lower({f}), '{w}'), false)" for f in fields]
    parts.append(f"coalesce(len(list_filter(keyword_names, lambda x: contains(lower(x), '{w}'))) > 0, false)")
    parts.append(f"coalesce(len(list_filter(stacks, lambda x: contains(lower(x), '{w}'))) > 0, false)")
    return "(" + " OR ".join(parts) + ")"


FRESH_POSTS_MATCHING_SPRING_SEOUL_SQL = f"""
WITH p AS (
  SELECT * FROM postings WHERE deleted_dtm IS NULL AND {_FRESH}
), lk AS (
  SELECT jobpost_id, count(*) AS likes_count FROM member_likes GROUP BY jobpost_id
), st AS (
  SELECT s.jobpost_id, list(t.name ORDER BY t.term_code) AS stacks
  FROM (SELECT DISTINCT jobpost_id, unnest(stack_ids) AS sid FROM p) s
  JOIN tag_terms t ON t.kind = 'stack' AND t.term_code = s.sid GROUP BY s.jobpost_id
), kw AS (
  SELECT s.jobpost_id, list(t.name ORDER BY t.term_code) AS keyword_names
  FROM (SELECT DISTINCT jobpost_id, unnest(keyword_codes) AS c FROM p) s
  JOIN tag_terms t ON t.kind = 'keyword' AND t.term_code = s.c GROUP BY s.jobpost_id
), rows AS (
  SELECT p.jobpost_id, p.title, f.company_name, p.salary, p.deadline_dtm, p.updated_dtm, p.views,
         coalesce(lk.likes_count, 0) AS likes_count, coalesce(st.stacks, []::VARCHAR[]) AS stacks,
         kw.keyword_names, p.address_upper, p.address_lower, p.content
  FROM p LEFT JOIN firms f ON f.company_id = p.company_id
         LEFT JOIN lk ON lk.jobpost_id = p.jobpost_id
         LEFT JOIN st ON st.jobpost_id = p.jobpost_id
         LEFT JOIN kw ON kw.jobpost_id = p.jobpost_id
), hits AS (
  SELECT * FROM rows WHERE {_word_hits("spring")} AND {_word_hits("서울")}
)
SELECT jobpost_id, title, company_name, salary, deadline_dtm, updated_dtm, views, likes_count, stacks,
       count(*) OVER () AS total_count
FROM hits ORDER BY updated_dtm DESC, jobpost_id LIMIT 16
"""

FRESH_LIVE_POSTS_SQL = """
SELECT jobpost_id, company_id, title, updated_dtm, deadline_dtm FROM postings
WHERE deleted_dtm IS NULL AND updated_dtm > TIMESTAMP '2024-07-01 00:00:00' - INTERVAL 1 DAY
"""

OPEN_LIVE_POSTS_SQL = """
SELECT jobpost_id, company_id, title, updated_dtm, deadline_dtm FROM postings
WHERE deleted_dtm IS NULL AND deadline_dtm >= TIMESTAMP '2024-07-01 00:00:00'
"""


#: browse_posts as it is called without arguments.
OPEN_JAVA_POSTS_OF_SITE_A_LEAST_LIKED_SQL = """
WITH names AS (
  SELECT jobpost_id, list(t.name) FILTER (t.kind = 'stack') AS stacks, list(t.name) AS tags
  FROM (SELECT jobpost_id, unnest(list_concat(stack_ids, keyword_codes)) AS term_code FROM postings) JOIN tag_terms t USING (term_code)
  GROUP BY jobpost_id),
found AS (
  SELECT p.*, f.company_name, (SELECT count(*) FROM member_likes l WHERE l.jobpost_id = p.jobpost_id) AS likes_count
  FROM postings p LEFT JOIN firms f USING (company_id) JOIN names n ON n.jobpost_id = p.jobpost_id
  WHERE p.deleted_dtm IS NULL AND p.deadline_dtm >= TIMESTAMP '2024-07-01' AND original_site_name = 'site_a'
    AND list_contains(n.stacks, 'Java')
    AND contains(lower(concat_ws(chr(0), f.company_name, p.title, p.address_upper, p.address_lower, p.content, array_to_string(n.tags, chr(0)))), '개발'))
SELECT jobpost_id, title, company_name, salary, deadline_dtm, updated_dtm, views, likes_count, count(*) OVER () AS total_count
FROM found ORDER BY likes_count, views NULLS FIRST, jobpost_id LIMIT 16
"""
