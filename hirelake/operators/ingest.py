"""Landed feed rows → clean post and company rows.

Each source has its own normaliser; they share the column rules of
:mod:`hirelake.functions`.  Rows the loaders cannot use are not dropped
silently: :func:`feed_quarantine_frames` lists them with a reason.
Re-landed documents are resolved with ``max_by`` per source id (partial
aggregation), not with a window over the whole feed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelake.functions.regions import region_lower, region_upper
from hirelake.functions.text import with_scheme, without_corp_mark
from hirelake.operators.listing import DEFAULT_AS_OF
from hirelake.sources.feeds import (FEED_A_SCHEMA, FEED_B_SCHEMA, detail_pages, has_title,
                                    listing_blocks, parse_json_feed)
from hirelake.session import run_dir
from hirelake.sources.tables import Tables

ALWAYS_OPEN_B = "상시 채용"
UNDECIDED_SALARY_C = ["면접 후 결정", "회사내규에 따름"]
WHOLE_REGION = "전체"
A_SECTIONS = ["intro", "main_tasks", "requirements", "preferred_points", "benefits"]
B_SECTIONS = ["description", "requirement", "preferredExperience", "additionalInformation"]
#: Company detail labels of source C and the column each one feeds.
C_COMPANY_LABELS = {
    "기업형태": "corporate_type",
    "사원수": "number_employees",
    "설립일": "founded_year",
    "매출액": "annual_sales",
    "대표자명": "representative_name",
    "홈페이지": "homepage_url",
    "기업주소": "address",
}


def latest_per_key(df: DataFrame, key: str, order: list[str]) -> DataFrame:
    """Keep the row with the largest ``order`` per ``key`` (an aggregate, not a sort)."""
    cols = [c for c in df.columns if c != key]
    picked = df.groupBy(key).agg(F.max_by(F.struct(*cols), F.struct(*order)).alias("r"))
    return picked.select(key, "r.*")


# ---------------------------------------------------------------- source A

def feed_a_documents(raw: DataFrame) -> DataFrame:
    return parse_json_feed(raw, FEED_A_SCHEMA)


def feed_a_normalize_frames(raw: DataFrame) -> DataFrame:
    docs = feed_a_documents(raw).filter(F.col("valid_json") & F.col("doc.id").isNotNull()
                                        & (F.col("doc.status") == "active"))
    d = F.col("doc")
    sections = [d.getField("detail").getField(s) for s in A_SECTIONS]
    content = F.when(F.coalesce(*sections).isNotNull(), F.concat_ws("\n\n", *sections))
    due = d.getField("due_time")
    rows = docs.select(
        d.getField("id").alias("source_id"),
        d.getField("position").alias("title"),
        without_corp_mark(d.getField("company").getField("name"), first_only=False).alias("company_name"),
        content.alias("content"),
        F.concat(due, F.lit(" 23:59:59.999")).try_cast("timestamp_ntz").alias("deadline_dtm"),
        d.getField("title_img").getField("origin").alias("original_img_url"),
        d.getField("address").getField("full_location").alias("original_address"),
        d.getField("address").getField("location").alias("address_upper"),
        d.getField("address").getField("district").alias("address_lower"),
        with_scheme(d.getField("company_detail").getField("link")).alias("homepage_url"),
        d.getField("company_detail").getField("employees").alias("number_employees"),
        d.getField("company_detail").getField("avg_salary").alias("avg_salary"),
        d.getField("company").getField("industry_name").alias("corporate_type"),
        d.getField("company_detail").getField("logo_img").getField("thumb").alias("image_url"),
        "landed_at", "page")
    return latest_per_key(rows, "source_id", ["landed_at", "page"])


FEED_A_COLUMNS = ["source_id", "title", "company_name", "content", "deadline_dtm", "original_img_url",
                  "original_address", "address_upper", "address_lower", "homepage_url",
                  "number_employees", "avg_salary", "corporate_type", "landed_at"]


def set_unreadable_aside(spark: SparkSession, raw: DataFrame, source: str, out_dir: str | None) -> None:
    """Write the landed rows whose body is no JSON, as they landed."""
    unreadable = raw.filter(F.try_parse_json("body").isNull()).withColumn("source", F.lit(source))
    unreadable.write.parquet(out_dir or run_dir(spark, "unreadable_bodies"))


def feed_a_normalize(spark: SparkSession, root: str, unreadable_dir: str | None = None) -> DataFrame:
    """One clean row per active source-A post (latest landing wins); unreadable bodies are written apart."""
    set_unreadable_aside(spark, Tables(spark, root).feed_a_raw, "A", unreadable_dir)
    return feed_a_normalize_frames(Tables(spark, root).feed_a_raw).select(*FEED_A_COLUMNS)


# ---------------------------------------------------------------- source B

def salary_b(min_salary: Column) -> Column:
    """Null or 0 → null; below 100M it is in ten-thousand won; else already won."""
    return (F.when(min_salary.isNull() | (min_salary == 0), F.lit(None).cast("bigint"))
            .when(min_salary < 100_000_000, min_salary * 10_000)
            .otherwise(min_salary)).cast("bigint")


def deadline_b(period: Column) -> Column:
    after = F.when(period.contains("부터 "), F.substring_index(period, "부터 ", -1)).otherwise(period)
    day = F.replace(after, F.lit("까지"), F.lit("")).try_cast("date")
    return F.when(period == ALWAYS_OPEN_B, F.lit(None).cast("timestamp_ntz")).otherwise(
        day.cast("timestamp_ntz"))


def feed_b_normalize_frames(raw: DataFrame) -> DataFrame:
    docs = parse_json_feed(raw, FEED_B_SCHEMA).filter(F.col("valid_json") & F.col("doc.id").isNotNull())
    d = F.col("doc")
    rows = docs.select(
        d.getField("id").alias("source_id"),
        d.getField("title").alias("title"),
        without_corp_mark(d.getField("company").getField("name"), first_only=True).alias("company_name"),
        salary_b(d.getField("minSalary")).alias("salary"),
        deadline_b(d.getField("period")).alias("deadline_dtm"),
        F.concat_ws("", *[d.getField(s) for s in B_SECTIONS]).alias("content"),
        d.getField("address").alias("original_address"),
        d.getField("company").getField("employeesCount").alias("number_employees"),
        d.getField("company").getField("homeUrl").alias("homepage_url"),
        d.getField("company").getField("logoUrl").alias("image_url"),
        d.getField("company").getField("address").alias("company_address"),
        "landed_at", "page")
    return latest_per_key(rows, "source_id", ["landed_at", "page"])


FEED_B_COLUMNS = ["source_id", "title", "company_name", "salary", "deadline_dtm", "content",
                  "original_address", "number_employees", "homepage_url", "image_url", "landed_at"]


def feed_b_normalize(spark: SparkSession, root: str, unreadable_dir: str | None = None) -> DataFrame:
    """One clean row per source-B post (latest landing wins); unreadable bodies are written apart."""
    set_unreadable_aside(spark, Tables(spark, root).feed_b_raw, "B", unreadable_dir)
    return feed_b_normalize_frames(Tables(spark, root).feed_b_raw).select(*FEED_B_COLUMNS)


def company_dedup_first_frames(raw: DataFrame) -> DataFrame:
    docs = parse_json_feed(raw, FEED_B_SCHEMA).filter(F.col("valid_json"))
    c = F.col("doc.company")
    rows = docs.select(
        without_corp_mark(c.getField("name"), first_only=True).alias("company_name"),
        F.struct(c.getField("employeesCount").alias("number_employees"),
                 c.getField("address").alias("address"),
                 c.getField("logoUrl").alias("image_url"),
                 c.getField("homeUrl").alias("homepage_url"),
                 F.col("doc.id").alias("first_source_id")).alias("attrs"),
        F.struct("landed_at", "page", F.col("doc.id")).alias("ord"))
    return (rows.filter(F.col("company_name").isNotNull())
            .groupBy("company_name").agg(F.min_by("attrs", "ord").alias("a"))
            .select("company_name", "a.*"))


def company_dedup_first(spark: SparkSession, root: str) -> DataFrame:
    """First occurrence of each company (by name) in a source-B load."""
    return company_dedup_first_frames(Tables(spark, root).feed_b_raw)


# ---------------------------------------------------------------- source C

def feed_c_listing_extract_frames(pages: DataFrame) -> DataFrame:
    return (listing_blocks(pages).filter(has_title(F.col("title")))
            .select("page_id", "block_no", "rec_idx", "title", "href", "company_name", "place",
                    "deadline_text", "fetched_at"))


def feed_c_listing_extract(spark: SparkSession, root: str) -> DataFrame:
    """Titled posting blocks of every source-C listing page."""
    return feed_c_listing_extract_frames(Tables(spark, root).feed_c_raw)


def feed_c_detail_extract_frames(pages: DataFrame) -> DataFrame:
    return detail_pages(pages).select("page_id", "title", "salary_text", "body_html", "posted_date",
                                      "company_labels", "company_values", "fetched_at")


def feed_c_detail_extract(spark: SparkSession, root: str) -> DataFrame:
    """Salary text, body, start date and company label/value pairs of each detail page."""
    return feed_c_detail_extract_frames(Tables(spark, root).feed_c_raw)


def salary_c(text: Column) -> Column:
    """'월급 N 만원' → N*12 man-won, '연봉 N 만원' → N; in won; undecided or odd → null."""
    n = F.replace(F.try_element_at(F.split(text, " "), F.lit(2)), F.lit(","), F.lit("")).try_cast("bigint")
    yearly = F.when(text.startswith("월급"), n * 12).otherwise(n)
    return F.when(text.isNull() | text.isin(UNDECIDED_SALARY_C), F.lit(None).cast("bigint")).otherwise(
        yearly * 10_000)


def deadline_c(text: Column, as_of: str, roll_year: bool = False) -> Column:
    """'~ MM/DD(요일)' → that day of the as-of year at 00:00; '채용'/'마감' texts → null.

    With ``roll_year`` a day already past on the as-of date is taken in the
    next year (a January deadline read in December)."""
    mm_dd = F.substring(text, 3, 5)
    month = F.substring(mm_dd, 1, 2).try_cast("int")
    day = F.substring(mm_dd, 4, 2).try_cast("int")
    year = F.year(F.lit(as_of).cast("timestamp_ntz"))
    ts = F.try_make_timestamp_ntz(year, month, day, F.lit(0), F.lit(0), F.lit(0))
    ok = mm_dd.rlike(r"^\d{2}/\d{2}$")
    if roll_year:
        today = F.to_date(F.lit(as_of).cast("timestamp_ntz"))
        next_year = F.try_make_timestamp_ntz(year + 1, month, day, F.lit(0), F.lit(0), F.lit(0))
        ts = F.when(F.to_date(ts) < today, next_year).otherwise(ts)
    return (F.when(text.isNull() | text.contains("채용") | text.contains("마감"), F.lit(None).cast("timestamp_ntz"))
            .when(ok, ts))


def feed_c_normalize_frames(pages: DataFrame, as_of: str = DEFAULT_AS_OF, roll_year: bool = False) -> DataFrame:
    blocks = feed_c_listing_extract_frames(pages).filter(F.col("rec_idx").isNotNull())
    latest = latest_per_key(blocks, "rec_idx", ["fetched_at", "page_id", "block_no"])
    detail = feed_c_detail_extract_frames(pages).select(
        F.col("page_id").alias("rec_idx"), "salary_text", "body_html", "posted_date")
    rows = latest.join(detail, "rec_idx", "left")
    return rows.select(
        "rec_idx", "title",
        without_corp_mark(F.col("company_name"), first_only=True).alias("company_name"),
        salary_c(F.col("salary_text")).alias("salary"),
        deadline_c(F.col("deadline_text"), as_of, roll_year).alias("deadline_dtm"),
        F.col("place").alias("original_address"),
        F.when(F.col("place").contains(WHOLE_REGION), F.lit(WHOLE_REGION)).alias("address_lower"),
        "posted_date",
        F.col("body_html").alias("content"),
        "fetched_at", "href")


FEED_C_COLUMNS = ["rec_idx", "title", "company_name", "salary", "deadline_dtm", "original_address",
                  "address_lower", "posted_date", "content"]


def feed_c_normalize(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF,
                     roll_year: bool = False) -> DataFrame:
    """Source-C listing blocks joined with their detail pages into clean post rows."""
    return feed_c_normalize_frames(Tables(spark, root).feed_c_raw, as_of, roll_year).select(*FEED_C_COLUMNS)


def _labelled(pairs: Column, key: str) -> Column:
    hit = F.filter(pairs, lambda p: p.getField("label").contains(key))
    return F.try_element_at(hit, F.lit(1)).getField("value")


def company_attr_pivot_frames(pages: DataFrame) -> DataFrame:
    """Label/value pairs → typed columns; first matching label wins, no shuffle needed."""
    det = detail_pages(pages)
    pairs = F.transform(F.arrays_zip("company_labels", "company_values"),
                        lambda z: F.struct(z.getField("company_labels").alias("label"),
                                           z.getField("company_values").alias("value")))
    v = {col: _labelled(F.col("pairs"), label) for label, col in C_COMPANY_LABELS.items()}
    return det.withColumn("pairs", pairs).select(
        "page_id",
        F.substring_index(F.col("page_title"), " | ", -1).alias("company_name"),
        v["corporate_type"].alias("corporate_type"),
        F.split(v["number_employees"], " ").getItem(0).try_cast("int").alias("number_employees"),
        F.substring_index(v["founded_year"], "년", 1).try_cast("int").alias("founded_year"),
        v["annual_sales"].alias("annual_sales"),
        v["representative_name"].alias("representative_name"),
        with_scheme(v["homepage_url"]).alias("homepage_url"),
        v["address"].alias("address"))


def company_attr_pivot(spark: SparkSession, root: str) -> DataFrame:
    """One typed company attribute row per source-C detail page."""
    return company_attr_pivot_frames(Tables(spark, root).feed_c_raw)


# ---------------------------------------------------------------- regions

def region_normalize_frames(geo_places: DataFrame) -> DataFrame:
    name = F.col("address_name")
    return geo_places.select("address", region_upper(name).alias("address_upper"),
                             region_lower(name).alias("address_lower"), "longitude", "latitude")


def region_normalize(spark: SparkSession, root: str) -> DataFrame:
    """Canonical upper/lower region for every geocoder place."""
    return region_normalize_frames(Tables(spark, root).geo_places)


#: Where a source's posts are read on the web; source C links its own pages.
POST_LINKS = {"A": "https://jobs-a.example/wd/", "B": "https://jobs-b.example/job_positions/", "C": "https://jobs-c.example"}


def feed_posts(t: Tables, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Normalised posts of all three sources in one shape, with link and source time."""
    def shape(posts: DataFrame, source: str, source_id: str, page: Column, time: str, **other: Column) -> DataFrame:
        column = lambda name, kind: other.get(name, F.lit(None)).cast(kind).alias(name)
        return posts.select(
            F.lit(source).alias("source"), F.col(source_id).alias("source_id"), "title", "company_name", "content",
            column("salary", "bigint"), "deadline_dtm", column("original_img_url", "string"), "original_address",
            F.col(time).alias("source_time"), F.concat(F.lit(POST_LINKS[source]), page.cast("string")).alias("original_url"),
            column("posted_dtm", "timestamp_ntz"))

    return (shape(feed_a_normalize_frames(t.feed_a_raw), "A", "source_id", F.col("source_id"), "landed_at",
                  original_img_url=F.col("original_img_url"))
            .unionByName(shape(feed_b_normalize_frames(t.feed_b_raw), "B", "source_id", F.col("source_id"), "landed_at",
                               salary=F.col("salary")))
            .unionByName(shape(feed_c_normalize_frames(t.feed_c_raw, as_of), "C", "rec_idx", F.col("href"), "fetched_at",
                               salary=F.col("salary"), posted_dtm=F.col("posted_date"))))


def geocode_join_frames(posts: DataFrame, geo_places: DataFrame) -> DataFrame:
    addr = F.col("original_address")
    whole = (F.col("source") == "C") & F.coalesce(addr.contains(WHOLE_REGION), F.lit(False))
    lookup = F.when(whole, F.rtrim(F.substring_index(addr, WHOLE_REGION, 1))).otherwise(
        F.substring_index(addr, ",", 1))
    places = geo_places.select(F.col("address").alias("lookup"), "address_name", "longitude", "latitude")
    joined = posts.select("source", "source_id", "original_address", lookup.alias("lookup"),
                          whole.alias("whole")).join(places, "lookup", "left")
    name = F.col("address_name")
    upper = region_upper(name)
    return joined.select(
        "source", "source_id", "original_address",
        upper.alias("address_upper"),
        F.when(F.col("whole") & upper.isNotNull(), F.lit(WHOLE_REGION)).otherwise(region_lower(name)).alias("address_lower"),
        "longitude", "latitude")


def geocode_join(spark: SparkSession, root: str) -> DataFrame:
    """Coordinates and canonical regions for every normalised feed post."""
    t = Tables(spark, root)
    return geocode_join_frames(feed_posts(t), t.geo_places)


def incoming_posts(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """The posts of all feeds in the form of the post table, with regions and coordinates.

    Posts without an id or title are left out; those of unknown companies are not."""
    t = Tables(spark, root)
    posts = feed_posts(t, as_of).filter(F.col("source_id").isNotNull() & F.col("title").rlike(r"(?U)\S"))
    logos = feed_b_normalize_frames(t.feed_b_raw).select(F.lit("B").alias("source"), "source_id", "image_url")
    places = geocode_join_frames(posts, t.geo_places).drop("original_address")
    return posts.join(places, ["source", "source_id"], "left").join(logos, ["source", "source_id"], "left").select(
        "source", "source_id", "title", "company_name", F.coalesce("content", F.lit("")).alias("content"), "salary",
        F.concat(F.lit("site_"), F.lower("source")).alias("original_site_name"), "original_url",
        F.coalesce("original_img_url", "image_url").alias("original_img_url"), "posted_dtm", "deadline_dtm", "original_address",
        "address_upper", "address_lower", "longitude", "latitude")


# ---------------------------------------------------------------- quarantine

def _json_rejects(raw: DataFrame, schema, source: str, title_field: str, active_only: bool) -> DataFrame:
    docs = parse_json_feed(raw, schema)
    d = F.col("doc")
    first_landing = (docs.filter(F.col("valid_json") & d.getField("id").isNotNull())
                     .groupBy(d.getField("id").alias("id"))
                     .agg(F.min("landed_at").alias("first_landed")))
    docs = docs.join(first_landing, d.getField("id") == F.col("id"), "left")
    title = d.getField(title_field)
    reason = (F.when(~F.col("valid_json"), F.lit("bad_json"))
              .when(d.getField("id").isNull(), F.lit("no_id")))
    if active_only:
        reason = reason.when(F.coalesce(d.getField("status"), F.lit("")) != "active", F.lit("inactive"))
    reason = (reason.when(title.isNull() | (F.trim(title) == ""), F.lit("no_title"))
              .when(F.col("landed_at") > F.col("first_landed"), F.lit("duplicate")))
    return docs.select(F.lit(source).alias("source"), F.col("landed_at").alias("ref_time"),
                       F.when(F.col("valid_json"), d.getField("id")).alias("source_id"),
                       reason.alias("reason")).filter(F.col("reason").isNotNull())


def feed_quarantine_frames(a_raw: DataFrame, b_raw: DataFrame, c_pages: DataFrame) -> DataFrame:
    c = (listing_blocks(c_pages).filter(~has_title(F.col("title")))
         .select(F.lit("C").alias("source"), F.col("fetched_at").alias("ref_time"),
                 F.col("page_id").alias("source_id"), F.lit("no_title").alias("reason")))
    return (_json_rejects(a_raw, FEED_A_SCHEMA, "A", "position", True)
            .unionByName(_json_rejects(b_raw, FEED_B_SCHEMA, "B", "title", False))
            .unionByName(c))


def feed_quarantine(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Write every raw feed row the loaders reject, with the first applicable reason, to a quarantine table."""
    t = Tables(spark, root)
    path = out_dir or run_dir(spark, "feed_quarantine")
    feed_quarantine_frames(t.feed_a_raw, t.feed_b_raw, t.feed_c_raw).write.parquet(path)
    return spark.read.parquet(path)
