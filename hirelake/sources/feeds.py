"""Readers for the three landed feeds.

* Source A and B land one JSON document per row (``landed_at, page, body``).
  Bodies are parsed with an explicit schema (``from_json``); ``try_parse_json``
  tells bodies that are not JSON at all apart from documents with odd fields.
* Source C lands fetched HTML pages (``kind`` = list | detail).  The pages are
  regular, so fields are cut out with JVM regular expressions
  (``regexp_extract`` / ``regexp_extract_all``) inside whole-stage codegen
  rather than with a Python HTML parser.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

S = T.StringType()

FEED_A_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("status", S),
    T.StructField("position", S),
    T.StructField("due_time", S),
    T.StructField("company", T.StructType([
        T.StructField("id", T.LongType()), T.StructField("name", S),
        T.StructField("industry_name", S)])),
    T.StructField("address", T.StructType([
        T.StructField("country", S), T.StructField("location", S),
        T.StructField("district", S), T.StructField("full_location", S)])),
    T.StructField("detail", T.StructType([
        T.StructField(n, S) for n in
        ("intro", "main_tasks", "requirements", "preferred_points", "benefits")])),
    T.StructField("title_img", T.StructType([T.StructField("origin", S)])),
    T.StructField("company_detail", T.StructType([
        T.StructField("logo_img", T.StructType([T.StructField("thumb", S)])),
        T.StructField("link", S),
        T.StructField("employees", T.IntegerType()),
        T.StructField("avg_salary", T.IntegerType())])),
])

FEED_B_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("title", S),
    T.StructField("minSalary", T.LongType()),
    T.StructField("maxSalary", T.LongType()),
    T.StructField("period", S),
    T.StructField("address", S),
    T.StructField("careerRange", T.StructType([
        T.StructField("min", T.IntegerType()), T.StructField("max", T.IntegerType())])),
    T.StructField("description", S),
    T.StructField("requirement", S),
    T.StructField("preferredExperience", S),
    T.StructField("additionalInformation", S),
    T.StructField("company", T.StructType([
        T.StructField("name", S), T.StructField("employeesCount", T.IntegerType()),
        T.StructField("address", S), T.StructField("logoUrl", S), T.StructField("homeUrl", S)])),
])


def parse_json_feed(raw: DataFrame, schema: T.StructType) -> DataFrame:
    """Add ``valid_json`` and the parsed document ``doc`` to each landed row."""
    return raw.select(
        "*",
        F.try_parse_json("body").isNotNull().alias("valid_json"),
        F.from_json("body", schema, {"mode": "PERMISSIVE"}).alias("doc"))


# ---------------------------------------------------------------- source C

POST_ITEM = '<div class="post_item"'


def _first(html: Column, pattern: str) -> Column:
    """Group 1 of the first match, or null when the pattern does not occur."""
    return F.when(html.rlike(pattern), F.regexp_extract(html, pattern, 1))


def listing_blocks(pages: DataFrame) -> DataFrame:
    """One row per posting block of every listing page (titled or not)."""
    blocks = pages.filter(F.col("kind") == "list").select(
        "page_id", "fetched_at", F.posexplode(F.split("html", POST_ITEM)).alias("block_no", "block"))
    b = F.col("block")
    head = r'(?s)<h2 class="post_title">(.*?)</h2>'
    link = r'(?s)<h2 class="post_title"><a href="([^"]*)"[^>]*>(.*?)</a>'
    return (blocks.filter(F.col("block_no") > 0)
            .select(
                "page_id", F.col("block_no").cast("int").alias("block_no"),
                _first(b, link).alias("href"),
                F.when(b.rlike(link), F.regexp_extract(b, link, 2)).alias("title"),
                _first(b, head).alias("heading"),
                _first(b, r'(?s)<a class="corp_name">(.*?)</a>').alias("company_name"),
                _first(b, r'(?s)<p class="place">(.*?)</p>').alias("place"),
                _first(b, r'(?s)<p class="due">(.*?)</p>').alias("deadline_text"),
                "fetched_at")
            .withColumn("rec_idx", F.regexp_extract("href", r"rec_idx=(\d+)", 1).try_cast("bigint")))


def has_title(title: Column) -> Column:
    return title.isNotNull() & (title != "")


def detail_pages(pages: DataFrame) -> DataFrame:
    """One row per detail page with its salary text, body, start date and company pairs."""
    h = F.col("html")
    attrs = F.coalesce(_first(h, r'(?s)<dl class="attrs">(.*?)</dl>'), F.lit(""))
    summary = F.coalesce(_first(h, r'(?s)<dl class="summary">(.*?)</dl>'), F.lit(""))
    dates = F.coalesce(_first(h, r'(?s)<dl class="dates">(.*?)</dl>'), F.lit(""))
    start = _first(dates, r"(?s)<dt>시작일</dt>\s*<dd>(.*?)</dd>")
    return pages.filter(F.col("kind") == "detail").select(
        "page_id",
        _first(h, r'(?s)<h1 class="detail_title">(.*?)</h1>').alias("title"),
        _first(summary, r"(?s)<dt>급여</dt>\s*<dd>(.*?)</dd>").alias("salary_text"),
        _first(h, r'(?s)<div class="detail_body">(.*?)</div>').alias("body_html"),
        F.when(start.rlike(r"^\d{4}\.\d{2}\.\d{2}$"),
               F.try_to_date(start, "yyyy.MM.dd")).alias("posted_date"),
        F.regexp_extract_all(attrs, F.lit(r"(?s)<dt>(.*?)</dt>"), 1).alias("company_labels"),
        F.regexp_extract_all(attrs, F.lit(r"(?s)<dd>(.*?)</dd>"), 1).alias("company_values"),
        _first(h, r"(?s)<title>(.*?)</title>").alias("page_title"),
        "fetched_at")
