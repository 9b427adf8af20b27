"""Display labels for post cards and company cards (a gold projection).

All labels are column expressions; the only join is post → company name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelake.sources.dictionary import TagDictionary
from hirelake.sources.tables import Tables, live

UNDISCLOSED = "비공개"
ALWAYS_OPEN = "상시 채용"
REMOTE = "원격"
NEW_GRAD_CODE, EXPERIENCED_CODE = 7001, 7002
SHOWN_STACKS = 11


def salary_label(salary: Column) -> Column:
    """Below 100M won: whole tens of millions + '천만원'; else hundreds of millions
    with at most one decimal (a trailing '.0' dropped) + '억원'."""
    s = salary.cast("double")
    eok = F.format_string("%.1f", F.round(s / F.lit(1e8), 1))
    eok = F.regexp_replace(eok, r"\.0$", "")
    return (F.when(salary.isNull() | (salary == 0), F.lit(None).cast("string"))
            .when(s < F.lit(1e8), F.concat(F.floor(s / F.lit(1e7)).cast("string"), F.lit("천만원")))
            .otherwise(F.concat(eok, F.lit("억원"))))


def address_label(upper: Column, lower: Column) -> Column:
    return (F.when(upper.isNotNull() & lower.isNotNull(), F.concat_ws(" ", upper, lower))
            .when(upper.isNotNull(), upper)
            .otherwise(F.lit(REMOTE)))


def deadline_label(deadline: Column) -> Column:
    return F.when(deadline.isNull(), F.lit(ALWAYS_OPEN)).otherwise(F.date_format(deadline, "yyyy-MM-dd"))


def career_badge(codes: Column) -> Column:
    def has(code: int) -> Column:
        return F.coalesce(F.array_contains(codes, F.lit(code)), F.lit(False))
    return F.when(has(NEW_GRAD_CODE), F.lit("신입")).when(has(EXPERIENCED_CODE), F.lit("경력"))


def listing_display_frames(posts: DataFrame, firms: DataFrame, d: TagDictionary) -> DataFrame:
    names = d.names(F.col("stack_ids"), "stack")
    return (live(posts)
            .select("jobpost_id", "company_id",
                    salary_label(F.col("salary")).alias("salary_label"),
                    address_label(F.col("address_upper"), F.col("address_lower")).alias("address_label"),
                    deadline_label(F.col("deadline_dtm")).alias("deadline_label"),
                    career_badge(F.col("keyword_codes")).alias("career_badge"),
                    names.alias("stack_names"))
            .join(firms.select("company_id", "company_name"), "company_id", "left")
            .select("jobpost_id", "company_name", "salary_label", "address_label", "deadline_label",
                    "career_badge",
                    F.slice("stack_names", 1, SHOWN_STACKS).alias("shown_stacks"),
                    F.greatest(F.size("stack_names") - SHOWN_STACKS, F.lit(0)).cast("int").alias("more_stacks")))


def listing_display(spark: SparkSession, root: str) -> DataFrame:
    """Display labels of every live post."""
    t = Tables(spark, root)
    return listing_display_frames(t.postings, t.firms, TagDictionary.load(t.tag_terms))


def _undisclosed(value: Column, label: Column) -> Column:
    missing = value.isNull() | (value.cast("string") == "") | (value.cast("string") == "0")
    return F.when(missing, F.lit(UNDISCLOSED)).otherwise(label)


def company_display_frames(firms: DataFrame) -> DataFrame:
    c = F.col
    return live(firms).select(
        "company_id", "company_name",
        _undisclosed(c("number_employees"), F.concat(c("number_employees").cast("string"), F.lit("명"))).alias("employees_label"),
        _undisclosed(c("founded_year"), F.concat(c("founded_year").cast("string"), F.lit("년"))).alias("founded_label"),
        _undisclosed(c("avg_salary"), F.concat(F.format_number(c("avg_salary"), 0), F.lit("원"))).alias("avg_salary_label"),
        _undisclosed(c("annual_sales"), c("annual_sales")).alias("sales_label"),
        _undisclosed(c("homepage_url"), c("homepage_url")).alias("homepage_label"),
        _undisclosed(c("corporate_type"), c("corporate_type")).alias("type_label"),
    )


def company_display(spark: SparkSession, root: str) -> DataFrame:
    """Company card labels, undisclosed values shown as such."""
    return company_display_frames(Tables(spark, root).firms)


# ---------------------------------------------------------------- reference SQL
# DuckDB SQL stating the display labels (used by the tests).

LISTING_LABELS_SQL = """
WITH names AS (
  SELECT s.jobpost_id, list(t.name ORDER BY t.term_code) AS stacks
  FROM (SELECT DISTINCT jobpost_id, unnest(stack_ids) AS code FROM postings WHERE deleted_dtm IS NULL) s
  JOIN tag_terms t ON t.kind = 'stack' AND t.term_code = s.code GROUP BY s.jobpost_id
), p AS (
  SELECT p.*, coalesce(n.stacks, []::VARCHAR[]) AS names FROM postings p
  LEFT JOIN names n ON n.jobpost_id = p.jobpost_id WHERE p.deleted_dtm IS NULL
)
SELECT p.jobpost_id, f.company_name,
  CASE WHEN p.salary IS NULL OR p.salary = 0 THEN NULL
       WHEN p.salary < 100000000 THEN CAST(floor(p.salary / 10000000) AS BIGINT)::VARCHAR || '천만원'
       ELSE regexp_replace(printf('%.1f', round(p.salary / 100000000.0, 1)), '\\.0$', '') || '억원' END
    AS salary_label,
  CASE WHEN p.address_upper IS NOT NULL AND p.address_lower IS NOT NULL THEN p.address_upper || ' ' || p.address_lower
       WHEN p.address_upper IS NOT NULL THEN p.address_upper ELSE '원격' END AS address_label,
  CASE WHEN p.deadline_dtm IS NULL THEN '상시 채용' ELSE strftime(p.deadline_dtm, '%Y-%m-%d') END AS deadline_label,
  CASE WHEN list_contains(p.keyword_codes, 7001) THEN '신입'
       WHEN list_contains(p.keyword_codes, 7002) THEN '경력' END AS career_badge,
  p.names[1:11] AS shown_stacks, CAST(greatest(len(p.names) - 11, 0) AS INTEGER) AS more_stacks
FROM p LEFT JOIN firms f ON f.company_id = p.company_id
"""

COMPANY_LABELS_SQL = """
SELECT company_id, company_name,
  CASE WHEN number_employees IS NULL OR number_employees = 0 THEN '비공개' ELSE number_employees::VARCHAR || '명' END
    AS employees_label,
  CASE WHEN founded_year IS NULL OR founded_year = 0 THEN '비공개' ELSE founded_year::VARCHAR || '년' END
    AS founded_label,
  CASE WHEN avg_salary IS NULL OR avg_salary = 0 THEN '비공개' ELSE format('{:,}', avg_salary) || '원' END
    AS avg_salary_label,
  CASE WHEN annual_sales IS NULL OR annual_sales IN ('', '0') THEN '비공개' ELSE annual_sales END AS sales_label,
  CASE WHEN homepage_url IS NULL OR homepage_url IN ('', '0') THEN '비공개' ELSE homepage_url END AS homepage_label,
  CASE WHEN corporate_type IS NULL OR corporate_type IN ('', '0') THEN '비공개' ELSE corporate_type END AS type_label
FROM firms WHERE deleted_dtm IS NULL
"""
