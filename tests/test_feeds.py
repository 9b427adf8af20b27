"""Feed parsing and normalisation rules on small hand-made rows."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F
from hirelake.operators import ingest

T0 = dt.datetime(2024, 3, 1, 9, 0)


def _col(spark, values, typ, fn):
    df = spark.createDataFrame([(v,) for v in values], f"v {typ}")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_salary_b(spark):
    got = _col(spark, [None, 0, 3000, 99_999_999, 100_000_000], "bigint", ingest.salary_b)
    assert got == [None, None, 30_000_000, 999_999_990_000, 100_000_000]


def test_salary_c(spark):
    texts = ["월급 300 만원", "연봉 3,500 만원", "면접 후 결정", "회사내규에 따름", "연봉 4,000만원 이상", None]
    assert _col(spark, texts, "string", ingest.salary_c) == [36_000_000, 35_000_000, None, None, None, None]


def test_deadlines(spark):
    got = _col(spark, ["상시 채용", "2023-04-01부터 2023-04-30까지", "2023-04-30까지", "모름"], "string", ingest.deadline_b)
    assert got == [None, dt.datetime(2023, 4, 30), dt.datetime(2023, 4, 30), None]
    got = _col(spark, ["~ 04/30(일)", "채용시", "오늘마감", "~ 02/30(금)"], "string",
               lambda c: ingest.deadline_c(c, "2024-07-01 00:00:00"))
    assert got == [dt.datetime(2024, 4, 30), None, None, None]


def _raw(spark, docs):
    return spark.createDataFrame([(T0 + dt.timedelta(days=i), 1, d) for i, d in enumerate(docs)],
                                 "landed_at timestamp_ntz, page int, body string")


def test_feed_a_normalize_and_quarantine(spark):
    doc = {"id": 1, "status": "active", "position": "Backend", "due_time": "2024-05-01",
           "company": {"name": "(주)가나(주)", "industry_name": "IT"},
           "detail": {"intro": "a", "main_tasks": None, "benefits": "b"},
           "company_detail": {"link": "www.g.kr", "employees": 10, "avg_salary": 5}}
    docs = [json.dumps(doc), json.dumps({**doc, "position": "Backend v2"}),   # landed again later
            json.dumps({**doc, "id": 2, "status": "close"}), '{"id": 3, "status": "act',  # made-up truncated body
            json.dumps({**doc, "id": None}), json.dumps({**doc, "id": 4, "position": "  "})]
    raw = _raw(spark, docs)
    rows = {r["source_id"]: r for r in ingest.feed_a_normalize_frames(raw).collect()}
    assert set(rows) == {1, 4}
    r = rows[1]
    assert r["title"] == "Backend v2" and r["company_name"] == "가나"
    assert r["content"] == "a\n\nb" and r["homepage_url"] == "http://www.g.kr"
    assert r["deadline_dtm"] == dt.datetime(2024, 5, 1, 23, 59, 59, 999000)
    c = spark.createDataFrame([], "page_id bigint, kind string, url string, fetched_at timestamp_ntz, html string")
    reasons = sorted(((r["source_id"], r["reason"]) for r in
                      ingest.feed_quarantine_frames(raw, raw.limit(0), c).collect()), key=repr)
    want = [(1, "duplicate"), (2, "inactive"), (None, "bad_json"), (None, "no_id"), (4, "no_title")]
    assert reasons == sorted(want, key=repr)


def test_feed_c_listing_and_detail(spark):
    # Made-up pages in the listing and detail layout of source C.
    listing = ('<div class="post_list">'
               '<div class="post_item"><a class="corp_name">(주)가</a><h2 class="post_title">'
               '<a href="/v?rec_idx=11" title="t">제목 하나</a></h2><p class="place">서울 전체</p>'
               '<p class="due">~ 05/07(화)</p></div>'
               '<div class="post_item"><a class="corp_name">나</a><h2 class="post_title"></h2>'
               '<p class="place">재택</p><p class="due">채용시</p></div>'
               '<div class="post_item"><a class="corp_name">다(주)</a><h2 class="post_title">'
               '<a href="/v?rec_idx=12">제목 둘</a></h2><p class="place">부산 해운대구</p>'
               '<p class="due">오늘마감</p></div></div>')
    detail = ('<title>제목 하나 | 가 회사</title><h1 class="detail_title">제목 하나</h1>'
              '<dl class="summary"><dt>급여</dt><dd>월급 300 만원</dd></dl><div class="detail_body">본문<br>끝</div>'
              '<dl class="dates"><dt>시작일</dt><dd>2024.03.26</dd></dl>'
              '<div class="corp_info"><dl class="attrs"><dt>사원수</dt><dd>50 명</dd><dt>설립일</dt>'
              '<dd>2010년 3월 1일</dd><dt>홈페이지</dt><dd>www.x.kr</dd><dt>모름</dt><dd>?</dd></dl></div>')
    pages = spark.createDataFrame([(1, "list", "u", T0, listing), (11, "detail", "u", T0, detail)],
                                  "page_id bigint, kind string, url string, fetched_at timestamp_ntz, html string")
    blocks = ingest.feed_c_listing_extract_frames(pages).orderBy("block_no").collect()
    assert [(b["block_no"], b["rec_idx"], b["title"]) for b in blocks] == [(1, 11, "제목 하나"), (3, 12, "제목 둘")]
    norm = {r["rec_idx"]: r for r in ingest.feed_c_normalize_frames(pages).collect()}
    assert norm[11]["salary"] == 36_000_000 and norm[11]["address_lower"] == "전체"
    assert norm[11]["company_name"] == "가" and norm[12]["company_name"] == "다"
    assert norm[11]["posted_date"] == dt.date(2024, 3, 26) and norm[12]["content"] is None
    attrs = ingest.company_attr_pivot_frames(pages).collect()[0]
    assert (attrs["number_employees"], attrs["founded_year"], attrs["homepage_url"], attrs["company_name"]) == \
        (50, 2010, "http://www.x.kr", "가 회사")
    rejects = ingest.feed_quarantine_frames(pages.limit(0).select(F.lit(T0).alias("landed_at"), F.lit(1).alias("page"),
                                                                  F.lit("").alias("body")).limit(0),
                                            pages.limit(0).select(F.lit(T0).alias("landed_at"), F.lit(1).alias("page"),
                                                                  F.lit("").alias("body")).limit(0), pages).collect()
    assert [(r["source"], r["source_id"], r["reason"]) for r in rejects] == [("C", 1, "no_title")]


def test_feed_c_deadline_rolls_into_next_year_on_request(spark):
    from hirelake.operators.ingest import deadline_c
    df = spark.createDataFrame([("~ 01/05(금)",), ("~ 12/30(월)",), ("채용시",)], "t string")
    plain = [r[0] for r in df.select(deadline_c(F.col("t"), "2024-12-20 00:00:00")).collect()]
    rolled = [r[0] for r in df.select(deadline_c(F.col("t"), "2024-12-20 00:00:00", roll_year=True)).collect()]
    assert plain == [dt.datetime(2024, 1, 5), dt.datetime(2024, 12, 30), None]
    assert rolled == [dt.datetime(2025, 1, 5), dt.datetime(2024, 12, 30), None]
