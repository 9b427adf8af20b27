"""Rows of the feed normalisers and company look-ups against plain Python over the raw documents."""

import datetime as dt
import json

from hirelake.operators import ingest
from hirelake.sources.tables import Tables


def documents(spark, folder, name):
    """(landed_at, page, document) of every readable body."""
    out = []
    for r in Tables(spark, folder).read(name).collect():
        try:
            out.append((r.landed_at, r.page, json.loads(r.body)))
        except ValueError:
            pass
    return out


def test_source_b_rows(spark, sf001, tmp_path):
    latest = {}
    for landed, page, d in documents(spark, sf001, "feed_b_raw"):
        if d.get("id") is not None and (landed, page) >= latest.get(d["id"], (dt.datetime.min, 0))[:2]:
            latest[d["id"]] = landed, page, d

    def won(salary):
        return salary * (10_000 if salary < 100_000_000 else 1) if salary else None

    def deadline(period):
        try:
            return dt.datetime.strptime(period.split("부터 ")[-1].replace("까지", ""), "%Y-%m-%d")
        except (AttributeError, ValueError):
            return None

    parts = ("description", "requirement", "preferredExperience", "additionalInformation")
    want = {}
    for id_, (landed, _, d) in latest.items():
        c = d.get("company") or {}
        want[id_] = (d.get("title"), c["name"].replace("(주)", "", 1) if c.get("name") is not None else None, won(d.get("minSalary")),
                     deadline(d.get("period")), "".join(d.get(p) or "" for p in parts), d.get("address"), c.get("employeesCount"),
                     c.get("homeUrl"), c.get("logoUrl"), landed)
    found = ingest.feed_b_normalize(spark, sf001, str(tmp_path / "unreadable"))
    assert {r[0]: tuple(r[1:]) for r in found.collect()} == want
    assert spark.read.parquet(str(tmp_path / "unreadable")).count() == (
        Tables(spark, sf001).feed_b_raw.count() - len(documents(spark, sf001, "feed_b_raw")))


def test_unreadable_bodies_are_written(spark, sf001, tmp_path):
    stored = Tables(spark, sf001).feed_a_raw
    broken = spark.createDataFrame([(dt.datetime(2024, 6, 1), 1, '{"id": 5, "posi')], stored.schema)
    stored.union(broken).write.parquet(str(tmp_path / "feed_a_raw.parquet"))
    rows = ingest.feed_a_normalize(spark, str(tmp_path), str(tmp_path / "unreadable"))
    assert rows.exceptAll(ingest.feed_a_normalize(spark, sf001)).count() == 0
    assert [r.body for r in spark.read.parquet(str(tmp_path / "unreadable")).collect()] == ['{"id": 5, "posi']


def test_first_company_of_source_b_wins(spark, sf001):
    want = {}
    for _, _, d in sorted(documents(spark, sf001, "feed_b_raw"), key=lambda r: (r[0], r[1], r[2].get("id") or 0)):
        c = d.get("company") or {}
        if c.get("name") is not None:
            want.setdefault(c["name"].replace("(주)", "", 1), (c.get("employeesCount"), c.get("address"), c.get("logoUrl"), c.get("homeUrl"), d.get("id")))
    columns = ["number_employees", "address", "image_url", "homepage_url", "first_source_id"]
    assert {r.company_name: tuple(r[c] for c in columns) for r in ingest.company_dedup_first(spark, sf001).collect()} == want


def test_places_of_feed_posts(spark, sf001):
    places = {r.address: r for r in Tables(spark, sf001).geo_places.collect()}
    uppers = {r.address: (r.address_upper, r.address_lower) for r in ingest.region_normalize(spark, sf001).collect()}
    for r in ingest.geocode_join(spark, sf001).collect():
        text = r.original_address
        whole = r.source == "C" and text is not None and "전체" in text
        key = None if text is None else text.split("전체")[0].rstrip(" ") if whole else text.split(",")[0]
        place, (upper, lower) = places.get(key), uppers.get(key, (None, None))
        assert (r.address_upper, r.address_lower) == (upper, "전체" if whole and upper else lower)
        assert (r.longitude, r.latitude) == ((place.longitude, place.latitude) if place else (None, None))


def test_whole_regions_of_source_c(spark):
    posts = spark.createDataFrame([("C", 1, "서울 전체"), ("A", 2, "서울 전체"), ("C", 3, "달 전체"), ("A", 4, "서울, 3층"), ("B", 5, None)],
                                  "source string, source_id bigint, original_address string")
    places = spark.createDataFrame([("서울", "서울 중구", 127.0, 37.5)], "address string, address_name string, longitude double, latitude double")
    found = {r.source_id: tuple(r[3:]) for r in ingest.geocode_join_frames(posts, places).collect()}
    none = (None,) * 4
    assert found == {1: ("서울시", "전체", 127.0, 37.5), 2: none, 3: none, 4: ("서울시", "중구", 127.0, 37.5), 5: none}
