"""Shared fixtures: one local Spark session, DuckDB views over the samples."""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest

from hirelake.session import build_session

TABLES = ["postings", "firms", "members", "member_likes", "tag_terms", "geo_places", "view_log",
          "like_log", "feed_a_raw", "feed_b_raw", "feed_c_raw"]


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="hirelake-test-")
    session = build_session("local[4]", app_name="hirelake-tests", shuffle_partitions=8,
                            extra={"spark.ui.showConsoleProgress": "false", "spark.driver.memory": "4g",
                                   "spark.checkpoint.dir": os.path.join(scratch, "checkpoints")})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def duck(sf001):
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{sf001}/{name}.parquet')")
    yield con
    con.close()
