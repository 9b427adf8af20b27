"""Typed access to the stored tables of one warehouse folder.

A warehouse folder holds one parquet table per name (``postings``, ``firms``,
``members``, ...).  Reads are lazy: column pruning and filter pushdown reach
the parquet scan because every query starts from these DataFrames.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class Tables:
    """Lazy handles on the tables stored under ``root``."""

    def __init__(self, spark: SparkSession, root: str, overrides: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.overrides = dict(overrides or {})

    def read(self, name: str) -> DataFrame:
        """The stored table ``name``, or the DataFrame given for it in ``overrides``
        (a micro-batch of new rows, a merged table from an earlier step)."""
        if name in self.overrides:
            return self.overrides[name]
        return self.spark.read.parquet(self.path(name))

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"

    def with_tables(self, **frames: DataFrame) -> "Tables":
        return Tables(self.spark, self.root, {**self.overrides, **frames})

    @cached_property
    def postings(self) -> DataFrame:
        return self.read("postings")

    @cached_property
    def firms(self) -> DataFrame:
        return self.read("firms")

    @cached_property
    def members(self) -> DataFrame:
        return self.read("members")

    @cached_property
    def member_likes(self) -> DataFrame:
        return self.read("member_likes")

    @cached_property
    def tag_terms(self) -> DataFrame:
        return self.read("tag_terms")

    @cached_property
    def geo_places(self) -> DataFrame:
        return self.read("geo_places")

    @cached_property
    def view_log(self) -> DataFrame:
        return self.read("view_log")

    @cached_property
    def like_log(self) -> DataFrame:
        return self.read("like_log")

    @cached_property
    def feed_a_raw(self) -> DataFrame:
        return self.read("feed_a_raw")

    @cached_property
    def feed_b_raw(self) -> DataFrame:
        return self.read("feed_b_raw")

    @cached_property
    def feed_c_raw(self) -> DataFrame:
        return self.read("feed_c_raw")

    def live_posts(self) -> DataFrame:
        """Posts that are not soft-deleted."""
        return live(self.postings)

    def live_firms(self) -> DataFrame:
        return live(self.firms)


def live(df: DataFrame) -> DataFrame:
    """Rows without a soft-delete marker."""
    return df.filter(F.col("deleted_dtm").isNull())
