"""Shared pieces of the text operators: table reads, written steps, running totals."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hirelake.session import run_dir

#: One run of white space: blank, tab, line feed, vertical tab, form feed, return.
BLANKS = r"[\x20\x09-\x0D]+"
#: One word: a run of anything else.
WORD = r"[^\x20\x09-\x0D]+"


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def written(df: DataFrame, job: str) -> DataFrame:
    """``df`` written under the shared checkpoint folder and read back.

    Later steps then neither recompute it nor depend on the executors that
    made it."""
    return written_once(df, job)[0]


def written_once(df: DataFrame, job: str) -> tuple[DataFrame, Callable[[], None]]:
    """As ``written``, with a function that removes the new folder when no later step needs it."""
    spark, path = df.sparkSession, run_dir(df.sparkSession, job)
    df.write.parquet(path)

    def remove() -> None:
        folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)

    return spark.read.schema(df.schema).parquet(path), remove


def text_of(column: str | Column) -> Column:
    """A text column with null as the empty text."""
    return F.coalesce(F.col(column) if isinstance(column, str) else column, F.lit(""))


def label(column: str | Column) -> Column:
    """A never-null name for a source: sorts as the source does, null last."""
    source = F.col(column) if isinstance(column, str) else column
    return F.when(source.isNull(), F.lit("1")).otherwise(F.concat(F.lit("0"), source.cast("string")))


def with_running_total(rows: DataFrame, group: list[str], bucket: str, order: list[Column],
                       value: Column, name: str) -> DataFrame:
    """Add ``name``, the sum of ``value`` over the rows of the group that come
    before this one, and ``<name>_all``, the group's total.

    ``bucket`` cuts a group into consecutive slices of its order, so that a group
    holding most of the table is summed by many tasks: slice totals are small and
    give each slice its start, and only rows within one slice are sorted together.
    ``rows`` is read twice; pass a written table.
    """
    keys = [*group, bucket]
    slices = rows.groupBy(*keys).agg(F.sum(value).alias("_slice"))
    before = Window.partitionBy(*group).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    starts = slices.select(
        *keys,
        F.coalesce(F.sum("_slice").over(before), F.lit(0)).alias("_start"),
        F.sum("_slice").over(Window.partitionBy(*group)).alias(f"{name}_all"))
    within = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (rows.join(starts, keys)
            .withColumn(name, F.col("_start") + F.coalesce(F.sum(value).over(within), F.lit(0)))
            .drop("_start"))
