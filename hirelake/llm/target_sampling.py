"""Drawing the documents most like a target collection, by importance resampling.

Runs of consecutive words are hashed to a fixed number of buckets.  A bucket is worth
the logarithm of how much more often the target has it than the documents do, and a
document weighs the sum over its runs.  Adding Gumbel noise to the weights and taking
the highest sums draws without replacement, each document by its weight.

Texts are handled as Arrow columns: one kernel lowers the case, one splits all texts
into words, and the words are dictionary encoded.  Runs of words are formed from the
word numbers, shifted by one place for each further word, so only distinct runs are
ever written out and hashed.  A take gives every run its bucket's value, and sums over
the segments of the documents give the weights.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hirelake.llm.common import read, written

#: ASCII characters that separate words: all but letters and digits, after lower-casing.
BREAKS = r"[\x00-/:-`{-\x7f]+"
#: Characters of text whose words are held together.
SLICE_CHARS = 1 << 22


def _texts(column: pa.Array):
    """The column in consecutive parts of about ``SLICE_CHARS`` bytes."""
    size = np.cumsum(pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False)) // SLICE_CHARS
    cuts = np.r_[0, np.flatnonzero(np.diff(size)) + 1, len(column)]
    for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
        if b > a:
            yield column.slice(a, b - a)


def run_buckets(texts: pa.Array, longest: int, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bucket of every run of 1 to ``longest`` words, the number of its text, and each text's words."""
    lists = pc.split_pattern_regex(pc.ascii_lower(pc.fill_null(texts, "")), BREAKS)
    words, owner = pc.list_flatten(lists), pc.list_parent_indices(lists)
    real = pc.not_equal(words, "")
    encoded = words.filter(real).dictionary_encode()
    owner = owner.filter(real).to_numpy()
    names, word = encoded.dictionary, encoded.indices.to_numpy().astype(np.int64)

    found, owners = [], []
    runs, starts = names, word  # distinct runs of n words, and the run that starts at each word
    for n in range(1, longest + 1):
        if n > 1:
            starts, last = starts[:-1], word[n - 1:]
            inside = owner[:len(last)] == owner[n - 1:]
            pairs, which = np.unique((starts * len(names) + last)[inside], return_inverse=True)
            runs = pc.binary_join_element_wise(runs.take(pa.array(pairs // max(1, len(names)))),
                                               names.take(pa.array(pairs % max(1, len(names)))), " ")
            starts = np.zeros(len(last), np.int64)  # runs that leave their text are dropped below, and so are longer ones
            starts[inside] = which
        else:
            inside = np.ones(len(word), bool)
        bucket = np.fromiter((zlib.crc32(run) % buckets for run in runs.cast(pa.binary()).to_pylist()), np.int64, len(runs))
        found.append(bucket[starts[inside]])
        owners.append(owner[:len(inside)][inside])
    return np.concatenate(found), np.concatenate(owners), np.bincount(owner, minlength=len(texts))


def bucket_counts(docs: DataFrame, longest: int, buckets: int, text_col: str = "text") -> np.ndarray:
    """How often all texts have each bucket.  A task sends one row for each bucket it has."""

    def run(batches):
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for texts in _texts(batch.column(0)):
                total += np.bincount(run_buckets(texts, longest, buckets)[0], minlength=buckets)
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], names=["bucket", "n"])

    rows = docs.select(text_col).mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(buckets, np.int64)
    counts[rows["bucket"].to_numpy()] = rows["n"].to_numpy()
    return counts


def bucket_gains(target: np.ndarray, source: np.ndarray) -> np.ndarray:
    """floor(1000 * ln(ratio of the smoothed shares)) of each bucket."""
    n = len(source)
    return np.floor(1000 * np.log((target + 1.0) * (source.sum() + n) / ((source + 1.0) * (target.sum() + n)))).astype(np.int64)


def gumbel_noise(seed: int, id_: Column) -> Column:
    """Noise in thousandths that follows from the seed and the id."""
    digits = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(id_.cast("string"), F.lit(""))), 256), 1, 8)
    share = (F.conv(digits, 16, 10).cast("double") + 0.5) / float(1 << 32)
    return F.floor(-1000 * F.log(-F.log(share))).cast("long")


def _ranked(rows: DataFrame, order: list[Column]) -> DataFrame:
    """``rows`` with ``rank``, from 1 in this order.

    Spark sorts the rows over all tasks; the sizes of the sorted parts, one row for
    each, say where each part starts."""
    rows = written(rows.orderBy(*order).withColumn("place", F.monotonically_increasing_id()), "in-order")
    part = F.shiftright("place", 33)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy(part.alias("part")).agg(F.count("*").alias("n"), F.min("place").alias("first")).select(
        "part", (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first") + 1).alias("shift"))
    return (rows.withColumn("part", part).join(starts, "part")
            .withColumn("rank", F.col("place") + F.col("shift")).drop("part", "place", "shift"))


def resample(docs: DataFrame, target: DataFrame, percent: int = 10, least_words: int = 20, longest: int = 1,
             buckets: int = 10_000, seed: int = 2024, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: ``id_col``, n_features, weight, score and rank (null if not drawn).

    Of the rows with ``least_words`` words, ``percent`` in a hundred are drawn, rounded
    down.  Equal scores go to the smaller id, null ids last; repeated rows are ranked
    one after another.  Null and empty texts have no words and weigh 0.
    ``target`` has its texts in ``text_col`` too.
    """
    gains = bucket_gains(bucket_counts(target, longest, buckets, text_col), bucket_counts(docs, longest, buckets, text_col))
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = rows.select("id").schema.add("n_words", "long").add("n_features", "long").add("weight", "long")

    def weigh(batches):
        for batch in batches:
            at = 0
            for texts in _texts(batch.column(1)):
                bucket, owner, words = run_buckets(texts, longest, buckets)
                order = np.argsort(owner, kind="stable")
                total = np.r_[0, np.cumsum(gains[bucket[order]])]
                features = np.bincount(owner, minlength=len(texts))
                ends = np.cumsum(features)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(at, len(texts)), pa.array(words), pa.array(features), pa.array(total[ends] - total[ends - features])],
                    names=schema.names)
                at += len(texts)

    scored = written(rows.mapInArrow(weigh, schema).withColumn("score", F.col("weight") + gumbel_noise(seed, F.col("id"))), "target-scores")
    enough = F.col("n_words") >= least_words
    drawn = scored.filter(enough).count() * percent // 100
    ranked = _ranked(scored.filter(enough), [F.desc("score"), F.col("id").asc_nulls_last()])
    rank = F.when(F.col("rank") <= drawn, F.col("rank"))
    return (ranked.withColumn("rank", rank)
            .unionByName(scored.filter(~enough).withColumn("rank", F.lit(None).cast("long")))
            .select(F.col("id").alias(id_col), "n_features", "weight", "score", "rank"))


def benchmark_like_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The tenth of all stored documents drawn for their likeness to the benchmark texts."""
    return resample(read(spark, folder, "documents"), read(spark, folder, "benchmark"))
