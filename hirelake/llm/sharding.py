"""Shards that all match the mixture of sources.

Proportional stratified interleaving: the rows of each source are shuffled by a
seed and ranked, a row's place is its rank as a fraction of its source, and the
whole table in order of these fractions is cut into equal runs.  Each run then
holds the same share of every source, and counts differ by one at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelake.llm.common import label, read, text_of, with_running_total, written

#: Slices of the seeded order that are ranked on their own.
SLICES = 4096


def mixture_shards(docs: DataFrame, shards: int, seed: int = 0, id_col: str = "doc_id",
                   text_col: str = "text", source_col: str = "source") -> DataFrame:
    """One row per input row with its shard and its gapless place (slot) in the shard.

    Returns ``id_col``, size (UTF-8 bytes of the text plus 16), text_crc32, shard,
    slot.  Null texts count as empty, null sources as one source; repeated rows are
    dealt out like any others; fewer rows than shards leave some shards empty.
    """
    text = text_of(text_col)
    rows = written(docs.select(
        F.col(id_col).alias("id"), label(source_col).alias("source"),
        (F.octet_length(text).cast("long") + 16).alias("size"), F.crc32(text).alias("crc"))
        .withColumn("draw", F.xxhash64(F.lit(seed), "id", "crc", "size"))
        .withColumn("slice", F.pmod(F.shiftright("draw", 32), F.lit(SLICES))), "shard-rows")
    tie = [F.col(c) for c in ("draw", "id", "crc", "size")]
    placed = written(
        with_running_total(rows, ["source"], "slice", tie, F.lit(1), "rank")
        .withColumn("place", (F.col("rank") + 0.5) / F.col("rank_all"))
        .withColumn("slice", F.floor(F.col("place") * SLICES)), "shard-places")
    ordered = with_running_total(placed, [], "slice", [F.col("place"), *tie, F.col("source")], F.lit(1), "at")
    shard = F.expr(f"at * {shards} div at_all")
    return ordered.select(
        F.col("id").alias(id_col), "size", F.col("crc").alias("text_crc32"),
        shard.cast("int").alias("shard"),
        (F.col("at") - F.expr(f"(({shards} - 1) + (at * {shards} div at_all) * at_all) div {shards}")).alias("slot"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All stored documents in forty shards with equal counts."""
    out = mixture_shards(read(spark, folder, "documents"), 40)
    return out.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                      F.lit(None).cast("int").alias("grown_shard"))
