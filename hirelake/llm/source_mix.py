"""Mixing sources to target weights in blocks of equal word counts.

Every source gets a target: its weight's share of all words, but at most
``max_repeats`` times what it has, the excess going to the others by weight.

The mix is a fixed number of equal blocks of words, dealt out by Sainte-Laguë: a
source with n blocks asks for the next with its target divided by n + 1/2, and the
highest quotients win.  The blocks that a source wins are what the mix takes of it.
Where they miss its target by more than ``SLACK``, as they may for a source of a few
blocks, a part block makes up for it.  Blocks in the order in which they were won
form the shards, so each shard gets whole-number quotas close to the targets.  Each
source's documents, shuffled by a seed, form one stream of words; its blocks are
taken from the start of that stream, and again from the start once it is used up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hirelake.llm.common import WORD, label, read, text_of, with_running_total, written

#: Words of a mix over the words of a block.
BLOCKS = 1 << 16
SHARDS = 64
#: The share of a target by which whole blocks may miss it.
SLACK = 0.02
SLICES = 4096


def targets(sizes: DataFrame, weights: list[float], max_repeats: float) -> DataFrame:
    """Targets per source from (``source``, ``source_size``): one row per source.

    Weights repeat over the sources in order of their names.  Sources whose share
    would pass their limit take the limit; they are those with the smallest limit
    per weight, so one running sum in that order finds the level for the rest.
    """
    everything = Window.partitionBy().rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    ahead = Window.partitionBy().orderBy("limit_level", "source").rowsBetween(Window.unboundedPreceding, -1)
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          F.pmod(F.row_number().over(Window.orderBy("source")) - 1, F.lit(len(weights))) + 1)
    limit = F.col("source_size") * F.lit(float(max_repeats))
    levels = (sizes.withColumn("weight", weight).withColumn("limit_level", limit / F.col("weight"))
              .withColumn("level", (F.sum("source_size").over(everything) - F.coalesce(F.sum(limit).over(ahead), F.lit(0.0)))
                          / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(ahead), F.lit(0.0)))))
    level = F.min_by("level", F.when(F.col("level") <= F.col("limit_level"), F.col("limit_level"))).over(everything)
    return levels.withColumn("common", level).select(
        "source", "source_size",
        F.least(limit, F.coalesce(F.col("common") * F.col("weight"), limit)).alias("target"))


def block_quotas(goals: DataFrame, blocks: int = BLOCKS, shards: int = SHARDS) -> DataFrame:
    """The mix's blocks: (source, nth block of the source, won, shard).

    Those not won are what a target has beyond the blocks that its source won."""
    share = F.col("target") / F.sum("target").over(Window.partitionBy()) * blocks
    asked = (goals.withColumn("share", share).filter("share > 0")
             .select("source", "share", F.explode(F.expr("sequence(0L, cast(ceil(share) as bigint))")).alias("nth"))
             .withColumn("place", (F.col("nth") + 0.5) / F.col("share")))  # one over the quotient
    order = Window.orderBy("place", "source", "nth")
    seats = (asked.withColumn("won", F.row_number().over(order) <= blocks).filter("won or nth < share")
             .withColumn("part", F.when(F.col("won"), 1.0).otherwise(F.least(F.lit(1.0), F.col("share") - F.col("nth")))))
    before = F.coalesce(F.sum("part").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    return seats.select("source", "nth", "won",
                        F.least(F.floor(before * shards / blocks + 1e-6), F.lit(shards - 1)).cast("int").alias("shard"))


def _drawn(docs: DataFrame, seed: int, id_col: str, text_col: str, source_col: str) -> DataFrame:
    """``docs`` with ``mix``: its source's name, its words and its place in the seeded order."""
    text, id_ = text_of(text_col), F.col(f"`{id_col}`")
    size = F.regexp_count(text, F.lit(WORD)).cast("long")
    draw = F.xxhash64(F.lit(seed), id_, F.crc32(text))
    return docs.withColumn("mix", F.struct(
        label(source_col).alias("source"), size.alias("size"), F.pmod(F.shiftright(draw, 32), F.lit(SLICES)).alias("slice"),
        draw.alias("draw"), id_.alias("id"), F.crc32(text).alias("crc")))


_ORDER = ("slice", "draw", "id", "crc", "size")


def _taken(rows: DataFrame, weights: list[float], max_repeats: int, blocks: int, shards: int) -> DataFrame:
    """``rows`` (the fields of ``mix``) with what the mix takes of each."""
    goals = written(targets(rows.groupBy("source").agg(F.sum("size").alias("source_size")), weights, max_repeats), "mix-targets")
    quotas = written(block_quotas(goals, blocks, shards), "mix-blocks")
    won = F.coalesce("won_blocks", F.lit(0)) * F.col("block")
    words = F.when(F.abs(won - F.col("target")) <= SLACK * F.col("target"), won).otherwise(F.col("target"))
    takes = (goals.withColumn("block", F.sum("target").over(Window.partitionBy()) / blocks)
             .join(quotas.groupBy("source").agg(F.count_if("won").alias("won_blocks")), "source", "left")
             .withColumn("take", F.least(F.round(words).cast("long"), F.col("source_size") * max_repeats)).drop("won_blocks"))
    stream = with_running_total(rows, ["source"], "slice", [F.col(c) for c in _ORDER], F.col("size"), "start")
    passes = F.when(F.col("source_size") > 0, F.expr("take div source_size")).otherwise(F.lit(0))
    rest = F.when(F.col("source_size") > 0, F.expr("take % source_size - start")).otherwise(F.lit(0))
    mixed = (stream.join(takes, "source").withColumn("passes", passes)
             .withColumn("part", F.greatest(F.lit(0), F.least(rest, F.col("size"))))
             .withColumn("taken", (F.col("passes") * F.col("size") + F.col("part")).cast("long"))
             .withColumn("nth", F.when(F.col("taken") > 0, F.floor(F.col("start") / F.col("block")))))
    return mixed.join(quotas.drop("won"), ["source", "nth"], "left")


def mix_sources(docs: DataFrame, weights: list[float], max_repeats: int = 3, seed: int = 0,
                blocks: int = BLOCKS, shards: int = SHARDS, id_col: str = "doc_id",
                text_col: str = "text", source_col: str = "source") -> DataFrame:
    """One row per input row with the words the mix takes of it, repeats counted.

    Returns ``id_col``, size, source_size, target, taken and shard (of its first
    words in the mix; null where nothing is taken).  Null texts have no words, null
    sources form one source, last in order.  No document is taken more than
    ``max_repeats`` times; a source without words gets a target of 0.
    """
    rows = written(_drawn(docs.select(id_col, text_col, source_col), seed, id_col, text_col, source_col).select("mix.*"), "mix-rows")
    return _taken(rows, weights, max_repeats, blocks, shards).select(
        F.col("id").alias(id_col), "size", "source_size", "target", "taken", "shard")


def repeat_rows(docs: DataFrame, weights: list[float], max_repeats: int = 3, seed: int = 0,
                blocks: int = BLOCKS, id_col: str = "doc_id", text_col: str = "text",
                source_col: str = "source") -> DataFrame:
    """The mix as whole rows with all their columns, each as often as the mix takes it.

    The document at which a source's last pass ends is taken once more when at
    least half of its words are.  Rows without words go.  How often a row is taken
    follows from its source's number of passes and the last row of the part pass,
    so the texts are not shuffled.
    """
    rows = _drawn(docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"),
                              F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(source_col).alias("source")),
                  seed, "id", "text", "source").select("doc", "mix")
    mixed = _taken(written(rows.select("mix.*"), "mix-rows"), weights, max_repeats, blocks, SHARDS)
    ends = written(mixed.groupBy(F.col("source").alias("mix_source")).agg(
        F.max("passes").alias("passes"),
        F.max(F.when((F.col("part") > 0) & (2 * F.col("part") >= F.col("size")), F.struct(*_ORDER))).alias("last")), "mix-ends")
    once_more = F.coalesce(F.struct(*[F.col(f"mix.{c}") for c in _ORDER]) <= F.col("last"), F.lit(False)).cast("int")
    times = F.when(F.col("mix.size") > 0, F.col("passes") + once_more).otherwise(0).cast("int")
    return (rows.join(ends, F.col("mix.source") == F.col("mix_source"))
            .select(F.explode(F.array_repeat("doc", times)).alias("doc")).select("doc.*"))


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """All stored documents mixed with weights 5, 2, 1 over the sources in order."""
    return mix_sources(read(spark, folder, "documents"), [5, 2, 1])
