"""Exact de-duplication of texts behind a Bloom filter of repeated hashes.

Pass one counts how often each cell of a fixed-size filter is hit by the hashes
of all texts.  Pass two looks every row up: a hash whose two cells were both hit
more than once may be repeated.  Only those rows are shuffled and compared by
their SHA-256; all others are single for certain and pass straight through.

The filter is broadcast.  Its size is the parameter ``filter_bits`` and does not
follow the data: beyond about one row per ten bits more single rows take the
shuffled way, and results stay the same.

Texts are equal when they are identical after replacing each run of white space
by one blank; null counts as empty, so null, empty and missing texts are equal.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelake.llm.common import BLANKS, read, text_of, written

#: 64 Mbit: at most 2**20 broadcast words of 16 bytes.
FILTER_BITS = 1 << 26

#: What the report returns, for a table without null ids.
EXACT_COPIES_SQL = r"""
WITH t AS (
  SELECT doc_id, sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g')) AS text_sha256
  FROM documents)
SELECT doc_id, min(doc_id) OVER w AS keep_id, count(*) OVER w AS group_size,
       doc_id = min(doc_id) OVER w AS kept, text_sha256
FROM t WINDOW w AS (PARTITION BY text_sha256)
"""


def text_digest(text: str | Column) -> Column:
    """SHA-256 (lowercase hex) of the text with every run of white space as one blank."""
    return F.sha2(F.regexp_replace(text_of(text), BLANKS, " "), 256)


def _cells(digest: str, filter_bits: int) -> list[Column]:
    """The digest's two cells, one in each half of the filter."""
    half = filter_bits // 2
    part = lambda start: F.conv(F.substring(digest, start, 15), 16, 10).cast("long")
    return [F.pmod(part(1), F.lit(half)), F.pmod(part(16), F.lit(half)) + half]


def hit_cells(digests: DataFrame, digest: str, least_hits: int, filter_bits: int = FILTER_BITS) -> DataFrame:
    """Pass one: the filter's 64-bit words (``word``, ``bits``) with the cells hit ``least_hits`` times or more."""
    return (digests.select(F.explode(F.array(*_cells(digest, filter_bits))).alias("cell"))
            .groupBy("cell").agg(F.count("*").alias("hits")).filter(F.col("hits") >= least_hits)
            .groupBy(F.expr("cell div 64").alias("word"))
            .agg(F.expr("bit_or(shiftleft(1L, cast(cell % 64 as int)))").alias("bits")))


def with_hit_flag(rows: DataFrame, digest: str, cells: DataFrame, flag: str,
                  filter_bits: int = FILTER_BITS) -> DataFrame:
    """Pass two: add ``flag``, true where both cells of the digest are in the filter."""
    names = rows.columns
    hits = []
    for side, cell in enumerate(_cells(digest, filter_bits)):
        word, bits = f"_word{side}", f"_bits{side}"
        rows = (rows.withColumn(f"_cell{side}", cell)
                .join(F.broadcast(cells.select(F.col("word").alias(word), F.col("bits").alias(bits))),
                      F.expr(f"_cell{side} div 64 = {word}"), "left"))
        hits.append(F.expr(f"coalesce(shiftrightunsigned({bits}, cast(_cell{side} % 64 as int)) & 1, 0) = 1"))
    return rows.select(*names, (hits[0] & hits[1]).alias(flag))


def exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 filter_bits: int = FILTER_BITS) -> DataFrame:
    """One row per input row: the id that stays for its text and whether it is this row.

    Of equal texts the smallest id stays (null ids last); of repeated rows with
    that id, one.  Returns ``id_col``, keep_id, group_size, kept, text_sha256.
    """
    rows = written(
        docs.select(F.col(id_col).alias("id"), text_digest(text_col).alias("digest"))
        .withColumn("row", F.monotonically_increasing_id()), "exact-copies")
    flagged = with_hit_flag(rows, "digest", hit_cells(rows, "digest", 2, filter_bits),
                            "maybe_repeated", filter_bits)
    single = flagged.filter(~F.col("maybe_repeated")).select(
        "id", F.col("id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"),
        F.lit(True).alias("kept"), "digest")
    maybe = flagged.filter("maybe_repeated")
    # Written first: Spark then shuffles both sides for the join alone, and can split a large group.
    groups = written(maybe.groupBy(F.col("digest").alias("group_digest")).agg(
        F.min(F.struct(F.col("id").isNull().alias("no_id"), "id", "row")).alias("keep"),
        F.count("*").alias("group_size")), "copy-groups")
    compared = maybe.join(groups, F.col("digest") == F.col("group_digest")).select(
        "id", F.col("keep.id").alias("keep_id"), "group_size",
        (F.col("row") == F.col("keep.row")).alias("kept"), "digest")
    return single.unionByName(compared).select(
        F.col("id").alias(id_col), "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256"))


def drop_exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      filter_bits: int = FILTER_BITS) -> DataFrame:
    """The rows that stay, with all their columns: one for each different text."""
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"),
                       text_digest(text_col).alias("digest"))
    digests = written(rows.select("digest"), "text-digests")
    flagged = with_hit_flag(rows, "digest", hit_cells(digests, "digest", 2, filter_bits),
                            "maybe_repeated", filter_bits)
    order = F.struct(F.col(f"doc.{id_col}").isNull().alias("no_id"), F.col(f"doc.{id_col}").alias("id"))
    kept = (flagged.filter("maybe_repeated").groupBy("digest")
            .agg(F.min_by("doc", order).alias("doc")).select("doc"))
    return flagged.filter(~F.col("maybe_repeated")).select("doc").unionByName(kept).select("doc.*")


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Exact copies among all stored documents."""
    return exact_copies(read(spark, folder, "documents"))
