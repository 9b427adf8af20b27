"""From raw documents to token ids: the stages of the training-data pipeline.

Each stage takes the session, the documents its predecessor left and the folder
of the stored tables, and returns a DataFrame.  All but the last return the
columns of the documents.  ``run`` writes each stage's result and reads it back,
so a lost executor never costs more than one stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelake.llm import byte_bpe, exact_dedup, jaccard_join, quality, source_mix
from hirelake.llm.common import read, written


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Texts that are long enough and do not mostly repeat themselves."""
    return quality.keep_good(docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document for each different text."""
    return exact_dedup.drop_exact_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group that shares four fifths of its five-word shingles.

    ``docs`` is a stored table, in which its file and place there tell a row apart."""
    row = F.md5(F.concat_ws(":", "_metadata.file_path", "_metadata.row_index"))
    return jaccard_join.drop_near_duplicates(docs, words=5, percent=80, row=row)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Sources at weights 5, 2, 1 in turn, none more than three times over."""
    return source_mix.repeat_rows(docs, [5, 2, 1])


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids in place of the texts."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.VOCABULARY)
    return byte_bpe.encode(docs, byte_bpe.Vocabulary.load(path))


STAGES = [
    ("quality rules", keep_good),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("source mix", mix_sources),
    ("byte-level BPE", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the stored documents."""
    docs = read(spark, folder, "documents")
    for name, stage in STAGES[:-1]:
        docs = written(stage(spark, docs, folder), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, folder)
