"""The pipeline's stages over a small stored table, against what each is to keep."""

import os

import tiktoken

import corpus_pipeline
from hirelake.llm import byte_bpe
from tests.llm.rows import documents, prose


def test_every_stage_acts_and_clean_texts_stay(spark, tmp_path):
    clean = {i: prose(1000 + i, 300) for i in range(30)}
    rows = [(i, text, "s0", None) for i, text in clean.items()]
    rows += [(500 + i, clean[i], "s0", "copy") for i in range(5)]
    rows += [(600 + i, clean[i] + " one more", "s0", "near") for i in range(10, 15)]
    rows += [(700, "too short", "s0", None), (701, "spam " * 400, "s0", None), (702, None, None, None)]
    rows += [(None, prose(2000, 300), "s0", None), (None, prose(2001, 300), "s0", None)]
    spark.createDataFrame(rows, documents(spark).schema).repartition(3).write.parquet(str(tmp_path / "documents.parquet"))

    out = corpus_pipeline.run(spark, str(tmp_path)).collect()
    vocabulary = byte_bpe.Vocabulary.load(os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.VOCABULARY))
    plain = tiktoken.Encoding("plain", pat_str=byte_bpe.SPLIT, mergeable_ranks=vocabulary.ranks, special_tokens={})
    found = {plain.decode(row.token_ids) for row in out}
    expected = {*clean.values(), prose(2000, 300), prose(2001, 300)}
    assert [text[-40:] for text in found - expected] == [] and found == expected and len(out) == len(found)


def test_an_empty_table_passes_all_stages(spark, tmp_path):
    documents(spark).limit(0).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
