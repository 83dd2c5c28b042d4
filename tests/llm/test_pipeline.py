"""The corpus pipeline on a small table: every stage's decision shows in the result."""

import os
import sys

from conftest import tables

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__)))))

import corpus_pipeline
from contractflow.llm import segmentation


def test_decisions_take_effect(spark, tmp_path):
    good = " ".join(f"word{i}" for i in range(90))
    item = " ".join(f"question{i}" for i in range(30))
    rows = [
        (1, good, "en", "a", len(good)),
        (2, good.upper(), None, "a", len(good)),
        (3, "too short", "en", None, 9),
        (4, None, "en", "a", None),
        (5, " ".join(f"other{i}" for i in range(90)) + f" {item} end", "en", "a", 1),
        (6, " ".join(f"third{i}" for i in range(90)) + " password = abcdef123456XYZ", "en", "a", 1),  # made up
    ]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(
        str(tmp_path / "documents.parquet")
    )
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    encoded = corpus_pipeline.run(spark, str(tmp_path))
    texts = {r.doc_id: r.text for r in segmentation.decode_documents(encoded, segmentation.default_model()).collect()}
    assert sorted(texts) == [1, 6]
    assert texts[1] == good and texts[6].endswith("password = [REDACTED]")


def test_all_but_the_last_stage_keep_the_columns(spark):
    docs = spark.read.parquet(f"{tables('0.001')}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, tables("0.001")).dtypes == docs.dtypes
