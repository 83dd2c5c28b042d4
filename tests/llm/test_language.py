"""Language filter: held-out accuracy on the documents table, filter answers, and odd texts."""

import numpy as np
from conftest import tables
from pyspark.sql import functions as F

from contractflow.llm import language


def test_held_out_accuracy(spark):
    folder = tables("0.1")
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang", "text")
    rows = language.document_languages(spark, folder).join(docs, "doc_id").where("held_out")
    right, total = rows.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*")).first()
    assert total > 1500 and right > 0.97


def test_filter_holds_every_trained_language(spark):
    # Made-up words; "shared" is used in both languages.
    texts = [("aa", "mono tono shared ")] * 5 + [("bb", "kiri viri shared ")] * 4
    train = spark.createDataFrame([(t * (i + 1), lang) for i, (lang, t) in enumerate(texts)], "text string, lang string")
    model = language.train_filter(train)
    assert model.languages == ["aa", "bb"]

    def languages_of(word):
        gram = np.uint64(int.from_bytes(word.encode(), "big"))
        found = np.uint64(3)
        for factor in language._FACTORS[: language.LOOKUPS]:
            found &= model.slots[gram * factor >> np.uint64(64 - language.SLOT_BITS)]
        return int(found)

    assert [languages_of(w) for w in ("tono", "viri", "hare", "zzzz")] == [1, 2, 3, 0]
    odd = [None, "", " 12 ?!", "…", "mono", "VIRI", "中文", "x"]
    docs = spark.createDataFrame([(i, t, 0.5) for i, t in enumerate(odd)], "doc_id long, text string, score double")
    found = {r.doc_id: (r.lang_pred, r.score) for r in language.identify_languages(docs, model).collect()}
    assert [found[i][0] for i in range(8)] == ["und", "und", "und", "und", "aa", "bb", "aa", "aa"]
    assert all(0 <= s <= 1 for _, s in found.values())
    assert language.identify_languages(docs.limit(0), model).count() == 0
    nothing = language.train_filter(train.limit(0))
    assert {r.lang_pred for r in language.identify_languages(docs, nothing).collect()} == {"und"}
