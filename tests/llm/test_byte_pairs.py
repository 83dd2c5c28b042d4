"""Batched byte-pair merges against the tokenizers library."""

import hashlib
import os
import random

import numpy as np
import pytest
from conftest import tables
from tokenizers import Tokenizer

from contractflow.llm import byte_pairs as B

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(PATH)


def odd_texts():
    rng = random.Random(4)
    letters = "aAbeilnorstzäÉßΣσİıñ漢字가각ก็é́🙂👩‍👩‍👧  \u0085\x1c\x00'.,-_=<|>019½² \t\n\r\x0b\x0c"
    texts = ["".join(rng.choices(letters, k=rng.randrange(60))) for _ in range(1500)]
    texts += ["", " \n ", "a" * 5001, "=-" * 3000, "ha" * 777, "".join(rng.choices("abcdefghij", k=20_000))]
    texts += ["<|endoftext|>", "x<|startoftext|><|endoftext|>'S", "<|ENDOFTEXT|>", "<|endoftext| >", "I'll we'd IT'S 'tis", "Σας ΟΔΟΣ"]
    return texts + ["é ́x q̣̇", "각 ᄀ ᅡ"]


def test_ids_and_decoded_texts_equal_the_library(spark, library):
    texts = [None, *odd_texts()]
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], "doc_id long, text string, ids string, n int")
    model = B.load_model(PATH)
    rows = B.decode_documents(B.encode_documents(docs.repartition(3), model), model).collect()
    assert len(rows) == len(texts)
    for row in rows:
        expected = library.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        assert np.frombuffer(bytes(row.ids), "<u4").tolist() == expected, texts[row.doc_id]
        assert row.text == library.decode(expected, skip_special_tokens=False)


def test_query_gives_counts_and_checksums(spark, library):
    folder = tables("0.001")
    texts = dict(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect())
    rows = B.document_tokens(spark, folder).collect()
    assert len(rows) == len(texts)
    for row in rows:
        ids = library.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        decoded = library.decode(ids, skip_special_tokens=False)
        digests = [hashlib.sha256(c).hexdigest() for c in (np.array(ids, "<u4").tobytes(), decoded.encode())]
        assert [row.n_tokens, row.ids_sha256, row.decoded_sha256] == [len(ids), *digests]


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    model = B.load_model(PATH)
    assert B.decode_documents(B.encode_documents(docs, model), model).count() == 0
