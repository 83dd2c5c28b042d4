"""N-best segmentation against an exhaustive search and against the sentencepiece library."""

import itertools
import random
import struct
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece

from contractflow.llm import segmentation as sp


def model_file(path, pieces):
    """Write a unigram model file with the given pieces and log probabilities; nothing is trained."""

    def field(number, kind, content):
        return bytes([number << 3 | kind]) + content

    def block(number, content):
        size, out = len(content), b""
        while size > 127:
            out, size = out + bytes([size & 127 | 128]), size >> 7
        return field(number, 2, out + bytes([size]) + content)

    special = [("<unk>", 0.0, 2), ("<s>", 0.0, 3), ("</s>", 0.0, 3)]
    body = b"".join(
        block(1, block(1, p.encode()) + field(2, 5, struct.pack("<f", s)) + field(3, 0, bytes([kind])))
        for p, s, kind in [*special, *((p, s, 1) for p, s in pieces)]
    )
    trainer = field(3, 0, b"\x01")
    normalizer = block(1, b"identity") + field(3, 0, b"\x01") + field(4, 0, b"\x00") + field(5, 0, b"\x01")
    path.write_bytes(body + block(2, trainer) + block(3, normalizer))
    return str(path)


@pytest.fixture(scope="module")
def unigram(tmp_path_factory):
    rng = random.Random(1)
    pieces = {"".join(rng.choices("abc", k=rng.randrange(1, 5))) for _ in range(40)} | set("abc.") | {"▁", "▁a", "▁ab"}
    scored = [(p, -rng.uniform(1, 9)) for p in sorted(pieces)]
    return model_file(tmp_path_factory.mktemp("model") / "small.model", scored)


def encode(encoder, text):
    """Best ids, their score and the next best of one text."""
    data = np.frombuffer((" " + text if text else "").encode(), np.uint8)
    result = encoder.encode(data, np.array([0, len(data)]))
    assert result.restored.all() or not encoder.model.byte_ids
    return result.ids.tolist(), float(result.scores[0]), result.others[0]


def every_way(model, text):
    if not text:
        return [(0.0, ())]
    found = []
    for size in range(1, min(len(text), model.longest) + 1):
        piece = model.ids.get(text[:size])
        if piece is not None:
            found += [(model.scores[piece] + s, (piece, *ids)) for s, ids in every_way(model, text[size:])]
        elif size == 1:
            found += [(model.unknown + s, (*model.encode_unknown(text[0]), *ids)) for s, ids in every_way(model, text[1:])]
    return found


def test_n_best_of_whole_texts_equals_exhaustive_search(unigram):
    model = sp.load_model(unigram)
    rng = random.Random(2)
    for text in ["", " ", "a", "é", ". .", *("".join(rng.choices("aabc. é", k=rng.randrange(1, 11))) for _ in range(150))]:
        ids, score, others = encode(sp.Encoder(model, 5), text)
        ways = sorted((round(s / sp.UNIT, 6) for s, _ in every_way(model, (sp.SPACE + text.replace(" ", sp.SPACE)) if text else "")), reverse=True)
        got = [score, *(s for s, _ in others)]
        assert [round(s, 6) for s in got] == pytest.approx(ways[:5], abs=1e-5), text
        distinct = {tuple(ids), *(tuple(sp.apply_edits(ids, edits)) for _, edits in others)}
        assert len(distinct) == len(got) or "é" in text


def test_best_equals_library(unigram):
    model, library = sp.load_model(unigram), sentencepiece.SentencePieceProcessor(model_file=unigram)
    encoder = sp.Encoder(model)

    def worth(ids):  # equal scores may come from different orders of the same pieces
        return pytest.approx(sum(model.scores[k] for k in ids) / sp.UNIT, abs=1e-4)

    for letters in itertools.product("abc ", repeat=5):
        text = "a" + "".join(letters)
        ids, score, others = encode(encoder, text)
        assert sum(model.scores[k] for k in ids) / sp.UNIT == worth(library.encode(text)), text
        listed = library.nbest_encode(text, nbest_size=2)
        assert [score, *(s for s, _ in others)][: len(listed)] == [worth(x) for x in listed], text


def test_documents_round_trip(spark):
    # Made up for this test; the third text is deliberately odd.
    texts = [None, "", "  Two  spaces\n\ttab ", "emoji 😀 \u0000 क्षि", "plain text, twice.", "plain text, twice.", "x" * 70_000, "w " * 30_000]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, ids int")
    model = sp.default_model()
    encoded = sp.encode_documents(docs, model)
    rows = {r.doc_id: r for r in encoded.collect()}
    assert all(r.restored for r in rows.values())
    assert rows[0].ids == rows[1].ids == [] and rows[4].ids == rows[5].ids
    assert {r.doc_id: r.text for r in sp.decode_documents(encoded, model).collect()} == {i: t or "" for i, t in enumerate(texts)}
    assert sp.encode_documents(docs.limit(0), model).count() == 0


def test_memory_does_not_grow_with_the_batch():
    encoder = sp.Encoder(sp.default_model())
    texts = [" plain text, twice." * 500] * 800
    batch = pa.RecordBatch.from_arrays([pa.array(range(len(texts))), pa.array(texts)], ["doc_id", "text"])
    tracemalloc.start()
    try:
        assert sum(rows.num_rows for rows in sp.encoded_batches(iter([batch]), encoder)) == len(texts)
        assert tracemalloc.get_traced_memory()[1] < 150 << 20
    finally:
        tracemalloc.stop()
