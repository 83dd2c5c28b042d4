"""Removed passages against a brute-force index of all windows; suffix order against plain sorting."""

import random

import numpy as np

from contractflow.llm import repeats, suffixes


def test_suffix_order_equals_sorting():
    rng = random.Random(3)
    for letters, memory in (((1, 2), 10**9), ((1, 2, 3, 200), 50), ((0, 7), 10**9), ((5,), 10)):
        for _ in range(40):
            text = bytes(rng.choices(letters, k=rng.randrange(1, 400))) + b"\5\0"
            order = suffixes.suffix_order(np.frombuffer(text, np.uint8), memory)
            assert sorted(order.tolist()) == list(range(len(text) - 1))
            keys = [text[i : i + suffixes.DEPTH].ljust(suffixes.DEPTH, b"\0") for i in order]
            assert keys == sorted(keys)


def brute_force(texts, width=repeats.WIDTH):
    first = {}
    for i in sorted(texts):
        for p in range(len(texts[i]) - width + 1):
            first.setdefault(texts[i][p : p + width], i)
    result = {}
    for i, text in texts.items():
        gone = [False] * len(text)
        for p in range(len(text) - width + 1):
            if first[text[p : p + width]] < i:
                gone[p : p + width] = [True] * width
        spans = sum(g and not before for before, g in zip([False, *gone], gone, strict=False))
        result[i] = (len(text), sum(gone), spans, bytes(b for b, g in zip(text, gone, strict=True) if not g))
    return result


def test_removed_bytes_equal_brute_force(spark):
    rng = random.Random(9)

    def words(n):
        return " ".join("".join(rng.choices("aeiné", k=rng.randrange(1, 6))) for _ in range(n))

    shared = [words(n) for n in (9, 12, 30, 80)]
    texts = {0: None, 1: "", 2: "a" * 49, 3: "a" * 50, 4: "a" * 300, 5: "b" + "a" * 51 + "b"}
    for i in range(6, 90):
        parts = [words(rng.randrange(0, 40)) for _ in range(3)]
        for _ in range(rng.randrange(3)):
            parts.insert(rng.randrange(4), rng.choice(shared))
        text = rng.choice(["", " "]).join(parts)
        if i % 7 == 0:
            text = (texts[i - 3] or "")[: rng.randrange(40, 400)] + "X" + (texts[i - 5] or "")[13:]
        texts[i] = text
    rows = [(i, t, "x") for i, t in texts.items()] + [(20, texts[20], "x"), (None, texts[20], "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, doc string").repartition(5)
    expected = brute_force({i: (t or "").encode() for i, t in texts.items()})
    found = repeats.remove_repeats(docs).collect()
    assert len(found) == len(rows)
    for row in found:
        if row.doc_id is None:
            assert row.n_removed == 0
        else:
            assert (row.n_bytes, row.n_removed, row.n_spans, bytes(row.kept)) == expected[row.doc_id], row.doc_id
    assert repeats.remove_repeats(docs.limit(0)).count() == 0


def test_only_windows_of_several_documents_are_sorted():
    rng = np.random.default_rng(4)
    texts = [rng.integers(97, 123, 80, np.uint8) for _ in range(300)]
    texts[7][5:60] = texts[250][5:60]
    texts[7][[4, 60]] = 0  # the texts differ on both sides of the passage
    data, sizes = np.concatenate(texts), np.full(300, 80)
    starts, docs = np.arange(300) * 80, np.arange(300)
    spans = repeats.shared_spans(data, starts, sizes, docs)
    assert [x.tolist() for x in spans] == [[7 * 80 + 5, 250 * 80 + 5], [55, 55], [7, 250]]
    assert [x.tolist() for x in repeats.repeated_windows(data, *spans)] == [[250 * 80 + 5], [250 * 80 + 60]]
    assert all(len(x) == 0 for x in repeats.shared_spans(data, starts[:7], sizes[:7], docs[:7]))
