"""Benchmark leaks: widespread, long and reworded copies, in texts and items made up of random words."""

import random

import pytest

from contractflow.llm import decontamination


def made_up(rng, count, words=20_000):
    return [f"w{rng.randrange(words)}" for _ in range(count)]


def leaks(spark, texts, items):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    return {(r.doc_id, r.item_id) for r in decontamination.find_leaks(docs, benchmark).collect()}


def test_item_in_a_third_of_the_documents(spark):
    rng = random.Random(1)
    items = [" ".join(made_up(rng, 30)) + "." for _ in range(20)]
    texts = [" ".join(made_up(rng, 50) + ([items[0]] if k % 3 == 0 else made_up(rng, 30))) for k in range(900)]
    texts[1] += " " + items[1]
    assert leaks(spark, texts, items) == {(k, 0) for k in range(0, 900, 3)} | {(1, 1)}


def test_item_that_is_every_document(spark):
    item = " ".join(made_up(random.Random(2), 15))
    assert leaks(spark, [item] * 200, [item]) == {(k, 0) for k in range(200)}


def test_long_items_word_for_word(spark):
    rng = random.Random(3)
    items = [" ".join(made_up(rng, size)) for size in (60, 180, 250, 1_500)]
    texts = [" ".join([*made_up(rng, 70), item, *made_up(rng, 70)]) for item in items]
    texts.append(" ".join(items[3].split()[:300]))
    assert leaks(spark, texts, items) == {(k, k) for k in range(4)}


def test_reworded_items_of_one_sentence(spark):
    rng = random.Random(4)
    items = [made_up(rng, 30) for _ in range(10)]
    reworded = [[w if k % 5 < 3 or k >= 25 else f"other{k}" for k, w in enumerate(item)] for item in items]
    without_answer = [item[:18] + made_up(rng, 12) for item in items]
    texts = [" ".join(made_up(rng, 40) + copy + made_up(rng, 40)) for copy in reworded + without_answer]
    assert leaks(spark, texts, [" ".join(item) for item in items]) == {(k, k) for k in range(10)}


def answered(spark, surroundings):
    rng = random.Random(5)
    item = made_up(rng, 30)
    copy = " ".join(item[:18] + made_up(rng, 12))
    texts = [f"{copy} zzz zz", copy, *(" ".join(made_up(rng, 80)) for _ in range(surroundings))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame([(0, " ".join(item), "zzz zz")], "item_id long, text string, answer string")
    return [r.doc_id for r in decontamination.find_leaks(docs, benchmark).collect()]


def test_given_answer_decides_a_rewording(spark):
    assert answered(spark, 50) == [0]


@pytest.mark.xfail(strict=True, reason="words kept by a rewording that fills the corpus weigh too little beside the replaced ones")
def test_rewording_that_fills_the_corpus(spark):
    assert answered(spark, 0) == [0]
