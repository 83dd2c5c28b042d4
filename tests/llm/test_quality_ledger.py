"""The rule ledger against a plain-Python count of the same measures."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from contractflow.llm import quality_ledger as q

# Made up for these tests.
TEXTS = [
    None,
    "",
    "   \n\t ",
    "one",
    "a b c a b c a b c",
    "a a a a a",
    "x y z\nx y z\n\n \nx y z ",
    "tab\tsep\x0bvertical\x0cform\rreturn é nbsp # $ <b> 100%",
    " ".join(f"w{i}" for i in range(70)),
    " ".join(f"w{i % 7}" for i in range(70)),
    "WOW!! " * 60,
    " ".join(f"w{i}***" for i in range(60)),
    " ".join(f"w{i * i % 977}" for i in range(30_000)),
]


def measures(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    counts = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if counts[w] > 1 for k in range(3)}
    seen, duplicates = set(), 0
    for line in (text or "").split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            duplicates += line in seen
            seen.add(line)
    symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return len(words), sum(map(len, words)), symbols, duplicates, len(covered)


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "x") for i, t in enumerate(TEXTS)] + [(3, "one", None)]
    return spark.createDataFrame(rows, "doc_id long, text string, n_words string")


def test_measures_equal_plain_count(docs):
    for row in q.rule_ledger(docs).collect():
        got = (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words)
        assert got == measures(TEXTS[row.doc_id]), row.doc_id


def test_keeps_rows_and_columns_of_good_documents(docs):
    kept = q.keep_good_documents(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {8}


def test_ablation_equals_reapplying_the_policy(docs):
    ledger = q.rule_ledger(docs).cache()
    for row in q.ablations(ledger).collect():
        bit = 1 << list(q.RULES).index(row.rule)
        assert row.rejected == ledger.where(F.col("failed_rules").bitwiseAND(F.lit(bit)) != 0).count()
        assert row.rejected_only_by_it == ledger.where(F.col("failed_rules") == bit).count()


def test_empty_table(docs):
    assert q.rule_ledger(docs.limit(0)).count() == 0
    assert q.keep_good_documents(docs.limit(0)).count() == 0


def test_main_path_has_no_python(docs):
    plan = q.keep_good_documents(docs)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan and "Pandas" not in plan
