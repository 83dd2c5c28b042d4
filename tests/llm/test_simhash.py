"""SimHash groups against a brute-force comparison of all pairs."""

import random
import re

import numpy as np
import xxhash
from pyspark.sql import functions as F

from contractflow.llm import simhash
from contractflow.llm.components import connected_components


def plain_fingerprint(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    if not words:
        return 0
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints, radius):
    root = {d: d for d in prints}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    ids = sorted(prints)
    for k, a in enumerate(ids):
        for b in ids[k + 1 :]:
            if bin(prints[a] ^ prints[b]).count("1") <= radius:
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {d: find(d) for d in ids}


def test_groups_equal_all_pairs(spark):
    rng = random.Random(5)
    vocabulary = [f"Wörd{i}" for i in range(300)]
    texts = {0: None, 1: "", 2: " \n", 3: "one", 4: "ONE", 5: "a b c", 6: "É b"}
    for i in range(7, 120):
        if i % 3:
            base = (texts[rng.randrange(7, i)] if i > 20 else " ".join(rng.choices(vocabulary, k=400))).split()
            base[rng.randrange(len(base))] = "changed"
            texts[i] = " ".join(base)
        else:
            texts[i] = "\t".join(rng.choices(vocabulary, k=rng.randrange(1, 400)))
    docs = spark.createDataFrame([(i, t, "x") for i, t in texts.items()], "doc_id long, text string, fingerprint string")
    expected = {i: plain_fingerprint(t) for i, t in texts.items()}
    groups = plain_groups(expected, 4)
    rows = simhash.near_duplicate_groups(docs).collect()
    assert {r.doc_id: r.fingerprint & (2**64 - 1) for r in rows} == expected
    assert {r.doc_id: r.component_id for r in rows} == groups
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(groups.values()))


def test_many_tiles_lose_no_link(spark):
    rng = np.random.default_rng(3)
    seeds = rng.integers(0, 2**63, 60, dtype=np.uint64)
    prints = {int(s) for s in seeds}
    for s in seeds:
        for _ in range(6):
            s ^= np.uint64(1) << np.uint64(rng.integers(64))
            s ^= np.uint64(1) << np.uint64(rng.integers(64))
            prints.add(int(s))
    rows = [(int(np.uint64(p).view(np.int64)), i) for i, p in enumerate(sorted(prints))]
    table = spark.createDataFrame(rows, "fingerprint long, doc long")
    links = connected_components(simhash.fingerprint_links(table, radius=4, tile_rows=25))
    roots = {r.node: r.root for r in links.collect()}
    expected = plain_groups({i: p & (2**64 - 1) for p, i in rows}, 4)
    assert {i: roots.get(i, i) for _, i in rows} == expected


def test_components_of_long_chains(spark):
    chain = spark.range(1, 3000).select(F.col("id"), (F.col("id") - 1).alias("before")).repartition(7)
    rows = connected_components(chain.union(chain.select("before", "id"))).collect()
    assert len(rows) == 2999 and {r.root for r in rows} == {0}


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert simhash.near_duplicate_groups(docs).count() == 0
    assert simhash.drop_near_duplicates(docs).count() == 0
