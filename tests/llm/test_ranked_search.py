"""Ranked search against a plain scorer that looks at every document."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

from quarry.llm import ranked_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
CAPITALS = {ord(c): ord(c) + 32 for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"}


def plain_search(docs, items, k=10):
    held = [(i, Counter(TERM.findall((text or "").translate(CAPITALS)))) for i, text in docs]
    filled, total = sum(bool(c) for _, c in held), sum(sum(c.values()) for _, c in held)
    spread, found = Counter(t for _, c in held for t in c), []
    for item_id, text in items:
        scores = []
        for i, counts in held:
            damping = 10 + 90 * sum(counts.values()) * filled // max(total, 1)
            score = sum(math.floor(1000 * math.log((2 * filled + 2) / (2 * spread[t] + 1))) * (10**9 * counts[t] // (1000 * counts[t] + 8 * damping))
                        for t in set(TERM.findall((text or "").translate(CAPITALS))) if counts[t])
            scores += [(-score, i)] if score > 0 and i is not None else []
        found += [(item_id, rank + 1, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:k])]
    return sorted(found, key=str)


def searched(spark, docs, items, **settings):
    docs = spark.createDataFrame([(*d, 0) for d in docs], "doc_id long, text string, terms int").repartition(3)
    found = ranked_search.search(docs, spark.createDataFrame(items, "item_id long, text string"), **settings)
    return sorted(map(tuple, found.collect()), key=str)


def test_ranks_match_a_scan_of_all_documents(spark):
    rng = random.Random(5)
    words = [f"w{i}" for i in range(150)]
    text = lambda n: " ".join(rng.choices(words, [1 / (i + 1) for i in range(150)], k=n))
    docs = [(i, text(rng.randint(1, 80))) for i in range(400)]
    docs += [(400 + i, docs[7][1]) for i in range(30)]
    docs += [(900, None), (901, ""), (902, "... \x00 !"), (None, "w140 w141 w142"), (7, "w3 w3 W3"), (903, "Été été ÉTÉ w1_w2 K")]
    items = [(i, text(12)) for i in range(20)] + [(50, " ".join(words)), (51, None), (52, "unknown"), (None, "w9 w77"), (53, "été k"), (53, "w149")]
    assert searched(spark, docs, items) == plain_search(docs, items)


def test_items_are_searched_in_blocks(spark, monkeypatch):
    docs = [(i, f"a{i % 7} b{i % 3} c") for i in range(60)]
    items = [(i, f"a{i} b{i % 3}") for i in range(7)]
    monkeypatch.setattr(ranked_search, "TERMS", 3)
    assert len(list(ranked_search.item_blocks(iter(items)))) > 2
    assert searched(spark, docs, items, k=4) == plain_search(docs, items, 4)


def test_empty_tables(spark):
    assert searched(spark, [], [(1, "a")]) == [] == searched(spark, [(1, "a")], [])
