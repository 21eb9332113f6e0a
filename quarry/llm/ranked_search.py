"""Ranked lexical search: documents are grouped by which terms of an item they hold.

A first pass over the texts keeps, for each document, only the terms that items ask for. In the
second, every task turns its documents into bitmaps, one for each term. Those of an item's terms
join into one mask a document. A mask can't score above the sum of its terms' largest scores, so
masks are scored from the top until the next one can't enter the item's best documents.
"""

from __future__ import annotations

import math
import sys
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from quarry.session import cut_lineage

#: Terms that one pass over the documents looks for; more items than that take several passes.
TERMS = 500_000

#: Letters and digits of ASCII, capitals lowered, and all bytes of other characters; the rest parts terms.
_LOWERED = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32 for b in range(256))

#: Its number, item_id and the numbers of its terms.
Item = tuple[int, int | None, list[int]]


def terms(text: str | None) -> list[bytes]:
    """The terms of a text in order, as UTF-8."""
    return (text or "").encode().translate(_LOWERED).split()


def item_blocks(items: Iterator[Row]) -> Iterator[tuple[list[Item], dict[bytes, int]]]:
    """Items as numbers of their terms, and these numbers, in blocks of about ``TERMS`` terms."""
    block, numbers = [], {}
    for item, (item_id, text) in enumerate(items):
        block.append((item, item_id, [numbers.setdefault(term, len(numbers)) for term in dict.fromkeys(terms(text))]))
        if len(numbers) >= TERMS:
            yield block, numbers
            block, numbers = [], {}
    if block:
        yield block, numbers


def item_terms(docs: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    """``(doc_id, length, terms, times)``: which numbered terms each document holds, how often, and its terms in all."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text in batch["text"]:
                words = terms(text)
                held = Counter(filter(numbers.__contains__, words))
                rows.append((len(words), [numbers[w] for w in held], list(held.values())))
            yield pd.DataFrame(rows, columns=["length", "terms", "times"]).assign(doc_id=batch["doc_id"].astype("Int64"))

    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(count, "length long, terms array<int>, times array<long>, doc_id long")


def by_mask(postings: list[tuple[np.ndarray, np.ndarray]], documents: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Documents with any of the terms, the number of each one's mask, and the largest score of each mask."""
    masks = np.zeros((documents, -(-len(postings) // 64)), dtype=np.uint64)
    most = np.zeros(documents, dtype=np.int64)
    for i, (held, scores) in enumerate(postings):
        masks[held, i // 64] |= np.uint64(1 << i % 64)
        most[held] += scores.max(initial=0)
    found = np.flatnonzero(masks.any(axis=1))
    keys = masks[found, 0] if masks.shape[1] == 1 else np.ascontiguousarray(masks[found]).view(f"V{8 * masks.shape[1]}")[:, 0]
    _, first, group = np.unique(keys, return_index=True, return_inverse=True)
    return found, group, most[found[first]]


def best_documents(postings: list[tuple[np.ndarray, np.ndarray]], ids: np.ndarray, best: list[tuple[int, int]], k: int) -> list[tuple[int, int]]:
    """The ``k`` best of ``best`` and these documents, as ``(-score, doc_id)`` in order.

    ``postings`` has the places in ``ids`` of the documents that hold a term, and their scores for it.
    """
    postings = [posting for posting in postings if len(posting[0])]
    if not postings:
        return best
    found, group, most = by_mask(postings, len(ids))
    order = np.argsort(-most, kind="stable")
    sizes = np.cumsum(np.bincount(group)[order])
    rank = np.empty_like(order)
    rank[order] = np.arange(len(order))
    start = 0
    while start < len(order) and most[order[start]] > 0 and (len(best) < k or most[order[start]] >= -best[-1][0]):
        # Masks are scored some at a time: at least one, and as many as hold a few hundred documents.
        stop = max(start + 1, int(np.searchsorted(sizes, (sizes[start - 1] if start else 0) + 32 * k)))
        chosen = np.zeros(len(ids), dtype=bool)
        chosen[found[(rank[group] >= start) & (rank[group] < stop)]] = True
        total = np.zeros(len(ids), dtype=np.int64)
        for held, scores in postings:
            here = chosen[held]
            total[held[here]] += scores[here]
        places = np.flatnonzero(total)
        places = places[np.lexsort((ids[places], -total[places]))[:k]]
        best = sorted(best + [(-int(total[i]), int(ids[i])) for i in places])[:k]
        start = stop
    return best


def search(docs: DataFrame, items: DataFrame, k: int = 10, share: int = 90) -> DataFrame:
    """``(item_id, rank, doc_id, score)``: the ``k`` best of ``docs(doc_id, text)`` for each row of ``items(item_id, text)``.

    The score of a term grows with its occurrences in a document, saturating, and with its rarity
    in the corpus; long documents count less, by ``share`` percent of their length over the mean.
    It is a whole number, equal in every run. Equal scores rank by smaller doc_id. Only scores
    above 0 count, so items without text or with unknown terms alone give no rows. Documents
    without a doc_id count in the statistics but are not listed; rows that repeat a doc_id are
    listed each. Every row of ``items`` is an item of its own.
    """
    spark = docs.sparkSession
    results = spark.createDataFrame([], "item_id long, item int, doc_id long, score long")
    for block, numbers in item_blocks(items.select(F.col("item_id").cast("long"), "text").toLocalIterator()):
        held = cut_lineage(item_terms(docs, numbers))
        filled, total = held.agg(F.count_if(F.col("length") > 0), F.coalesce(F.sum("length"), F.lit(0))).first()
        weights = np.zeros(len(numbers), dtype=np.int64)
        for term, df in held.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
            weights[term] = math.floor(1000 * math.log((2 * filled + 2) / (2 * df + 1)))
        results = results.unionByName(held.where("doc_id is not null").mapInPandas(
            _ranker(block, weights, filled, total, k, share), "item_id long, item int, doc_id long, score long"))
    order = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    return results.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")


def _ranker(block: list[Item], weights: np.ndarray, filled: int, total: int, k: int, share: int):
    """A task's part of the search: the best documents of its partition for every item of the block."""
    def rank(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best: list[list[tuple[int, int]]] = [[] for _ in block]
        for batch in batches:
            ids, sizes = batch["doc_id"].to_numpy(), batch["terms"].map(len).to_numpy()
            if not sizes.sum():
                continue
            term, times = np.concatenate(batch["terms"].to_numpy()), np.concatenate(batch["times"].to_numpy())
            doc = np.repeat(np.arange(len(ids)), sizes)
            damping = 100 - share + share * batch["length"].to_numpy() * filled // total
            scores = weights[term] * (1_000_000_000 * times // (1000 * times + 8 * damping[doc]))
            order = np.argsort(term, kind="stable")
            term, doc, scores = term[order], doc[order], scores[order]
            for i, (_, _, wanted) in enumerate(block):
                starts, stops = np.searchsorted(term, wanted), np.searchsorted(term, wanted, side="right")
                best[i] = best_documents([(doc[a:b], scores[a:b]) for a, b in zip(starts, stops)], ids, best[i], k)
        rows = [(item_id, item, doc_id, -score) for (item, item_id, _), found in zip(block, best) for score, doc_id in found]
        yield pd.DataFrame(rows, columns=["item_id", "item", "doc_id", "score"]).astype({"item_id": "Int64"})

    return rank


cloudpickle.register_pickle_by_value(sys.modules[__name__])
