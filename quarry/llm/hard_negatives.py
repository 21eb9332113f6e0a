"""Hard negatives by an inverted multi-index: rows of another label that score just below a positive.

Vectors are dealt into shards that a task can hold. In a shard both halves of the vectors have a
codebook of their own, and a pair of codes is a cell. For an anchor, a half's code can't score
above its centre plus the code's radius. A heap visits cells by the sum of both bounds, from the
top, and ends when no cell left can add to any window of scores that the anchor asks for. Results
are exact whatever the codebooks; these only decide how early a visit ends.
"""

from __future__ import annotations

import heapq
import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import cut_lineage

#: Components of all vectors of a shard, vectors that a cell holds on average, and rows that a codebook learns from.
SHARD, CELL, SAMPLE = 1 << 22, 256, 4_096

_ANY = 1 << 62


def codebook(half: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Centres of ``size`` clusters, each row's cluster, and each cluster's radius over all rows."""
    sample = half[np.linspace(0, len(half) - 1, min(len(half), SAMPLE)).astype(int)]
    centres = sample[np.linspace(0, len(sample) - 1, size).astype(int)]

    def nearest(rows: np.ndarray) -> np.ndarray:
        return np.argmin((centres * centres).sum(axis=1) - 2 * rows @ centres.T, axis=1)

    for _ in range(8):
        code = nearest(sample)
        centres = np.stack([sample[code == i].mean(axis=0) if (code == i).any() else centres[i] for i in range(size)])
    code, radius = nearest(half), np.zeros(size)
    np.maximum.at(radius, code, np.linalg.norm(half - centres[code], axis=1))
    return centres, code, radius


class MultiIndex:
    """Vectors of one width in the cells of two half-space codebooks."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, values: np.ndarray):
        self.middle = values.shape[1] // 2
        size = int(np.ceil(np.sqrt(len(values) / CELL)))
        books = [codebook(half, size) for half in (values[:, :self.middle], values[:, self.middle:])]
        self.books = [(centres, radius) for centres, _, radius in books]
        cell = books[0][1] * size + books[1][1]
        order = np.argsort(cell, kind="stable")
        self.ids, self.labels, self.values = ids[order], labels[order], values[order]
        self.starts = np.searchsorted(cell[order], np.arange(size * size + 1)).reshape(-1)

    def cells(self, anchor: np.ndarray) -> Iterator[tuple[float, float, slice]]:
        """Highest and lowest possible score of each cell and its rows, highest bound first."""
        orders, highs, lows = [], [], []
        for half, (centres, radius) in zip((anchor[:self.middle], anchor[self.middle:]), self.books):
            score, reach = centres @ half, np.linalg.norm(half) * radius
            slack = 1e-9 * (1 + np.abs(score) + reach)
            order = np.argsort(-(score + reach + slack))
            orders.append(order.tolist())
            highs.append((score + reach + slack)[order].tolist())
            lows.append((score - reach - slack)[order].tolist())
        size = len(orders[0])
        heap = [(-highs[0][0] - highs[1][0], 0, 0)]
        while heap:
            bound, i, j = heapq.heappop(heap)
            cell = orders[0][i] * size + orders[1][j]
            yield -bound, lows[0][i] + lows[1][j], slice(self.starts[cell], self.starts[cell + 1])
            if j + 1 < size:
                heapq.heappush(heap, (-highs[0][i] - highs[1][j + 1], i, j + 1))
            if j == 0 and i + 1 < size:
                heapq.heappush(heap, (-highs[0][i + 1] - highs[1][0], i + 1, 0))

    def best(self, own: int, label: int, anchor: np.ndarray, windows: list[tuple[int, int]], same: bool, k: int) -> list[list[tuple[int, int]]]:
        """For each window ``(low, high)`` of scores the ``k`` best rows in it, as ``(-score, vec_id)``.

        Only rows of the anchor's label count if ``same``, else only those of others.
        """
        found: list[list[tuple[int, int]]] = [[] for _ in windows]
        need = [low if low <= high else np.inf for low, high in windows]
        top = max((high for low, high in windows if low <= high), default=-np.inf)
        for high, low, rows in self.cells(anchor):
            if high < min(need):
                break
            if low > top or rows.start == rows.stop:
                continue
            scores = self.values[rows] @ anchor
            use = ((self.labels[rows] == label) == same) & (self.ids[rows] != own) & (scores >= min(need)) & (scores <= top)
            if not use.any():
                continue
            scores, ids = scores[use], self.ids[rows][use]
            for i, (_, most) in enumerate(windows):
                hits = np.flatnonzero((scores >= need[i]) & (scores <= most))
                if len(hits):
                    hits = hits[np.lexsort((ids[hits], -scores[hits]))[:k]]
                    found[i] = sorted(found[i] + list(zip((-scores[hits]).tolist(), ids[hits].tolist())))[:k]
                    if len(found[i]) == k:
                        need[i] = -found[i][-1][0]
        return found


def best_in_windows(rows: DataFrame, anchors: DataFrame, shards: int, same: bool, k: int) -> DataFrame:
    """``(anchor_id, name, score, vec_id, rank)``: the ``k`` best rows in each window of each anchor.

    ``anchors(vec_id, label, values, windows)`` go to every shard of ``rows(vec_id, label, values)``.
    A task builds its shard's index first and then takes anchors batch by batch.
    """
    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, indexes = [], None
        for batch in batches:
            held.append(batch[batch["windows"].isna()])
            asked = batch[batch["windows"].notna()]
            if not len(asked):
                continue
            if indexes is None:
                stored = pd.concat(held)
                indexes = {width: MultiIndex(part["vec_id"].to_numpy(), part["label"].to_numpy(), np.stack(part["values"].to_numpy()))
                           for width, part in stored.groupby(stored["values"].map(len))}
            held, found = [], []
            for vec_id, label, values, windows in asked[["vec_id", "label", "values", "windows"]].itertuples(index=False):
                if len(values) in indexes:
                    best = indexes[len(values)].best(vec_id, label, values, [(w["low"], w["high"]) for w in windows], same, k)
                    found += [(vec_id, w["name"], w["high"], int(-score), other) for w, part in zip(windows, best) for score, other in part]
            yield pd.DataFrame(found, columns=["anchor_id", "name", "high", "score", "vec_id"])

    dealt = rows.withColumn("shard", F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int")).unionByName(
        anchors.withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))), allowMissingColumns=True)
    found = dealt.repartitionById(shards, "shard").sortWithinPartitions(F.col("windows").isNotNull(), "vec_id").mapInPandas(
        search, "anchor_id long, name long, high long, score long, vec_id long")
    order = Window.partitionBy("anchor_id", "name").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 5, least: int = 80, scale: int = 256) -> DataFrame:
    """``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)`` for the rows where ``anchors`` holds.

    ``vectors(vec_id, embedding, label)``. Components are multiplied by ``scale`` and rounded down,
    and a score is the inner product of two such vectors, a whole number, exact below 2**53. An
    anchor's positives are the ``positives`` best other rows of its label. For each, the best rows of
    other labels that score from ``least`` percent of the positive's score up to all of it are its
    negatives. Equal scores rank by smaller vec_id. Rows with a null in any column, an empty
    vector, or a null or non-finite component take no part. Rows that repeat a vec_id count once, as
    the smallest by label and vector. Vectors of different widths never meet.
    """
    values = F.transform(F.col("embedding").cast("array<double>"), lambda x: F.floor(x * scale).cast("double"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & (F.size("embedding") > 0) & finite)
    whole = usable.select(F.col("vec_id").cast("long"), F.struct(
        F.col("label").cast("long").alias("label"), values.alias("values"), F.coalesce(anchors, F.lit(False)).alias("anchor")).alias("row"))
    rows = cut_lineage(whole.groupBy("vec_id").agg(F.min("row").alias("row")).select("vec_id", "row.*"))
    components = rows.agg(F.sum(F.size("values"))).first()[0] or 0
    shards = max(rows.sparkSession.sparkContext.defaultParallelism, -(-components // SHARD))
    asking, stored = rows.where("anchor").drop("anchor"), rows.drop("anchor")

    def window(name: Column, low: Column, high: Column) -> Column:
        return F.struct(name.cast("long").alias("name"), low.cast("long").alias("low"), high.cast("long").alias("high"))

    everything = F.array(window(F.lit(None), F.lit(-_ANY), F.lit(_ANY)))
    nearest = best_in_windows(stored, asking.withColumn("windows", everything), shards, True, positives)
    lowest = F.ceil(F.col("score") * least / 100)
    windows = nearest.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(window(F.col("vec_id"), lowest, F.col("score"))).alias("windows"))
    found = best_in_windows(stored, cut_lineage(asking.join(windows, "vec_id")), shards, False, negatives)
    return found.select("anchor_id", F.col("name").alias("positive_id"), "rank", F.col("vec_id").alias("negative_id"),
                        F.col("high").alias("positive_score"), F.col("score").alias("negative_score"))


cloudpickle.register_pickle_by_value(sys.modules[__name__])
