"""Near-duplicate vectors by a subspace pigeonhole join.

Unit vectors are turned by one random rotation, which spreads any difference over all axes, and
cut into low-dimensional blocks. Two vectors within a squared distance have at least one block
within its proportional share of it. Each block's range join offers candidates, and their union
is confirmed on the whole vectors in double precision.

Equal vectors form one class. Classes of a label are compared together until they outgrow
``DENSE``; then each block gets a grid over its first axes, finer the more vectors there are, and
a vector also visits the cells within reach. Cells of any size are compared in tiles. Tasks
return counts and one link per vector, never pairs.
"""

from __future__ import annotations

import itertools
import math
import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.components import connected_components
from quarry.session import cut_lineage

BLOCK = 8
TILE = 4_096
DENSE = 50_000
_CHUNK = 256


def rotation(width: int, seed: int = 7) -> np.ndarray:
    """A random orthogonal matrix, the same in every task."""
    return np.linalg.qr(np.random.default_rng(seed).standard_normal((width, width)))[0]


def cells(block: np.ndarray, depth: int, reach: float) -> Iterator[tuple[tuple[int, ...], bool]]:
    """Grid cells of the first ``depth`` axes within ``reach`` of a point; the first is its own."""
    at = block[:depth] / (2 * reach)
    home = np.floor(at).astype(int)
    side = np.where(at - home < 0.5, -1, 1)
    gap = np.minimum(at - home, 1 - (at - home))
    for moved in itertools.product((0, 1), repeat=depth):
        if (gap * moved) @ gap <= 0.25 + 1e-9:
            yield tuple((home + side * moved).tolist()), not any(moved)


def join_tile(left: pd.DataFrame, right: pd.DataFrame | None, threshold: float, block: int) -> pd.DataFrame:
    """``(vec_id, links, root)`` for vectors with links between two tiles, or inside one.

    ``block`` -1 takes the union over all blocks. Otherwise a pair counts in the first block that
    offers it, in the cell that is home to its smaller vec_id.
    """
    both = left if right is None else pd.concat([left, right])
    ids, copies, home = both["vec_id"].to_numpy(), both["copies"].to_numpy(), both["home"].to_numpy()
    unit = np.stack(both["unit"].to_numpy())
    turned = unit @ rotation(unit.shape[1])
    blocks = [turned[:, i:i + BLOCK] for i in range(0, unit.shape[1], BLOCK)]
    budget = [2 * (1 - threshold) * b.shape[1] / unit.shape[1] + 1e-12 for b in blocks]
    norms = [(b * b).sum(axis=1) for b in blocks]
    start = 0 if right is None else len(left)
    links, root = np.zeros(len(ids), dtype=np.int64), np.arange(len(ids))
    for low in range(0, len(left), _CHUNK):
        rows = np.arange(low, min(low + _CHUNK, len(left)))
        near = [norms[k][rows, None] + norms[k][None, start:] - 2 * blocks[k][rows] @ blocks[k][start:].T <= budget[k]
                for k in (range(len(blocks)) if block < 0 else range(block + 1))]
        offered = np.logical_or.reduce(near) if block < 0 else near[block] & ~np.logical_or.reduce(near[:block] or [np.zeros_like(near[0])])
        if right is None:
            offered &= np.arange(len(ids))[None, :] > rows[:, None]
        if block >= 0:
            offered &= np.where(ids[rows, None] < ids[None, start:], home[rows, None], home[None, start:])
        some = offered.any(axis=1)
        rows, offered = rows[some], offered[some]
        linked = offered & (unit[rows] @ unit[start:].T >= threshold)
        links[rows] += linked @ copies[start:]
        links[start:] += copies[rows] @ linked
        for i, mine in zip(rows, linked):
            if mine.any():
                groups = np.unique(root[np.append(start + np.flatnonzero(mine), i)])
                if len(groups) > 1:
                    root[np.isin(root, groups)] = groups[0]
    found = links > 0
    return pd.DataFrame({"vec_id": ids[found], "links": links[found], "root": ids[root[found]]})


def near_vectors(vectors: DataFrame, threshold: float = 0.98) -> DataFrame:
    """``(vec_id, n_links, component_id, kept)`` for every row of ``vectors(vec_id, embedding, label)``.

    Vectors are linked when their labels are equal and their cosine is ``threshold`` or more. A
    null, empty or zero vector, one with a null or non-finite component and one without label or
    vec_id is linked with nothing and kept. Within a label only vectors of one width are compared.
    Rows that repeat a vec_id count as vectors of their own.
    """
    def unit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for vector in batch["embedding"]:
                v = np.array([] if vector is None else vector, dtype=np.float64)
                norm = np.sqrt(v @ v) if np.isfinite(v).all() else 0.0
                out.append(v / norm if 0 < norm < np.inf else None)
            yield pd.DataFrame({"vec_id": batch["vec_id"], "label": batch["label"].astype("Int64"), "unit": out})

    units = cut_lineage(vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"), F.col("label").cast("long"))
                        .mapInPandas(unit, "vec_id long, label long, unit array<double>").withColumn("name", F.sha2(F.to_json(F.struct("unit")), 256)))
    usable = units.where("vec_id is not null and label is not null and unit is not null")
    classes = cut_lineage(usable.groupBy("label", "name").agg(F.min("vec_id").alias("head"), F.count("*").alias("copies"), F.first("unit").alias("unit")))
    largest = classes.groupBy("label").count().agg(F.max("count")).first()[0] or 0
    depth = min(BLOCK, max(0, math.ceil(2 * math.log(max(largest, 1) / DENSE))))

    def placed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        turns: dict[int, np.ndarray] = {}
        for batch in batches:
            rows = []
            for row in batch.itertuples(index=False):
                if not depth:
                    rows.append((*row, -1, f"{len(row.unit)}", True))
                    continue
                width = len(row.unit)
                if width not in turns:
                    turns[width] = rotation(width)
                turned = row.unit @ turns[width]
                reach = math.sqrt(2 * (1 - threshold) * BLOCK / len(turned))
                for k in range(math.ceil(len(turned) / BLOCK)):
                    part = turned[k * BLOCK:(k + 1) * BLOCK]
                    rows += [(*row, k, f"{len(turned)}:{cell}", home) for cell, home in cells(part, min(depth, len(part)), reach)]
            yield pd.DataFrame(rows, columns=["label", "vec_id", "copies", "unit", "block", "cell", "home"])

    spread = cut_lineage(classes.select("label", F.col("head").alias("vec_id"), "copies", "unit").mapInPandas(
        placed, "label long, vec_id long, copies long, unit array<double>, block int, cell string, home boolean"))
    key = ["label", "block", "cell"]
    sizes = spread.groupBy(*key).agg(F.ceil(F.count("*") / TILE).cast("int").alias("tiles"))
    own = F.pmod(F.xxhash64("vec_id"), F.col("tiles")).cast("int")
    tiled = (spread.join(sizes, key).withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
             .withColumn("i", F.least("own", "other")).withColumn("j", F.greatest("own", "other")))

    def compare(group: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        block, i, j = group[1], group[3], group[4]
        if i == j:
            return join_tile(rows, None, threshold, block)
        left, right = rows[rows["own"] == i], rows[rows["own"] == j]
        return join_tile(left, right, threshold, block) if len(left) and len(right) else pd.DataFrame({"vec_id": [], "links": [], "root": []})

    found = cut_lineage(tiled.select(*key, "i", "j", "own", "vec_id", "copies", "unit", "home").groupBy(*key, "i", "j")
                        .applyInPandas(compare, "vec_id long, links long, root long"))
    links = found.groupBy("vec_id").agg(F.sum("links").alias("links")).withColumnRenamed("vec_id", "head")
    groups = connected_components(found.select(F.col("vec_id").alias("a"), F.col("root").alias("b"))).withColumnRenamed("node", "head")
    known = classes.drop("unit").join(links, "head", "left").join(groups, "head", "left")
    result = units.select("vec_id", F.when(F.col("unit").isNotNull() & F.col("vec_id").isNotNull(), F.col("label")).alias("label"), "name").join(known, ["label", "name"], "left")
    return result.select(
        "vec_id", (F.coalesce("copies", F.lit(1)) - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
        F.coalesce("component", "head", "vec_id").alias("component_id")).withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))


cloudpickle.register_pickle_by_value(sys.modules[__name__])
