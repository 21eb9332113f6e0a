"""Near-duplicate documents: one-permutation MinHash, banded buckets and star-shaped candidates.

1. Every whole text becomes a set of hashed word shingles and a signature: the hash space is cut
   into equal bins, each bin keeps its smallest hash, and an empty bin copies a bin drawn by a
   hash of its own number until it meets a full one (optimal densification).
2. Texts with equal sets form one class, so copies cost one row each and are never paired.
3. Signatures are cut into bands; classes that agree on a band share a bucket. In each bucket one
   class, the one that meets most others over all its buckets, is the centre and is paired with
   the rest. Pairs are confirmed on full sets.
4. A bucket whose members still lie in different components may hide a link that runs past its
   centre. With their shingles ordered from rare to common, two linked texts share one of the first
   few. Texts of those buckets that share such a shingle meet in tiles of bounded weight: first as
   sketches, which prove most pairs too different, then the remaining texts on full sets.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm import shingles
from quarry.llm.components import connected_components
from quarry.llm.names import unused_name
from quarry.session import cut_lineage

ROWS = 6
#: Chance that a pair exactly at the threshold shares no bucket.
MISS = 1e-6
#: Shingles that a tile holds; every text counts for ``_LEAST`` more.
TILE = 1 << 18
_LEAST = 256
#: Counters that tell rare shingles from common ones.
SLOTS = 1 << 18
BROADCAST_ROWS = 2_000_000
_EMPTY = np.uint64(0xFFFFFFFFFFFFFFFF)


def bands_for(percent: int) -> int:
    """Bands of ``ROWS`` bins needed to miss a pair at the threshold with a chance of ``MISS`` at most."""
    return math.ceil(math.log(MISS) / math.log(1 - (percent / 100) ** ROWS))


def signatures(sets: list[np.ndarray], bins: int) -> np.ndarray:
    """One row of ``bins`` minima for each non-empty set of sorted hashes."""
    out = np.full((len(sets), bins), _EMPTY, dtype=np.uint64)
    for row, values in zip(out, sets):
        bin_of = ((values >> np.uint64(32)) * np.uint64(bins)) >> np.uint64(32)
        first = np.concatenate((np.ones(min(1, len(values)), bool), bin_of[1:] != bin_of[:-1]))
        row[bin_of[first].astype(np.int64)] = values[first]
    full = out != _EMPTY
    row, gap = np.nonzero(~full & full.any(axis=1)[:, None])
    attempt = 0
    while len(row):
        attempt += 1
        source = (shingles.mix(gap.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(attempt)) % np.uint64(bins)).astype(np.int64)
        hit = full[row, source]
        out[row[hit], gap[hit]] = out[row[hit], source[hit]]
        row, gap = row[~hit], gap[~hit]
    return out


def band_keys(signature: np.ndarray, bands: int) -> np.ndarray:
    """One 64-bit key for each row and band; the band's number is part of the key."""
    cut = signature.reshape(len(signature), bands, ROWS)
    key = np.broadcast_to(np.arange(1, bands + 1, dtype=np.uint64), cut.shape[:2])
    for k in range(ROWS):
        key = shingles.mix((key ^ cut[:, :, k]) * np.uint64(0xD6E8FEB86659FD93))
    return key


def _lists(values: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.concatenate(([0], np.cumsum(lengths))), pa.int32()), pa.array(values.view(np.int64)))


def _signed(percent: int, size: int):
    bands = bands_for(percent)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, len(whole), 1000):
                batch = whole.slice(at, 1000)
                sets = list(shingles.shingle_sets(batch["text"].to_pylist(), size))
                keys = band_keys(signatures(sets, bands * ROWS), bands)
                some = np.array([len(s) > 0 for s in sets])
                # Two sums of independently mixed members name a set.
                names = [np.array([shingles.mix(s ^ np.uint64(seed)).sum(dtype=np.uint64) for s in sets], dtype=np.uint64).view(np.int64) for seed in (1, 2)]
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"], pa.array([len(s) for s in sets], pa.int64()), *map(pa.array, names),
                     _lists(keys[some].ravel(), some * bands)], ["doc_id", "n_shingles", "set_a", "set_b", "bands"])

    return run


def _shingled(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, len(whole), 1000):
                batch = whole.slice(at, 1000)
                sets = list(shingles.shingle_sets(batch["text"].to_pylist(), size))
                sizes = np.array([len(s) for s in sets])
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"], _lists(np.concatenate(sets), sizes), pa.array(sizes, pa.int64()), pa.array(map(sketch, sets), pa.binary())],
                    ["doc_id", "shingles", "n", "sketch"])

    return run


def sketch(values: np.ndarray) -> bytes:
    """Parities of a set's hashes in at least twice as many slots as it has members, one bit each.

    The number of slots is a power of two, so a sketch folds to half its length by XOR. Two sketches
    of one length differ in no more bits than their sets differ in members.
    """
    slots = max(64, 1 << (2 * len(values) - 1).bit_length())
    counts = np.bincount((values.view(np.uint64) % np.uint64(slots)).astype(np.int64), minlength=slots)
    return np.packbits((counts & 1).astype(np.uint8)).tobytes()


def may_link(groups: np.ndarray, sizes: np.ndarray, sketches: list[bytes], percent: int) -> np.ndarray:
    """Which sets may have a link to one of another group; no set that has one is left out."""
    lengths = np.array([len(s) for s in sketches])
    out = np.zeros(len(sketches), dtype=bool)
    for length in np.unique(lengths):
        # Linked sets differ in size by 100 / percent at most, their sketches by the next power of two.
        longer = [np.flatnonzero(lengths == n) for n in np.unique(lengths) if length <= n <= length * 200 / percent]
        bits = np.concatenate([np.bitwise_xor.reduce(
            np.frombuffer(b"".join(sketches[i] for i in rows), dtype=np.uint64).reshape(len(rows), -1, length // 8), axis=1) for rows in longer])
        others = np.concatenate(longer)
        for place, i in enumerate(longer[0]):
            differ = np.bitwise_count(bits ^ bits[place]).sum(axis=1, dtype=np.int64)
            near = ((100 + percent) * differ <= (100 - percent) * (sizes[others] + sizes[i])) & (groups[others] != groups[i])
            out[others[near]] = True
            out[i] |= near.any()
    return out


def tile_links(ids: np.ndarray, groups: np.ndarray, sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links between sets of different groups; each found link joins its groups at once."""
    values, place = np.unique(np.concatenate(sets), return_inverse=True)
    sizes = np.array([len(s) for s in sets])
    starts = np.concatenate(([0], np.cumsum(sizes)[:-1]))
    groups, links = groups.copy(), []
    for i in range(len(ids)):
        if (groups == groups[i]).all():
            break
        mine = np.zeros(len(values), dtype=np.int32)
        mine[place[starts[i]:starts[i] + sizes[i]]] = 1
        common = np.add.reduceat(mine[place], starts)
        near = (100 * common >= percent * (sizes + sizes[i] - common)) & (groups != groups[i])
        for j in np.flatnonzero(near):
            if groups[j] != groups[i]:
                links.append((int(ids[i]), int(ids[j])))
                groups[groups == groups[j]] = groups[i]
    return links


def near_duplicates(docs: DataFrame, percent: int = 80, size: int = 5) -> DataFrame:
    """``(doc_id, n_shingles, component_id, kept)`` for every row of ``docs(doc_id, text)``.

    Documents are linked when 100 times the common shingles are at least ``percent`` times all
    shingles of both; ``component_id`` is the smallest doc_id reached by links and ``kept`` marks
    the document that has it. A text with fewer than ``size`` words is one shingle. A null or
    blank text has none, is linked with nothing and kept. Rows that repeat a doc_id are judged
    each by its own text; a row without doc_id is compared with nothing and kept.
    """
    signed = cut_lineage(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        _signed(percent, size), "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>"))
    classes = cut_lineage(signed.where("n_shingles > 0 and doc_id is not null").groupBy("set_a", "set_b").agg(F.min("doc_id").alias("head")))
    heads = (signed.join(classes, ["set_a", "set_b"]).where("doc_id = head")
             .select("doc_id", "n_shingles", F.explode("bands").alias("bucket")))
    groups = _components_of(docs, heads, percent, size)
    found = signed.drop("bands").join(classes, ["set_a", "set_b"], "left")
    found = found.join(groups.select(F.col("node").alias("head"), "component"), "head", "left")
    reached = F.when(F.col("n_shingles") > 0, F.coalesce("component", "head")).otherwise(F.col("doc_id"))
    return (found.select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), reached).alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))


def _components_of(docs: DataFrame, heads: DataFrame, percent: int, size: int) -> DataFrame:
    shared = heads.groupBy("bucket").agg(F.count("*").alias("members")).where("members > 1")
    members = cut_lineage(heads.join(shared, "bucket").distinct())
    mass = members.groupBy("doc_id").agg(F.sum("members").alias("mass"))
    weighed = members.join(mass, "doc_id")
    centres = weighed.groupBy("bucket").agg(F.max(F.struct("mass", (-F.col("doc_id")).alias("id"), "n_shingles")).alias("c"))
    pairs = _few(weighed.join(centres, "bucket").select("doc_id", (-F.col("c.id")).alias("centre"), "n_shingles", F.col("c.n_shingles").alias("n"))
             .where("doc_id != centre").where(100 * F.least("n", "n_shingles") >= percent * F.greatest("n", "n_shingles"))
             .select("doc_id", "centre").distinct())

    sets = cut_lineage(_only(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")), mass.select("doc_id"))
                       .mapInArrow(_shingled(size), "doc_id long, shingles array<long>, n long, sketch binary"))
    full = sets.select("doc_id", "shingles")
    central = _only(full, pairs.select(F.col("centre").alias("doc_id")).distinct())
    common = F.size(F.array_intersect("shingles", "other"))
    links = cut_lineage(
        full.join(pairs, "doc_id").join(central.select(F.col("doc_id").alias("centre"), F.col("shingles").alias("other")), "centre")
        .where(100 * common >= percent * (F.size("shingles") + F.size("other") - common))
        .select(F.col("doc_id").alias("a"), F.col("centre").alias("b")))
    groups = connected_components(links)

    placed = members.join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id"))
    spread = placed.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    unsettled = placed.join(spread, "bucket").select("doc_id", "component").distinct()
    rare = rare_shingles(sets, unsettled, percent)
    # Shingles often repeat the same company; one stands for all with the same members.
    shared = (rare.groupBy("shingle").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.max("smaller").alias("smaller"),
                                          F.sum("weight").alias("weight"), F.sum(F.xxhash64("doc_id").cast("decimal(38,0)")).alias("company"))
              .where("low < high and smaller").groupBy("company").agg(F.min(F.struct("shingle", "weight")).alias("s")).select("s.*"))
    tiles = F.ceil(F.col("total") / TILE).cast("int")
    own = F.pmod(F.xxhash64("doc_id"), tiles).cast("int")
    tiled = (rare.join(shared.withColumnRenamed("weight", "total"), "shingle").withColumn("own", own)
             .withColumn("other", F.explode(F.sequence(F.lit(0), tiles - 1)))
             .select("shingle", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "doc_id", "component"))

    def near(rows: pd.DataFrame) -> pd.DataFrame:
        found = may_link(rows["component"].to_numpy(), rows["n"].to_numpy(), list(rows["sketch"]), percent)
        return rows.loc[found, ["shingle", "i", "j", "doc_id", "component"]]

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        found = tile_links(rows["doc_id"].to_numpy(), rows["component"].to_numpy(), list(rows["shingles"]), percent)
        return pd.DataFrame(found, columns=["a", "b"], dtype="int64")

    tile = ["shingle", "i", "j"]
    close = tiled.join(sets.select("doc_id", "n", "sketch"), "doc_id").groupBy(*tile).applyInPandas(
        near, "shingle long, i int, j int, doc_id long, component long")
    more = cut_lineage(full.join(_few(close), "doc_id").groupBy(*tile).applyInPandas(compare, "a long, b long"))
    return groups if more.isEmpty() else connected_components(links.union(more))


def rare_shingles(sets: DataFrame, grouped: DataFrame, percent: int) -> DataFrame:
    """``(doc_id, component, weight, shingle, smaller)``: the rarest shingles of each text of ``grouped(doc_id, component)``.

    A linked text shares ``percent`` of its shingles at least, and the smaller one of two shares
    more: ``200 * percent / (100 + percent)``. So in any order that holds for all texts, both have a
    common shingle before the last shares of that size; ``smaller`` marks those that do for the
    smaller text. Rare shingles come first; counters that many shingles use blur that order, but
    never the result.
    """
    slot = F.pmod(F.col("shingle"), F.lit(SLOTS)).cast("int")
    counted = sets.select(F.explode("shingles").alias("shingle")).groupBy(slot.alias("slot")).agg(F.count("*").alias("n")).toPandas()
    load = np.zeros(SLOTS, dtype=np.int64)
    load[counted["slot"]] = counted["n"]

    def rarest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, len(whole), 1000):
                batch = whole.slice(at, 1000)
                first, smaller = [], []
                for values in batch["shingles"]:
                    values = values.values.to_numpy()
                    some = len(values) + percent * len(values) // -100 + 1
                    first.append(values[np.lexsort((values, load[values % SLOTS]))[:some]])
                    smaller.append(np.arange(some) <= len(values) + 2 * percent * len(values) // -(100 + percent))
                sizes = [len(f) for f in first]
                columns = [np.repeat(batch["doc_id"].to_numpy(), sizes), np.repeat(batch["component"].to_numpy(), sizes),
                           np.repeat([len(v) + _LEAST for v in batch["shingles"]], sizes), np.concatenate(first), np.concatenate(smaller)]
                yield pa.RecordBatch.from_arrays([*map(pa.array, columns)], ["doc_id", "component", "weight", "shingle", "smaller"])

    return cut_lineage(sets.join(_few(grouped), "doc_id").select("doc_id", "component", "shingles")
                       .mapInArrow(rarest, "doc_id long, component long, weight long, shingle long, smaller boolean"))


def _few(df: DataFrame) -> DataFrame:
    """``df``, written once. Up to ``BROADCAST_ROWS`` rows travel to what they are joined with, so texts and sets stay where they are."""
    df = cut_lineage(df)
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df


def _only(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Rows of ``docs`` with one of ``ids``."""
    return docs.join(_few(ids), "doc_id", "left_semi")


def keep_one_of_each(docs: DataFrame, percent: int = 80, size: int = 5) -> DataFrame:
    """``docs`` with one document of each group of near duplicates, all its columns unchanged.

    Of rows that repeat the kept doc_id, one stays.
    """
    name = unused_name(docs, "kept")
    found = (near_duplicates(docs, percent, size).where("doc_id is not null")
             .groupBy(F.col("doc_id").alias(name)).agg(F.count_if("kept").alias("rows")))
    # Far fewer documents go than stay; their ids travel to the texts, not the texts to a shuffle.
    others = _few(found.where("rows != 1"))
    single = docs.join(others.select(name), F.col("doc_id") == F.col(name), "left_anti")
    repeated = others.where("rows > 1").select(name)
    if repeated.isEmpty():
        return single
    return single.union(docs.join(repeated, F.col("doc_id") == F.col(name), "left_semi").dropDuplicates(["doc_id"]))


cloudpickle.register_pickle_by_value(sys.modules[__name__])
