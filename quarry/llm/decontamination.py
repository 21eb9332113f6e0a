"""Benchmark items inside documents: SimHash of item-sized windows, confirmed exactly.

A window can only resemble an item if it shares a word shingle with it, and the places of that
shingle in both say where the window starts. Each such window gets a SimHash of its shingles.
Fingerprints are cut into one more block than the radius has bits: within the radius, at least
one block agrees. Windows that pass are compared with the item by weighted shingles. Only
Spark's own functions touch the texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.names import unused_name
from quarry.llm.shingles import WORD
from quarry.session import cut_lineage

BITS = 64
#: At a similarity of 0.8 about 10 of 64 bits differ; 28 leaves room for items of few shingles.
RADIUS = 28
BROADCAST_ROWS = 1_000_000


def shingle_hashes(text: Column, size: int) -> Column:
    """Hashes of all runs of ``size`` words in order; a text with fewer words is one run."""
    lowered = F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    words = F.regexp_extract_all(lowered, F.lit(WORD), F.lit(0))

    def hashed(words: Column) -> Column:
        runs = F.transform(F.sequence(F.lit(0), F.greatest(F.size(words) - size, F.lit(0))),
                           lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(size)]))
        return F.when(F.size(words) > 0, runs)

    return F.transform(F.array(words), hashed)[0]


def simhash(hashes: Column) -> Column:
    """For each of 64 bits, whether most hashes have it set, as a string of 0 and 1."""
    return F.array_join(F.transform(F.sequence(F.lit(0), F.lit(BITS - 1)), lambda bit: F.when(F.aggregate(
        hashes, F.lit(0), lambda acc, h: acc + 2 * F.getbit(h, bit).cast("int") - 1) > 0, "1").otherwise("0")), "")


def within_radius(a: Column, b: Column, radius: int = RADIUS) -> Column:
    """Whether two fingerprints differ in at most ``radius`` bits; unequal in every block means no."""
    cuts = [round(i * BITS / (radius + 1)) for i in range(radius + 2)]
    block = F.lit(False)
    for low, high in zip(cuts, cuts[1:]):
        block |= F.substring(a, low + 1, high - low) == F.substring(b, low + 1, high - low)
    differ = F.size(F.filter(F.sequence(F.lit(1), F.lit(BITS)), lambda i: F.substr(a, i, F.lit(1)) != F.substr(b, i, F.lit(1))))
    return block & (differ <= radius)


def contaminated(docs: DataFrame, items: DataFrame, similarity: float = 0.8, size: int = 5) -> DataFrame:
    """``(doc_id, item_id, start, similarity)``: the best window of a document for each item it holds.

    ``docs(doc_id, text)`` are searched whole for ``items(item_id, text)``. Shingles have ``size``
    words; one that several items share weighs less, and one that is in no item weighs as much as
    the item's mean. ``start`` counts words from 0. Null and blank texts hold nothing, and an item
    under ``size`` words is only found as a whole document. Rows without an id are left out; rows
    that repeat an id count as one document, or as one item with the first text by order.
    """
    hashed = (items.where("item_id is not null and text is not null").groupBy("item_id").agg(F.min("text").alias("text"))
              .select("item_id", shingle_hashes(F.col("text"), size).alias("hashes")).where("hashes is not null"))
    shingles = cut_lineage(hashed.select("item_id", F.posexplode("hashes").alias("place", "hash")))
    shared = shingles.groupBy("hash").agg((1 / F.countDistinct("item_id")).alias("weight"))
    places = cut_lineage(shingles.join(shared, "hash"))
    sets = (places.groupBy("item_id", "hash", "weight").agg(F.count("*").alias("uses")).groupBy("item_id")
            .agg(F.collect_list("hash").alias("hashes"), F.sum("weight").alias("total"), F.avg("weight").alias("mean"), F.sum("uses").alias("length")))
    wanted = cut_lineage(sets.withColumn("print", simhash(F.col("hashes"))))
    few = places.count() <= BROADCAST_ROWS  # the items, not the documents, decide how they meet

    runs = docs.where("doc_id is not null").select("doc_id", shingle_hashes(F.col("text"), size).alias("runs"))
    keys = places.select("hash").distinct()
    hits = cut_lineage(runs.select("doc_id", F.posexplode("runs").alias("at", "hash")).join(F.broadcast(keys) if few else keys, "hash", "left_semi"))
    aligned = hits.join(F.broadcast(places) if few else places, "hash")
    # A document without this share of an item's own shingles has no window that is alike.
    found = aligned.select("doc_id", "item_id", "hash", "weight").distinct().groupBy("doc_id", "item_id").agg(F.sum("weight").alias("held"))
    likely = found.join(wanted.select("item_id", "total"), "item_id").where(F.col("held") >= similarity * F.col("total") - 1e-9)
    starts = aligned.join(likely.select("doc_id", "item_id"), ["doc_id", "item_id"]).select(
        "doc_id", "item_id", F.greatest(F.col("at") - F.col("place"), F.lit(0)).alias("start")).distinct()
    starts = cut_lineage(starts.join(wanted.select("item_id", "length"), "item_id"))

    ids = starts.select("doc_id").distinct()
    some = runs.join(F.broadcast(ids) if ids.count() <= BROADCAST_ROWS else ids, "doc_id", "left_semi")
    windows = some.join(starts, "doc_id").select("doc_id", "item_id", "start", F.array_distinct(
        F.slice("runs", F.col("start") + 1, F.col("length").cast("int"))).alias("own"))
    pairs = windows.withColumn("own_print", simhash(F.col("own"))).join(wanted, "item_id").where(within_radius(F.col("own_print"), F.col("print")))
    weights = places.groupBy("item_id").agg(F.map_from_entries(F.collect_set(F.struct("hash", "weight"))).alias("weights"))
    common = F.array_intersect("own", "hashes")
    held = F.aggregate(common, F.lit(0.0), lambda acc, h: acc + F.element_at("weights", h))
    alike = held / (F.col("total") + F.col("mean") * (F.size("own") - F.size(common)))
    best = pairs.join(weights, "item_id").select("doc_id", "item_id", "start", alike.alias("similarity")).where(F.col("similarity") >= similarity - 1e-9)
    return (best.groupBy("doc_id", "item_id").agg(F.max(F.struct("similarity", (-F.col("start")).alias("start"))).alias("b"))
            .select("doc_id", "item_id", (-F.col("b.start")).alias("start"), "b.similarity"))


def without_benchmarks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``docs`` without those that hold a benchmark item; a row without doc_id stays."""
    name = unused_name(docs, "held")
    held = cut_lineage(contaminated(docs, items).select(F.col("doc_id").alias(name)).distinct())
    return docs.join(held, F.col("doc_id") == F.col(name), "left_anti")
