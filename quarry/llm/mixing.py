"""Mix sources to target weights: random keys, prefix sums of words, an exact cut for each source."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.shingles import WORD
from quarry.session import cut_lineage

#: Documents of one source that share a block of keys, and so a task.
BLOCK = 20_000


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...], share: float, most: float) -> DataFrame:
    """Words to take from each row of ``sizes(source, source_size)``.

    All targets add up to ``share`` of all words, divided by weight; a source stops at ``most``
    times its size and what it can't take is divided among the others. In order of how soon
    sources fill up, those that fill form a head; one level serves all the rest. The table has
    one row for each source.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.lit(list(weights)), (F.row_number().over(by_name) - 1) % len(weights) + 1)
    rows = sizes.withColumn("weight", weight.cast("double")).withColumn("cap", most * F.col("source_size"))
    by_fill = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = by_name.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    before = by_fill.rowsBetween(Window.unboundedPreceding, -1)
    onwards = by_fill.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    level = (share * F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))) / F.sum("weight").over(onwards)
    rows = rows.withColumn("place", F.row_number().over(by_fill)).withColumn("level", level).withColumn("full", F.col("cap") <= F.col("weight") * F.col("level"))
    # Of the sources that stay below their cap, the first in this order knows the level of all of them.
    rest = F.min(F.when(~F.col("full"), F.struct("place", "level"))).over(everything)["level"]
    return rows.withColumn("rest", rest).select(
        "source", "source_size", F.when(F.col("full"), F.col("cap")).otherwise(F.col("weight") * F.col("rest")).alias("target"))


def mix(docs: DataFrame, weights: tuple[int, ...] = (5, 2, 1), share: float = 1.5, most: float = 2.0, seed: int = 0) -> DataFrame:
    """``docs(doc_id, source, size, ...)`` with ``source_size``, ``target`` and ``taken``.

    Each document has a random key made from its doc_id. A source gives whole passes over its
    documents, then documents in order of key until its budget is met to the word: the last one
    gives a part. Keys are cut into blocks of about ``BLOCK`` documents, so a source of any size is
    sorted and summed in many tasks. Null sources form a source of their own, last by name; empty
    documents give nothing. Columns named like the added ones are replaced.
    """
    kept = docs.drop("source_size", "target", "taken")
    own = kept.select(F.struct(*[F.col(f"`{c}`") for c in kept.columns]).alias("_row"), "doc_id", "source", "size")
    totals = cut_lineage(own.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("_rows")))
    targets = source_targets(totals.drop("_rows"), weights, share, most)
    plan = cut_lineage(totals.select(F.col("source").alias("_s"), F.ceil(F.col("_rows") / BLOCK).alias("_blocks"))
                       .join(targets, F.col("_s").eqNullSafe(F.col("source"))).drop("source"))
    keyed = own.withColumn("_key", F.xxhash64(F.lit(seed), "doc_id"))
    keyed = keyed.join(plan, F.col("source").eqNullSafe(F.col("_s"))).drop("_s")
    # The upper 31 bits of the key, scaled to the number of blocks, keep blocks in order of keys.
    order = F.shiftrightunsigned("_key", 33)
    keyed = keyed.withColumn("_block", F.shiftright(order * F.col("_blocks"), 31))

    blocks = keyed.groupBy("source", "_block").agg(F.sum("size").alias("_in_block"))
    earlier = Window.partitionBy("source").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = cut_lineage(blocks.select(F.col("source").alias("_s"), F.col("_block").alias("_b"),
                                       F.coalesce(F.sum("_in_block").over(earlier), F.lit(0)).alias("_before")))
    joined = keyed.join(blocks, F.col("source").eqNullSafe(F.col("_s")) & (F.col("_block") == F.col("_b")))
    inside = Window.partitionBy("source", "_block").orderBy("_key", "doc_id", "size").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    start = F.col("_before") + F.sum("size").over(inside) - F.col("size")
    passes = F.floor(F.col("target") / F.greatest("source_size", F.lit(1)))
    left = F.round(F.col("target") - passes * F.col("source_size")).cast("long")
    part = F.least(F.greatest(left - start, F.lit(0)), F.col("size"))
    return joined.select("_row.*", "source_size", "target", (passes * F.col("size") + part).cast("long").alias("taken"))


def mixed_texts(docs: DataFrame, **settings) -> DataFrame:
    """The mix itself: every taken copy of every document, with all columns of ``docs``.

    A document taken twice gives two rows; one taken in part gives a text that ends after the last
    taken word.
    """
    own = [F.col(f"_docs.`{c}`") for c in docs.columns if c != "text"]
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_docs"), "doc_id", "source", word_count(F.col("text")).alias("size"))
    taken = mix(rows, **settings).where("taken > 0")
    copies = taken.withColumn("_left", F.explode(F.transform(
        F.sequence(F.lit(0), F.ceil(F.col("taken") / F.col("size")).cast("int") - 1), lambda i: F.col("taken") - i * F.col("size"))))
    ends = r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])"
    cut = F.array_join(F.slice(F.split("_docs.text", ends), F.lit(1), F.col("_left").cast("int")), "")
    text = F.when(F.col("_left") < F.col("size"), cut).otherwise(F.col("_docs.text")).alias("text")
    at = docs.columns.index("text")
    return copies.select(*own[:at], text, *own[at:])
