"""Ordered positions within groups, without a single-task window per group.

``row_number() OVER (PARTITION BY g ORDER BY o)`` sends every row of a group to one
task; with a group holding a third of the data that task is the whole job. Here the
rows are range-partitioned on ``(g, o)`` -- a large group is spread over many
partitions -- and each row's position is its offset inside its partition plus the
number of rows of its group in earlier partitions. The per-(partition, group) counts
form a table of at most ``partitions x groups`` rows, the only data that is summed
across partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import cut_lineage

_IDX_BITS = 33  # monotonically_increasing_id: partition id in the upper bits, row index below


def ordered_position(df: DataFrame, group: list[str], order: list[Column], partitions: int | None = None,
                     earliest: str | None = None) -> DataFrame:
    """Add ``_pos`` (0-based position within the group under ``order``) and ``_n`` (group size).

    ``order`` must be a total order within each group; NULL is a group like any other. With
    ``earliest``, ``_least`` holds the group's smallest value of that column. The range-partitioned, numbered
    rows are checkpointed once so that both uses below see the same partitioning.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (df.repartitionByRange(n, *[F.col(g) for g in group], *order)
              .sortWithinPartitions(*[F.col(g) for g in group], *order)
              .withColumn("_id", F.monotonically_increasing_id()))
    ranged = cut_lineage(ranged.withColumn("_part", F.shiftright("_id", _IDX_BITS))
                         .withColumn("_row", F.col("_id").bitwiseAND(F.lit((1 << _IDX_BITS) - 1))))
    least = F.min(earliest) if earliest else F.lit(None)
    blocks = ranged.groupBy("_part", *group).agg(
        F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_cnt"), least.alias("_least"))
    earlier = Window.partitionBy(*group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*group)
    blocks = blocks.select(F.col("_part").alias("_block"), *[F.col(g).alias(f"_of_{g}") for g in group], "_first",
                           *([F.min("_least").over(whole).alias("_least")] if earliest else []),
                           F.coalesce(F.sum("_cnt").over(earlier), F.lit(0)).alias("_before"),
                           F.sum("_cnt").over(whole).alias("_n"))
    same = [F.col("_part") == F.col("_block"), *[F.col(g).eqNullSafe(F.col(f"_of_{g}")) for g in group]]
    joined = ranged.join(blocks, same)
    return joined.withColumn("_pos", F.col("_before") + F.col("_row") - F.col("_first")).drop(
        "_id", "_part", "_row", "_first", "_before", "_block", *[f"_of_{g}" for g in group])


def completion_curve(df: DataFrame, ts: str, by: list[str], tie: str) -> DataFrame:
    """Seconds since each group's first event against the fraction ``i / n`` (i from 0).

    Not ``percent_rank``, which divides by ``n - 1``. Seconds keep microsecond precision.
    """
    timed = df.where(F.col(ts).isNotNull())
    pos = ordered_position(timed, by, [F.col(ts), F.col(tie)], earliest=ts)
    micros = F.timestamp_diff("MICROSECOND", F.col("_least"), F.col(ts))
    return pos.select(*by, tie, (micros / F.lit(1_000_000.0)).alias("seconds"),
                      (F.col("_pos") / F.col("_n")).alias("fraction"))


def latest_per_key(df: DataFrame, key: str | list[str], order: list[str], keep: list[str]) -> DataFrame:
    """One row per key: the row greatest by ``order`` (NULL lowest), with ``keep`` columns.

    The last write wins whatever the arrival order. ``max(struct(order..., keep...))`` is
    an ordinary aggregate, so a key seen a million times is reduced inside each task
    before the shuffle, instead of a window that holds the whole group in one task.
    """
    keys = [key] if isinstance(key, str) else list(key)
    best = F.max(F.struct(*[F.col(c) for c in order], *[F.col(c).alias(f"_k_{c}") for c in keep]))
    return (df.groupBy(*keys).agg(best.alias("_best"))
            .select(*keys, *[F.col("_best")[c].alias(c) for c in order],
                    *[F.col("_best")[f"_k_{c}"].alias(c) for c in keep if c not in order]))


def latest_rows(df: DataFrame, key: str, order: list[str]) -> DataFrame:
    """The whole rows of ``df`` that are greatest by ``order`` within each ``key``.

    Winners are found by key and order alone; wide columns such as page bodies are read only
    afterwards, through a semi join, and never pass through the aggregate's shuffle. The last
    column of ``order`` must tell a key's rows apart and not be NULL.
    """
    best = latest_per_key(df.select(key, *order), key, order, [])
    return df.join(best.select(key, order[-1]), [key, order[-1]], "left_semi")
