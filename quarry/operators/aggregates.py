"""Aggregations and profiling: table profiles, column statistics, frequencies, ratings.

Profiles are computed in **one** aggregate over the table (every column's non-null
count or statistics side by side) and then turned into one row per column with
``inline``; a table is scanned once however many columns it has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def profile_table(df: DataFrame) -> DataFrame:
    """``(position, column_name, data_type, non_null, rows)`` per column, from one scan."""
    counts = df.agg(F.count(F.lit(1)).alias("_rows"),
                    *[F.count(F.col(f"`{f.name}`")).alias(f"_nn{i}") for i, f in enumerate(df.schema.fields)])
    rows = F.array(*[
        F.struct(F.lit(i + 1).alias("position"), F.lit(f.name).alias("column_name"),
                 F.lit(f.dataType.simpleString()).alias("data_type"),
                 F.col(f"_nn{i}").alias("non_null"), F.col("_rows").alias("rows"))
        for i, f in enumerate(df.schema.fields)])
    return counts.select(F.inline(rows))


def describe_columns(df: DataFrame, cols: list[str], value_type: str = "int") -> DataFrame:
    """``(column_name, n, mean, stddev, min, max)`` per column; sample stddev, NULL if n < 2."""
    stats = df.agg(*[agg for c in cols for agg in (
        F.count(c).alias(f"{c}__n"), F.avg(c).alias(f"{c}__mean"),
        F.stddev_samp(c).alias(f"{c}__sd"), F.min(c).alias(f"{c}__min"), F.max(c).alias(f"{c}__max"))])
    rows = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"{c}__n").alias("n"),
                 F.col(f"{c}__mean").cast("double").alias("mean"),
                 F.when(F.col(f"{c}__n") >= 2, F.col(f"{c}__sd")).cast("double").alias("stddev"),
                 F.col(f"{c}__min").cast(value_type).alias("min"),
                 F.col(f"{c}__max").cast(value_type).alias("max"))
        for c in cols])
    return stats.select(F.inline(rows))


def value_counts(df: DataFrame, cols: list[str], where: Column | None = None,
                 name: str = "rows", ordered: bool = True) -> DataFrame:
    """Frequencies of value combinations (NULL is a value), highest first, then by value."""
    src = df if where is None else df.where(where)
    out = src.groupBy(*cols).agg(F.count(F.lit(1)).alias(name))
    if ordered:
        out = out.orderBy(F.col(name).desc(), *[F.col(c).asc_nulls_first() for c in cols])
    return out


def round_half_up(col: Column, places: int) -> Column:
    """Round half up on the decimal value (Python's ``round`` would round half to even)."""
    return F.round(col.cast("decimal(38,10)"), places).cast("double")


def entity_rating(entities: DataFrame, items: DataFrame, key: str, value: str,
                  names: tuple[str, str, str] = ("total", "count", "mean"), places: int = 2) -> DataFrame:
    """Total, count and mean of ``value`` per entity, best mean first; no items gives 0."""
    total, count, mean = names
    agg = items.groupBy(key).agg(F.sum(F.coalesce(F.col(value), F.lit(0))).alias(total),
                                 F.count(F.lit(1)).alias(count))
    out = (entities.join(agg, [key], "left")
           .withColumn(total, F.coalesce(F.col(total), F.lit(0)).cast("bigint"))
           .withColumn(count, F.coalesce(F.col(count), F.lit(0)).cast("bigint"))
           .withColumn(mean, F.coalesce(round_half_up(F.try_divide(F.col(total).cast("decimal(38,10)"),
                                                                   F.col(count)), places), F.lit(0.0))))
    return out.orderBy(F.col(mean).desc(), F.col(key).asc())
