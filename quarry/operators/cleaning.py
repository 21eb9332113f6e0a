"""Cleaning: projections, tolerant casts, code repairs, fills, sentinels and imputation.

Every step is a native column expression, so a whole cleaning job is one scan with
no shuffle, except the per-group imputation, which needs one small aggregate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.casts import int_from_text

#: Up to so many groups, their means are sent to every task and the rows stay where they are.
BROADCAST_GROUPS = 10_000


def cast_columns(df: DataFrame, columns: list[str]) -> DataFrame:
    """Cast text columns to integers in one projection; malformed text becomes NULL.

    Decimals keep their integer part (``12.7`` gives 12) instead of failing.
    """
    return df.withColumns({c: int_from_text(c) for c in columns})


def repair_shifted_value(col: str, donor: str, marker: str = "False",
                         length: int | None = None) -> Column:
    """Take ``donor`` when ``col`` holds the marker of a shifted row, else ``col``.

    With ``length``, other values of the wrong length become NULL.
    """
    value = F.col(col)
    out = F.when(value == F.lit(marker), F.col(donor))
    if length is not None:
        out = out.when(value.isNotNull() & (F.length(value) != length), F.lit(None))
    return out.otherwise(value)


def null_invalid_codes(col: str, length: int) -> Column:
    """A code of the wrong length becomes NULL; NULL stays NULL."""
    value = F.col(col)
    return F.when(value.isNull() | (F.length(value) == length), value)


def fill_missing(df: DataFrame, defaults: dict[str, object]) -> DataFrame:
    """Replace NULL by a constant per column."""
    return df.fillna(defaults)


def replace_sentinels(col: Column, mapping: dict[str, str]) -> Column:
    """Replace whole-value sentinels such as ``nc`` before casting."""
    out = col
    for old, new in mapping.items():
        out = F.when(out == F.lit(old), F.lit(new)).otherwise(out)
    return out


def _valid(c: str, lo: float, hi: float) -> Column:
    return (F.col(c) > lo) & (F.col(c) <= hi)


def impute_range_by_group(df: DataFrame, cols: list[str], group: str, lo: float, hi: float,
                          reference: Column | None = None) -> DataFrame:
    """Values outside ``(lo, hi]`` (or NULL) take their group's mean of valid values.

    Means come from the rows where ``reference`` holds (for instance labelled rows);
    rows whose group has no valid value, or whose group is NULL, fall back to the mean
    over all reference rows. One aggregate computes every group mean. Means of few
    groups are broadcast, so that no row is shuffled on a group that may hold most rows.
    """
    ref = df if reference is None else df.where(reference)
    per_group = ref.groupBy(group).agg(*[F.avg(F.when(_valid(c, lo, hi), F.col(c))).alias(f"_g_{c}")
                                         for c in cols])
    overall = ref.agg(*[F.avg(F.when(_valid(c, lo, hi), F.col(c))).alias(c) for c in cols])
    per_group = per_group.where(F.col(group).isNotNull())
    means = per_group.take(BROADCAST_GROUPS + 1)
    if len(means) <= BROADCAST_GROUPS:
        per_group = F.broadcast(df.sparkSession.createDataFrame(means, per_group.schema))
    joined = df.join(per_group, [group], "left")
    repaired = {}
    for c in cols:
        fallback = overall.select(c).scalar()
        mean = F.coalesce(F.col(f"_g_{c}"), fallback)
        if reference is not None:
            mean = F.when(reference, mean).otherwise(fallback)
        repaired[c] = F.when(_valid(c, lo, hi), F.col(c).cast("double")).otherwise(mean)
    return joined.withColumns(repaired).drop(*[f"_g_{c}" for c in cols])
