"""Functional dependencies and keys, discovered from a table's rows.

NULL is an ordinary value here and text compares exactly. The findings hold for the
rows scanned, not for rows that may arrive later.

Core test: ``X -> A`` holds when every group of equal ``X`` values has a single ``A``
value. Per group that is ``min(struct(A)) <=> max(struct(A))``; wrapping ``A`` in a
struct makes NULL a comparable value. Both are ordinary partial aggregates, so a group
holding a third of the table is pre-aggregated in every task before the shuffle.

Discovery works with difference sets, the columns in which rows that agree elsewhere differ (as
in HyFD, Papenbrock and Naumann, 2016). A set that contains ``A`` and misses ``X`` refutes
``X -> A``; a key must hit every set. All pairs of a few thousand rows give the first ones.
Only the smallest candidates that survive are tested on a share of all groups, and those that hold
there on all rows, several in one job. A row takes part as a few hashes; groups that refute a candidate are then read in full, and their difference
sets refute further candidates unseen.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import cut_lineage


#: Rows whose pairs are compared before the whole table is read.
FIRST_LOOK = 4_000
#: Groups that are looked at again for each refuted side.
BROKEN = 64
#: A candidate is tested on one of so many groups before it is tested on all.
PARTS = (32, 1)


def _side_key(cols: list[str], types: dict[str, str], side: tuple[str, ...]) -> F.Column:
    """Struct of all columns with those outside ``side`` set to NULL (types kept)."""
    return F.struct(*[(F.col(c) if c in side else F.lit(None).cast(types[c])).alias(c)
                      for c in cols])


def _expanded(df: DataFrame, cols: list[str], sides: list[tuple[str, ...]], carry: list[str]
              ) -> DataFrame:
    """One row per (input row, left side): ``_side``, ``_key`` and the ``carry`` columns."""
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    copies = F.array(*[F.struct(F.lit(i).alias("_side"), _side_key(cols, types, s).alias("_key"))
                       for i, s in enumerate(sides)])
    return df.select(F.inline(copies), *carry)


def _combined(cols: list[str]) -> F.Column:
    """The values of several columns as one text that keeps NULL and order apart."""
    return F.to_json(F.struct(*[F.col(c) for c in cols]), {"ignoreNullFields": "false"})


def fd_violations(df: DataFrame, fds: list[tuple[list[str], list[str]]]) -> DataFrame:
    """Left-side values that map to several right-side combinations, for each FD.

    Output ``(fd, lhs, variants)`` where ``fd`` reads ``a,b->c,d`` and ``lhs`` is the
    left value as text (a ``,``-joined list for several columns, NULL for NULL). Different
    values that read alike, such as ``(NULL, 'x')`` and ``('x', NULL)``, stay apart. One scan and one shuffle serve every FD.
    """
    rows = []
    for lhs, rhs in fds:
        name = f"{','.join(lhs)}->{','.join(rhs)}"
        left = (F.col(lhs[0]).cast("string") if len(lhs) == 1
                else F.concat_ws(",", *[F.col(c).cast("string") for c in lhs]))
        rows.append(F.struct(F.lit(name).alias("fd"), left.alias("lhs"),
                             _combined(lhs).alias("key"), _combined(rhs).alias("rhs")))
    exploded = df.select(F.inline(F.array(*rows)))
    return (exploded.groupBy("fd", "key", "lhs").agg(F.count_distinct("rhs").alias("variants"))
            .where(F.col("variants") > 1).drop("key"))


_FIXED_WIDTH = ("tinyint", "smallint", "int", "bigint", "float", "double", "date", "timestamp",
                "timestamp_ntz", "boolean")


def _verdicts(exp: DataFrame, targets: list[str], per_target) -> dict[int, dict[str, bool]]:
    per_group = exp.groupBy("_side", "_key").agg(*[per_target(t).alias(t) for t in targets])
    rows = per_group.groupBy("_side").agg(*[F.bool_and(t).alias(t) for t in targets]).collect()
    return {r["_side"]: {t: bool(r[t]) for t in targets} for r in rows}  # one small row per side


def _screen(t: str) -> F.Column:
    """Candidate test: one 64-bit hash per group. Different hashes prove different values."""
    return F.min(F.xxhash64(F.col(t))) == F.max(F.xxhash64(F.col(t)))


def _exact(t: str, fixed_width: bool) -> F.Column:
    """Exact test: all values equal, NULL equal only to NULL."""
    if fixed_width:
        present = F.count(F.col(t))
        return (present == 0) | ((present == F.count(F.lit(1))) & (F.min(t) == F.max(t)))
    return F.min(F.struct(F.col(t))).eqNullSafe(F.max(F.struct(F.col(t))))


def _determined(df: DataFrame, cols: list[str], sides: list[tuple[str, ...]],
                needed: dict[tuple[str, ...], set[str]]) -> dict[tuple[str, ...], set[str]]:
    """For each side, which of its ``needed`` target columns it determines.

    A hash screen (a hash aggregate of two longs per target) rejects most targets; only
    the surviving candidates are checked exactly, so the result is exact.
    """
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    targets = sorted({t for s in sides for t in needed[s]}, key=cols.index)
    if not targets:
        return {s: set() for s in sides}
    exp = _expanded(df, cols, sides, targets)
    first = _verdicts(exp, targets, _screen)
    out = {s: {t for t in needed[s] if first.get(i, {}).get(t, True)} for i, s in enumerate(sides)}
    to_verify = sorted({t for s in sides for t in out[s]}, key=cols.index)
    if to_verify:
        exact = _verdicts(exp, to_verify, lambda t: _exact(t, types[t] in _FIXED_WIDTH))
        for i, s in enumerate(sides):
            out[s] = {t for t in out[s] if exact.get(i, {}).get(t, True)}
    return out


def attribute_closure(df: DataFrame, attrs: list[str]) -> list[str]:
    """Every column that ``attrs`` determines in the data, ``attrs`` included, in table order."""
    side = tuple(attrs)
    found = _determined(df, df.columns, [side], {side: {c for c in df.columns if c not in side}})
    return [c for c in df.columns if c in side or c in found.get(side, set())]


def attribute_closure_frame(df: DataFrame, attrs: list[str]) -> DataFrame:
    """:func:`attribute_closure` as a one-column frame ``attribute``, computed as a Spark plan."""
    targets = [c for c in df.columns if c not in attrs]
    grouped = df.groupBy(*attrs).agg(*[
        F.min(F.struct(F.col(t))).eqNullSafe(F.max(F.struct(F.col(t)))).alias(t) for t in targets])
    holds = grouped.agg(*[F.coalesce(F.bool_and(t), F.lit(True)).alias(t) for t in targets])
    stacked = holds.select(F.inline(F.array(
        *[F.struct(F.lit(a).alias("attribute"), F.lit(True).alias("_in")) for a in attrs],
        *[F.struct(F.lit(t).alias("attribute"), F.col(t).alias("_in")) for t in targets])))
    return stacked.where("_in").select("attribute")


def _mask(cols: list[str], side: Iterable[str]) -> int:
    """A column set as a number, one bit for each column."""
    return sum(1 << cols.index(c) for c in side)


def pair_differences(df: DataFrame, cols: list[str]) -> set[int]:
    """The difference set of every pair among the first rows of ``df``, without the empty one."""
    rows = df.select(*[F.xxhash64(c).alias(str(i)) for i, c in enumerate(cols)]).limit(FIRST_LOOK).toPandas().to_numpy()
    found: set[int] = set()
    for low in range(0, len(rows), 100):
        masks = sum((rows[low:low + 100, None, i] != rows[None, low:, i]).astype(np.int64) << i for i in range(len(cols)))
        found.update(np.unique(masks).tolist())
    return found - {0}


def _digest(cols: Iterable[str], seed: int) -> F.Column:
    """64-bit hash of several columns that keeps NULL and order apart."""
    return F.xxhash64(*[F.xxhash64(F.lit(seed), F.col(c)) for c in cols])


def broken_groups(df: DataFrame, claims: dict[tuple[str, ...], set[str]], part: int = 1) -> DataFrame:
    """``(_side, _key)`` of some groups that agree on a side and differ in a column it should determine.

    ``claims`` names these columns for each side. A row travels as the hash of its side and two hashes
    of those columns, whatever the width of the table, so 128 bits tell values apart. For each side
    up to ``BROKEN`` groups are returned. Only one of ``part`` groups is looked at, with all its rows.
    """
    copies = F.array(*[F.struct(F.lit(i).alias("_side"), _digest(side, 0).alias("_key"), _digest(sorted(claims[side]), 1).alias("_a"), _digest(sorted(claims[side]), 2).alias("_b"))
                       for i, side in enumerate(claims)])
    looked = F.pmod(F.shiftright("_key", 32), F.lit(part)) == 0
    groups = df.select(F.inline(copies)).where(looked).groupBy("_side", "_key").agg(*[f(c).alias(f"{f.__name__}{c}") for f in (F.min, F.max) for c in ("_a", "_b")])
    broken = groups.where("min_a != max_a or min_b != max_b")
    return broken.groupBy("_side", F.pmod("_key", F.lit(BROKEN)).alias("_slot")).agg(F.min("_key").alias("_key")).select("_side", "_key")


def group_differences(df: DataFrame, cols: list[str], claims: dict[tuple[str, ...], set[str]], part: int = 1) -> set[int]:
    """Difference sets that refute what ``claims`` says of its sides, from one of ``part`` groups; none if all of it holds there.

    Only rows of the groups that :func:`broken_groups` finds are compared column by column.
    """
    found = broken_groups(df, claims, part).toPandas()
    if found.empty:
        return set()
    keys = df.sparkSession.createDataFrame(found, "_side int, _key long")
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    copies = F.array(*[F.struct(F.lit(i).alias("_side"), _digest(side, 0).alias("_key"), _side_key(cols, types, side).alias("_values")) for i, side in enumerate(claims)])
    rows = df.select(F.inline(copies), *cols).join(F.broadcast(keys), ["_side", "_key"])
    varying = reduce(F.Column.bitwiseOR, [F.when(_screen(c), 0).otherwise(1 << i).cast("bigint") for i, c in enumerate(cols)])
    masks = rows.groupBy("_side", "_values").agg(varying.alias("_varying")).select("_varying").distinct().collect()
    return {row["_varying"] for row in masks} - {0}


def _settle(df: DataFrame, cols: list[str], candidates: Callable[[set[int]], dict[tuple[str, ...], set[str]]], batch: int) -> set[int]:
    """Difference sets that leave only ``candidates`` that hold on all rows.

    Candidates are sides with the columns that they should determine. Repeated rows differ in
    nothing, so they need not be removed first.
    """
    rows = cut_lineage(df.select(*cols))
    sets = pair_differences(rows, cols)
    tested: dict[int, dict[tuple[str, ...], set[str]]] = {part: {} for part in PARTS}

    def open_claims(part: int) -> dict[tuple[str, ...], set[str]]:
        return {side: claimed for side, claimed in candidates(sets).items() if not claimed <= tested[part].get(side, set())}

    while part := next(filter(open_claims, PARTS), None):
        todo = open_claims(part)
        sides = list(todo)
        chunks = [{side: todo[side] for side in sides[i:i + batch]} for i in range(0, len(sides), batch)]
        with ThreadPoolExecutor(max_workers=4) as pool:
            found = list(pool.map(lambda chunk: group_differences(rows, cols, chunk, part), chunks))
        sets = sets.union(*found)
        for chunk, new in zip(chunks, found):
            held = {side: claimed for side, claimed in chunk.items()
                    if not any(mask & _mask(cols, claimed) and not mask & _mask(cols, side) for mask in new)}
            tested[part] |= {side: claimed | tested[part].get(side, set()) for side, claimed in held.items()}
    return sets


def _smallest(sides: Iterable[tuple[str, ...]]) -> list[tuple[str, ...]]:
    """Sides without those that contain a shorter one; shorter ones come first."""
    out: list[tuple[str, ...]] = []
    for side in sides:
        if not any(set(kept) <= set(side) for kept in out):
            out.append(side)
    return out


def discover_fds(df: DataFrame, cols: list[str] | None = None, max_lhs: int = 2,
                 batch: int = 16) -> list[tuple[tuple[str, ...], str]]:
    """Every ``(L, A)`` with ``1 <= |L| <= max_lhs`` and ``A`` not in ``L`` such that L -> A.

    Non-minimal dependencies are included; repeated rows make no difference.
    """
    cols = cols or df.columns
    sides = [side for size in range(1, max_lhs + 1) for side in combinations(cols, size)]

    def determining(sets: set[int], a: str) -> list[tuple[str, ...]]:
        with_a = [mask for mask in sets if mask & _mask(cols, [a])]
        return [side for side in sides if a not in side and all(mask & _mask(cols, side) for mask in with_a)]

    def smallest(sets: set[int]) -> dict[tuple[str, ...], set[str]]:
        claims: dict[tuple[str, ...], set[str]] = {}
        for a in cols:
            for side in _smallest(determining(sets, a)):
                claims.setdefault(side, set()).add(a)
        return claims

    sets = _settle(df, cols, smallest, batch)
    held = {a: set(determining(sets, a)) for a in cols}
    return [(side, a) for side in sides for a in cols if side in held[a]]


def _grouping_id(cols: list[str], side: tuple[str, ...]) -> int:
    """Spark's ``grouping_id()`` of a grouping set: one bit per column, set when not grouped."""
    n = len(cols)
    return sum(1 << (n - 1 - i) for i, c in enumerate(cols) if c not in side)


def _superkey_flags(distinct_rows: DataFrame, cols: list[str], sides: list[tuple[str, ...]]
                    ) -> dict[tuple[str, ...], bool]:
    """Whether each side identifies the (already distinct) rows: no key value occurs twice.

    One ``groupingSets`` aggregate counts rows per key value of every side at once
    (Spark's Expand operator, NULL grouped as a value).
    """
    counts = distinct_rows.groupingSets([list(s) for s in sides], *cols).agg(
        F.count(F.lit(1)).alias("n"), F.grouping_id().alias("_gid"))
    verdict = counts.groupBy("_gid").agg((F.max("n") <= 1).alias("unique")).collect()
    by_gid = {r["_gid"]: bool(r["unique"]) for r in verdict}
    return {s: by_gid.get(_grouping_id(cols, s), True) for s in sides}


def search_keys(df: DataFrame, cols: list[str] | None = None, max_size: int = 4, batch: int = 16
                ) -> tuple[list[tuple[str, ...]], list[tuple[str, ...]]]:
    """``(superkeys, candidate_keys)`` of up to ``max_size`` columns over distinct rows.

    Candidate keys are the minimal column sets that hit every difference set.
    """
    cols = cols or df.columns
    subsets = [side for size in range(1, min(max_size, len(cols)) + 1) for side in combinations(cols, size)]

    def hitting(sets: set[int]) -> list[tuple[str, ...]]:
        return [side for side in subsets if all(mask & _mask(cols, side) for mask in sets)]

    superkeys = hitting(_settle(df, cols, lambda sets: {side: set(cols) - set(side) for side in _smallest(hitting(sets))}, batch))
    return superkeys, _smallest(superkeys)


def check_key(df: DataFrame, attrs: list[str]) -> tuple[bool, bool]:
    """``(is_superkey, is_minimal)`` of ``attrs`` over the table's distinct rows."""
    cols = df.columns
    distinct_rows = cut_lineage(df.select(*cols).distinct())
    side = tuple(attrs)
    subsets = [tuple(s) for s in combinations(attrs, len(attrs) - 1) if s]
    flags = _superkey_flags(distinct_rows, cols, [side, *subsets])
    is_super = flags.get(side, True)
    return is_super, is_super and not any(flags.get(s, True) for s in subsets)
