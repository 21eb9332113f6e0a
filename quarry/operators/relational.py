"""Relational questions: "some / none / only / all", orphans, star joins, alignment.

Every operator is a join type Spark plans natively:

* *any*   -> ``left_semi`` (each entity once, however many facts match);
* *none*  -> ``left_anti`` (or NOT IN semantics when asked, see :func:`entities_with_none`);
* *only*  -> one ``groupBy`` with ``count_if`` on both outcomes, then ``left_semi``;
* *all*   -> relational division by counting distinct matched items against the size
  of the required set, which arrives as a scalar subquery (no cross join, no driver
  round trip).

Spark picks broadcast-hash or sort-merge per join at run time (adaptive execution),
so none of these hard-codes a broadcast whose size could grow with the data.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _keys(key: str | list[str]) -> list[str]:
    return [key] if isinstance(key, str) else list(key)


def _facts(facts: DataFrame, key: str | list[str], where: Column | None) -> DataFrame:
    """The distinct matching keys of the facts.

    De-duplicating first (a partial aggregate in every task) turns a hot key -- one
    client holding a large share of all facts -- into a single row before the join,
    and the join reuses the aggregate's hash partitioning, so it costs no extra shuffle.
    """
    f = facts if where is None else facts.where(where)
    return f.select(*_keys(key)).distinct()


def entities_with_any(entities: DataFrame, facts: DataFrame, key: str | list[str],
                      where: Column | None = None) -> DataFrame:
    """Entities with at least one matching fact; each entity row once."""
    return entities.join(_facts(facts, key, where), _keys(key), "left_semi")


def entities_with_none(entities: DataFrame, facts: DataFrame, key: str,
                       where: Column | None = None, null_aware: bool = False) -> DataFrame:
    """Entities with no matching fact, including entities with no facts at all.

    With ``null_aware`` the SQL ``NOT IN`` rule applies: one NULL key among the facts
    empties the result (a NULL might equal anything), and an entity with a NULL key
    stays only if there are no facts. That test is a scalar ``EXISTS``
    subquery, evaluated once.
    """
    keys = _facts(facts, key, where)
    out = entities.join(keys.where(F.col(key).isNotNull()), [key], "left_anti")
    if null_aware:
        has_null = keys.where(F.col(key).isNull()).limit(1)
        out = out.where(~has_null.exists() & (F.col(key).isNotNull() | ~keys.limit(1).exists()))
    return out


def entities_with_only(entities: DataFrame, facts: DataFrame, key: str, predicate: Column
                       ) -> DataFrame:
    """Entities with some fact where ``predicate`` is true and none where it is false.

    Facts where the predicate is NULL neither qualify nor disqualify.
    """
    verdict = (facts.select(key, predicate.alias("_p")).groupBy(key)
               .agg(F.count_if(F.col("_p")).alias("_yes"), F.count_if(~F.col("_p")).alias("_no"))
               .where((F.col("_yes") > 0) & (F.col("_no") == 0))
               .select(key))
    return entities.join(verdict, [key], "left_semi")


def relational_division(entities: DataFrame, facts: DataFrame, required: DataFrame, key: str,
                        item: str) -> DataFrame:
    """Entities linked to **every** required item; an empty requirement admits everyone.

    Matched items are de-duplicated per entity and counted; the entity qualifies when
    its count equals the number of distinct required items. Entities with no facts
    get a count of 0, so they qualify exactly when nothing is required.
    """
    needed = required.select(item).where(F.col(item).isNotNull()).distinct()
    n_needed = needed.agg(F.count(F.lit(1))).scalar()
    matched = (facts.select(key, item).join(needed, [item], "left_semi").distinct()
               .groupBy(key).agg(F.count(F.lit(1)).alias("_have")))
    return (entities.join(matched, [key], "left")
            .where(F.coalesce(F.col("_have"), F.lit(0)) == n_needed)
            .drop("_have"))


def find_orphans(parent: DataFrame, child: DataFrame, key: str | list[str]) -> DataFrame:
    """Parent rows with no child row: LEFT JOIN ... IS NULL written as an anti join."""
    return parent.join(_facts(child, key, None), _keys(key), "left_anti")


def star_join(fact: DataFrame, dims: list[tuple[DataFrame, str | list[str]]],
              where: Column | None = None) -> DataFrame:
    """Inner-join a fact table to dimensions in turn; duplicate dimension keys multiply."""
    out = reduce(lambda acc, d: acc.join(d[0], _keys(d[1]), "inner"), dims, fact)
    return out if where is None else out.where(where)


def keys_in_both(df: DataFrame, key: str | list[str], a: Column, b: Column,
                 distinct: bool = True) -> DataFrame:
    """Keys that meet condition ``a`` on some row and condition ``b`` on some row."""
    left = df.where(a).select(*_keys(key))
    right = df.where(b).select(*_keys(key))
    if distinct:
        return left.intersect(right)
    return left.join(right, _keys(key), "left_semi")


def align_on_key(left: DataFrame, right: DataFrame, key: str | list[str],
                 complete: bool = True) -> DataFrame:
    """Full outer alignment on ``key``; with ``complete`` rows missing any value are dropped."""
    out = left.join(right, _keys(key), "full")
    return out.na.drop() if complete else out


def compare_to_price_book(items: DataFrame, book: DataFrame, keys: list[str], price: str, guide: str,
                          flag: str = "above_guide") -> DataFrame:
    """Attach the book's guide price by ``keys`` and flag items priced above it.

    A left join: items without a book entry keep a NULL guide and a NULL flag. The book
    is reduced to one row per key first, so it can never multiply items; whether it is
    broadcast is left to adaptive execution, which measures its real size.
    """
    one_per_key = book.groupBy(*keys).agg(F.max(guide).alias(guide))
    out = items.join(one_per_key, keys, "left")
    return out.withColumn(flag, F.col(price) > F.col(guide))


def union_batches(frames: list[DataFrame]) -> DataFrame:
    """Append frames by column name (missing columns become NULL), keeping duplicates."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)
