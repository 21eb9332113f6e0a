"""Stored tables, live views, updates by new version, and normalisation of wide tables.

Parquet tables cannot be updated in place, so an update writes a *new version* of the
table and repoints the view that names the table. Views defined from SQL text are
resolved when queried, so every view built on that name follows the new version,
while a frozen copy (a written table) keeps the old rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def create_table_as(df: DataFrame, path: str, mode: str = "overwrite") -> DataFrame:
    """Store a frozen result as a Parquet table and return a relation over the stored rows."""
    df.write.mode(mode).parquet(path)
    return df.sparkSession.read.parquet(path)


def insert_rows(spark: SparkSession, path: str, rows: list[tuple], schema) -> DataFrame:
    """Append rows to a stored table; views over other tables do not change."""
    spark.createDataFrame(rows, schema).write.mode("append").parquet(path)
    return spark.read.parquet(path)


def point_view(spark: SparkSession, name: str, path: str) -> None:
    """(Re)point a named view at a stored table version."""
    spark.sql(f"CREATE OR REPLACE TEMP VIEW `{name}` AS SELECT * FROM parquet.`{path}`")


def create_view(spark: SparkSession, name: str, sql: str) -> DataFrame:
    """A replaceable view from SQL text; it follows later versions of the tables it names."""
    spark.sql(f"CREATE OR REPLACE TEMP VIEW `{name}` AS {sql}")
    return spark.table(name)


def update_where_in(target: DataFrame, key: str, matches: DataFrame,
                    assignments: dict[str, Column]) -> DataFrame:
    """New version of ``target``: rows whose key is in ``matches`` get ``assignments``.

    Other rows are untouched. ``matches`` is reduced to distinct keys first, so the
    left join never multiplies target rows.
    """
    hits = matches.select(key).where(F.col(key).isNotNull()).distinct().withColumn("_hit", F.lit(True))
    joined = target.join(hits, [key], "left")
    updated = joined.select(*[
        F.when(F.col("_hit"), assignments[c]).otherwise(F.col(c)).alias(c) if c in assignments
        else F.col(c)
        for c in target.columns])
    return updated


def snapshot_diff(snapshot: DataFrame, live: DataFrame, change: str = "change") -> DataFrame:
    """Rows added to and removed from ``live`` relative to ``snapshot`` (multiset difference)."""
    added = live.exceptAll(snapshot).withColumn(change, F.lit("added"))
    removed = snapshot.exceptAll(live).withColumn(change, F.lit("removed"))
    return added.unionByName(removed)


def extract_dimension(wide: DataFrame, key: str, attrs: list[str]) -> DataFrame:
    """Distinct entity rows with a non-null key (conflicting attributes give several rows)."""
    return wide.where(F.col(key).isNotNull()).select(key, *attrs).distinct()


def extract_fact(wide: DataFrame, keys: list[str], measures: list[str], distinct: bool = False
                 ) -> DataFrame:
    """Rows with every key present; ``distinct`` merges identical rows."""
    out = wide.dropna(subset=keys).select(*keys, *measures)
    return out.distinct() if distinct else out
