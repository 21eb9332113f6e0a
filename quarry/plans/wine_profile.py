"""Dependency and key profiling of the wide wine sheets, from their rows.

These jobs answer "which columns does the wine number determine?", "is this column
set a key?" and "which column sets are keys?" from the data itself. The heavy work
(grouping every row by many column sets) runs in Spark; only a few numbers for each tested
column set reach the driver, and the answers are returned as DataFrames.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from quarry.operators import dependencies as dep
from quarry.plans.wine import production, sales

CLOSURE_ATTRS = ["nv"]
KEY_CANDIDATE = ["nb", "nv", "dates", "lieu"]
MAX_LHS = 2
MAX_KEY_SIZE = 4


def _keyset_frame(spark: SparkSession, sets: list[tuple[str, ...]]) -> DataFrame:
    return spark.createDataFrame([(",".join(s),) for s in sets], "keyset string")


def attribute_closure_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns of the sales sheet that the wine number determines (NULL equal to NULL)."""
    return dep.attribute_closure_frame(sales(spark, data_dir), CLOSURE_ATTRS)


def check_key_sales(spark: SparkSession, data_dir: str, attrs: list[str] | None = None) -> DataFrame:
    """Whether (nb, nv, dates, lieu) is a superkey of the sales sheet, and a minimal one."""
    attrs = attrs or KEY_CANDIDATE
    is_super, is_minimal = dep.check_key(sales(spark, data_dir), attrs)
    schema = T.StructType([T.StructField("attributes", T.StringType()),
                           T.StructField("is_superkey", T.BooleanType()),
                           T.StructField("is_minimal", T.BooleanType())])
    return spark.createDataFrame([(",".join(attrs), is_super, is_minimal)], schema)


def discover_fds_sales(spark: SparkSession, data_dir: str, max_lhs: int = MAX_LHS) -> DataFrame:
    """Every dependency L -> A of the sales sheet with one or two columns on the left."""
    found = dep.discover_fds(sales(spark, data_dir), max_lhs=max_lhs)
    return spark.createDataFrame([(",".join(lhs), rhs) for lhs, rhs in found], "lhs string, rhs string")


def discover_superkeys_production(spark: SparkSession, data_dir: str,
                                  max_size: int = MAX_KEY_SIZE) -> DataFrame:
    """Column sets of at most four columns that identify the production sheet's rows."""
    superkeys, _ = dep.search_keys(production(spark, data_dir), max_size=max_size)
    return _keyset_frame(spark, superkeys)


def discover_candidate_keys_production(spark: SparkSession, data_dir: str,
                                       max_size: int = MAX_KEY_SIZE) -> DataFrame:
    """Minimal identifying column sets of at most four columns of the production sheet."""
    _, minimal = dep.search_keys(production(spark, data_dir), max_size=max_size)
    return _keyset_frame(spark, minimal)
