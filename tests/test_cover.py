"""Forest-cover jobs: imputation and indicator rules on small rows, SQL checks, models."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from quarry.operators import cleaning as cl


def test_impute_range_by_group(spark):
    df = spark.createDataFrame([(1, 0.0), (1, 100.0), (1, 255.0), (1, 300.0), (2, None), (None, -5.0)],
                               "g int, v double")
    got = [r.v for r in cl.impute_range_by_group(df, ["v"], "g", 0, 255).orderBy(
        F.col("g").asc_nulls_last(), F.col("v")).collect()]
    # group 1 valid mean = 177.5; group 2 has no valid value and the NULL group uses the overall mean
    assert sorted(got[:4]) == [100.0, 177.5, 177.5, 255.0]
    assert got[4] == 177.5 and got[5] == 177.5
