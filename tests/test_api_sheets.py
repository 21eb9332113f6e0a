"""API-response and sheet jobs on small rows built here (made up for the tests), and SQL checks."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from quarry.operators.windows import completion_curve, ordered_position
from quarry.plans import sheets
from tests.conftest import data_root, duck, frames_equal, to_pandas

T0 = dt.datetime(2018, 5, 1)
SCHEMA = "response_id long, source string, request string, page int, fetched_at timestamp_ntz, " \
         "http_status int, body string"


def _responses(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def test_completion_curve_four_events(spark):
    df = spark.createDataFrame([("s", i, T0 + dt.timedelta(seconds=s)) for i, s in
                                [(1, 0), (2, 1.5), (3, 1.5), (4, 10)]] + [("t", 9, T0), ("s", 5, None)],
                               "source string, response_id long, fetched_at timestamp_ntz")
    got = sorted((r.source, r.response_id, r.seconds, r.fraction)
                 for r in completion_curve(df, "fetched_at", ["source"], "response_id").collect())
    assert got == [("s", 1, 0.0, 0.0), ("s", 2, 1.5, 0.25), ("s", 3, 1.5, 0.5), ("s", 4, 10.0, 0.75),
                   ("t", 9, 0.0, 0.0)]


def test_ordered_position_spreads_a_hot_group(spark):
    # one group holds almost all rows; positions must still be exact and contiguous
    df = spark.range(0, 5000).select(F.when(F.col("id") % 50 == 0, "cold").otherwise("hot").alias("g"),
                                     (F.col("id") * 7919 % 5000).alias("o"))
    pos = ordered_position(df, ["g"], [F.col("o")], partitions=8)
    for g in ("hot", "cold"):
        rows = pos.where(F.col("g") == g).orderBy("o").collect()
        assert [r._pos for r in rows] == list(range(len(rows)))
        assert all(r._n == len(rows) for r in rows)


def test_code_label_split(spark):
    df = spark.createDataFrame([("2A- Corse-du-Sud",), ("TOTAL",), ("971- Île",)], "d string")
    code, label = sheets.split_code_label("d")
    got = [(r.c, r.l) for r in df.select(code.alias("c"), label.alias("l")).collect()]
    assert got == [("2A", " Corse-du-Sud"), (None, None), ("971", " Île")]


@pytest.mark.parametrize("fn,sql", [
    (sheets.practitioner_density_report, sheets.PRACTITIONER_DENSITY_REPORT_SQL),
])
@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_against_sql(spark, fn, sql, folder):
    data = f"{data_root()}/{folder}"
    got = to_pandas(fn(spark, data))
    want = duck(data).execute(sql).df()
    assert frames_equal(got, want) is None, frames_equal(got, want)
