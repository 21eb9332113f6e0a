"""Campaign jobs: casts and repairs on hand-built rows, SQL checks, TF-IDF, split and model."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from quarry.operators import cleaning as cl
from quarry.plans import campaigns as cp
from tests.conftest import data_root, duck, frames_equal, to_pandas


def test_country_repair_and_currency_check(spark):
    df = spark.createDataFrame([("False", "US"), ("FR", "EUR"), ("USA", "US"), (None, "GBP")],
                               "country string, currency string")
    strict = df.select(cl.repair_shifted_value("country", "currency").alias("c"),
                       cl.null_invalid_codes("currency", 3).alias("k")).collect()
    assert [(r.c, r.k) for r in strict] == [("US", None), ("FR", "EUR"), ("USA", None), (None, "GBP")]
    lenient = df.select(cl.repair_shifted_value("country", "currency", length=2).alias("c")).collect()
    assert [r.c for r in lenient] == ["US", "FR", None, None]


@pytest.mark.parametrize("fn,sql", [
    (cp.profile_campaigns, cp.PROFILE_CAMPAIGNS_SQL),
    (cp.describe_campaign_numbers, cp.DESCRIBE_CAMPAIGN_NUMBERS_SQL),
    (cp.campaign_value_counts, cp.CAMPAIGN_VALUE_COUNTS_SQL),
    (cp.prepare_campaigns_strict, cp.PREPARE_CAMPAIGNS_STRICT_SQL),
    (cp.prepare_campaigns_lenient, cp.PREPARE_CAMPAIGNS_LENIENT_SQL),
    (cp.campaign_category_index, cp.CAMPAIGN_CATEGORY_INDEX_SQL),
])
@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_campaigns_against_sql(spark, fn, sql, folder):
    data = f"{data_root()}/{folder}"
    got = to_pandas(fn(spark, data))
    want = duck(data).execute(sql).df()
    assert frames_equal(got, want) is None, frames_equal(got, want)


def test_split_is_repeatable_and_keyed(spark):
    data = f"{data_root()}/sf0.1"
    a = cp.split_campaigns(spark, data)
    b = cp.split_campaigns(spark, data).repartition(7)
    joined = a.distinct().join(b.distinct().withColumnRenamed("side", "side_b"), ["project_id"])
    assert joined.where("side <> side_b").count() == 0
    assert a.groupBy("project_id").agg(F.count_distinct("side").alias("n")).where("n > 1").count() == 0
    total = a.count()
    share = a.where("side = 'test'").count() / total
    assert total >= 10_000 and abs(share - 0.10) <= 0.01


def test_classifier_beats_majority(spark, sf_mid, tmp_path):
    out = cp.train_campaign_classifier(spark, sf_mid, str(tmp_path / "clf"),
                                       reg_grid=[1e-7, 1e-1], min_df_grid=[55.0])
    rows = out.collect()
    assert rows and all(r.prediction in (0, 1) and 0.0 <= r.probability <= 1.0 for r in rows)
    report = spark.read.json(str(tmp_path / "clf" / "report")).first()
    assert report["weighted_f1"] > report["majority_f1"]
