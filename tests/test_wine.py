"""Wine jobs: hand-built sheets with the awkward cases, and the whole tables against SQL."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from quarry.operators import relational as rel
from quarry.operators import tables as tb
from quarry.plans import wine
from tests.conftest import duck, frames_equal, to_pandas


@pytest.fixture(scope="module")
def shop(spark):
    """Wines 1 and 2 are from 1980, 3 from 1983, 4 has no vintage.

    A buys 1, 1, 2; B buys 1, 3; C buys 3; D buys nothing; E buys 1 and 4.
    """
    clients = spark.createDataFrame([(c,) for c in "ABCDE"], "nb string")
    wines = spark.createDataFrame([(1, 1980), (2, 1980), (3, 1983), (4, None)], "nv int, mill int")
    buys = spark.createDataFrame(
        [("A", 1), ("A", 1), ("A", 2), ("B", 1), ("B", 3), ("C", 3), ("E", 1), ("E", 4)],
        "nb string, nv int")
    return clients, wines, buys


def names(df):
    return sorted(r["nb"] for r in df.collect())


def test_some_none_only_all(spark, shop):
    clients, wines, buys = shop
    of_1980 = wines.where(F.col("mill") == 1980)
    bought_1980 = rel.entities_with_any(buys, of_1980, "nv")
    assert names(rel.entities_with_any(clients, bought_1980, "nb")) == ["A", "B", "E"]
    assert names(rel.entities_with_none(clients, bought_1980, "nb")) == ["C", "D"]
    with_mill = buys.join(wines, ["nv"])
    assert names(rel.entities_with_only(clients, with_mill, "nb", F.col("mill") == 1980)) == ["A", "E"]
    assert names(rel.relational_division(clients, buys, of_1980.select("nv"), "nb", "nv")) == ["A"]
    nothing = of_1980.where(F.lit(False)).select("nv")
    assert names(rel.relational_division(clients, buys, nothing, "nb", "nv")) == list("ABCDE")


def test_not_in_with_null_key(spark, shop):
    clients, _, buys = shop
    with_null = buys.unionByName(spark.createDataFrame([(None, 9)], "nb string, nv int"))
    assert names(rel.entities_with_none(clients, with_null, "nb")) == ["D"]
    assert names(rel.entities_with_none(clients, with_null, "nb", null_aware=True)) == []


def test_fact_distinct_and_update(spark, tmp_path):
    sales = spark.createDataFrame([(1, 10, 5), (1, 10, 5), (2, 11, 100), (3, 12, 101)],
                                  "nb int, nv int, qte int")
    assert tb.extract_fact(sales, ["nb", "nv"], ["qte"]).count() == 4
    assert tb.extract_fact(sales, ["nb", "nv"], ["qte"], distinct=True).count() == 3
    people = spark.createDataFrame([(1, "petit"), (2, "moyen"), (3, "moyen")], "nb int, type string")
    path = str(tmp_path / "people_v1")
    tb.create_table_as(people, path)
    tb.point_view(spark, "t_people", path)
    live = tb.create_view(spark, "t_good", "SELECT * FROM t_people WHERE type IN ('gros', 'moyen')")
    frozen = tb.create_table_as(live, str(tmp_path / "frozen"))
    big = sales.groupBy("nb").agg(F.sum("qte").alias("q")).where("q > 100")
    v2 = str(tmp_path / "people_v2")
    tb.create_table_as(tb.update_where_in(spark.table("t_people"), "nb", big, {"type": F.lit("gros")}), v2)
    tb.point_view(spark, "t_people", v2)
    diff = {(r["nb"], r["type"], r["change"]) for r in tb.snapshot_diff(frozen, spark.table("t_good")).collect()}
    assert diff == {(3, "gros", "added"), (3, "moyen", "removed")}
    assert frozen.count() == 2  # the frozen copy does not follow the update


def test_views_partition_clients(spark, sf_mid):
    idle = wine.idle_clients_view(spark, sf_mid)
    buying = wine.buying_clients_view(spark, sf_mid)
    all_clients = wine.clients(wine.sales(spark, sf_mid))
    assert idle.count() + buying.count() == all_clients.count()
    assert idle.join(buying, ["nb"], "inner").count() == 0


def test_retier_keeps_frozen_idle_row_out_of_view(spark, sf_small):
    diff = wine.retier_clients(spark, sf_small)
    assert set(r["change"] for r in diff.collect()) <= {"added", "removed"}
    idle = spark.table("retier_idle_clients")
    assert idle.where(F.col("nb") == wine.NEW_IDLE_CLIENT[0]).count() == 0


@pytest.mark.parametrize("fn,sql", [
    (wine.normalize_wine_tables, wine.NORMALIZE_WINE_TABLES_SQL),
    (wine.client_types, wine.CLIENT_TYPES_SQL),
    (wine.regions_producing_either, wine.REGIONS_PRODUCING_EITHER_SQL),
    (wine.regions_producing_both, wine.REGIONS_PRODUCING_BOTH_SQL),
    (wine.bottles_by_cru_vintage, wine.BOTTLES_BY_CRU_VINTAGE_SQL),
    (wine.wines_with_many_producers, wine.WINES_WITH_MANY_PRODUCERS_SQL),
    (wine.producers_without_production, wine.PRODUCERS_WITHOUT_PRODUCTION_SQL),
    (wine.clients_any_vintage, wine.CLIENTS_ANY_VINTAGE_SQL),
    (wine.clients_no_vintage, wine.CLIENTS_NO_VINTAGE_SQL),
    (wine.clients_only_vintage, wine.CLIENTS_ONLY_VINTAGE_SQL),
    (wine.wines_of_vintage, wine.WINES_OF_VINTAGE_SQL),
    (wine.client_wines_of_vintage, wine.CLIENT_WINES_OF_VINTAGE_SQL),
    (wine.clients_all_vintage, wine.CLIENTS_ALL_VINTAGE_SQL),
    (wine.good_clients_view, wine.GOOD_CLIENTS_VIEW_SQL),
    (wine.idle_clients_view, wine.IDLE_CLIENTS_VIEW_SQL),
    (wine.buying_clients_view, wine.BUYING_CLIENTS_VIEW_SQL),
    (wine.bottles_by_place_cru_year, wine.BOTTLES_BY_PLACE_CRU_YEAR_SQL),
    (wine.retier_clients, wine.RETIER_CLIENTS_SQL),
    (wine.order_details, wine.ORDER_DETAILS_SQL),
    (wine.fd_violations_sales, wine.FD_VIOLATIONS_SALES_SQL),
    (wine.fd_violations_production, wine.FD_VIOLATIONS_PRODUCTION_SQL),
    (wine.client_bottle_rating, wine.CLIENT_BOTTLE_RATING_SQL),
    (wine.audit_wine_split, wine.AUDIT_WINE_SPLIT_SQL),
    (wine.wine_stock_balance, wine.WINE_STOCK_BALANCE_SQL),
])
@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_wine_against_sql(spark, fn, sql, folder):
    from tests.conftest import data_root
    data = f"{data_root()}/{folder}"
    got = to_pandas(fn(spark, data))
    want = duck(data).execute(sql).df()
    assert frames_equal(got, want) is None, frames_equal(got, want)


def test_purchases_are_spread_before_they_are_grouped(spark, sf_small):
    audit = wine.audit_wine_split(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"partial_max.*\n.*Exchange hashpartitioning", audit)
