"""Clean purchases, price periods, crawl work lists and raw sheet exports on small made-up tables."""

from __future__ import annotations

from collections import Counter
from datetime import date, datetime

import pytest

from quarry.plans import campaigns, crawl, sheets, wine
from tests.conftest import data_root, duck, frames_equal, to_pandas


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_clients_in_two_places_against_sql(spark, folder):
    data = f"{data_root()}/{folder}"
    got = to_pandas(wine.keys_of_clients_in_two_places(spark, data))
    assert frames_equal(got, duck(data).execute(wine.KEYS_OF_CLIENTS_IN_TWO_PLACES_SQL).df()) is None


def test_repaired_sales_follow_the_prevailing_values(spark, tmp_path):
    rows = [(1, " Brou ", 12.0, 1980, "1983-02-01", "Lyon", 3, 7, "Roy", "Al", "gros", "Est"),
            (1, "brou", 12.0, 1980, "01/02/1983", "LYON ", 3, 7, "Roy", "Al", "gros", "Est"),
            (1, "Cahor", 11.0, None, "30/02/1983", None, 3, 7, "Rey", None, "petit", "Sud"),
            (2, None, None, None, "x", "Lyon", 1, 8, "b", "z", None, "Sud"),
            (2, None, None, None, None, "Lyon", 1, 8, "a", "z", None, None),
            (None, "Brou", 1.0, 1, "1983-02-01", "Lyon", 3, 7, "No", "No", "no", "No")]
    spark.createDataFrame(rows, wine.SALES_SCHEMA).write.parquet(f"{tmp_path}/wine_sales.parquet")
    got = wine.repair_wine_sales(spark, str(tmp_path), f"{tmp_path}/out").collect()
    roy, other = (7, "Roy", "Al", "gros", 1, "BROU", 12.0, 1980), (8, "a", "z", None, 2, None, None, None)
    assert Counter(map(tuple, got)) == Counter([
        (*roy, date(1983, 2, 1), "LYON", "Est", 3), (*roy, None, None, None, 3), (*other, None, "LYON", "Est", 1)])


def _page(page_id, url, day, html, status=200):
    return page_id, "autos", url, status, datetime(2024, 1, day, 12), html


def _crawled(spark, path, rows):
    spark.createDataFrame(rows, "page_id long, site string, url string, http_status int, fetched_at timestamp, html string"
                          ).write.parquet(f"{path}/crawl_pages.parquet")


def test_price_periods(spark, tmp_path):
    ad = crawl.AUTOS_AD + "1"
    price = lambda n: f"<div class='price'>{n} €</div>"
    _crawled(spark, tmp_path, [
        _page(3, ad, 3, price(90)), _page(1, ad, 1, price(100)), _page(2, ad, 1, price(100)), _page(4, ad, 2, price(100)),
        _page(5, ad, 4, "<p>no price</p>"), _page(6, ad, 5, price(90)), _page(7, ad, 5, price(100)), _page(8, ad, 6, None)])
    got = crawl.advert_price_history(spark, str(tmp_path)).orderBy("period").collect()
    assert [(r.period, r.price, r.first_seen.day, r.last_seen.day, r.offers, r.change) for r in got] == [
        (1, 100, 1, 2, 3, None), (2, 90, 3, 5, 2, -10), (3, 100, 5, 5, 1, 10)]


def test_adverts_to_fetch(spark, tmp_path):
    links = "".join(f"<a class='ad-link' href='/ad/{n}'>x</a>" for n in (1, 2, 3, 3)) + "<a class='ad-link' href='http://[bad'>x</a>"
    _crawled(spark, tmp_path, [
        _page(1, crawl.AUTOS_SEARCH + "?p=1", 1, links), _page(2, crawl.AUTOS_SEARCH + "?p=1", 2, links),
        _page(3, crawl.AUTOS_SEARCH + "?p=2", 1, links), _page(4, crawl.AUTOS_AD + "1", 1, "<p>"),
        _page(5, crawl.AUTOS_AD + "1", 2, None, 404), _page(6, crawl.AUTOS_AD + "2", 2, None, 500), _page(7, crawl.AUTOS_AD + "2", 1, "<p>", 404)])
    got = sorted(map(tuple, crawl.adverts_to_fetch(spark, str(tmp_path)).collect()))
    assert got == [(crawl.AUTOS_AD + "2", 2, 2, 500), (crawl.AUTOS_AD + "3", 2, 0, None)]


def test_sheets_are_read_by_label(spark, tmp_path):
    fees = "\n".join([
        '"Survey, made up",,', "", "DEPASSEMENTS,,Spécialistes, DEPARTEMENT ,EFFECTIFS", "Moyenne,Euros,,,",
        '1,10.5,"01- A, ""b""",01- Ain,2', "1,nc,02- B,01- Ain,3", "1,?,02- B,01- Ain,50", "1,7,TOTAL,01- Ain,9", "1,4,02- B,2A- Sud,0", "note,,,,"])
    people = "Hommes,,Ensemble,,Code\r\nTotal,x,x,Total,\r\n1,1,1,100,01\r\n1,1,1,999,01\r\n1,1,1,50,2A\r\n1,1,1,7,"
    spark.createDataFrame([(1, fees), (2, fees), (3, "DEPARTEMENT"), (4, None)], "edition long, content string").write.parquet(f"{tmp_path}/fee_sheets.parquet")
    spark.createDataFrame([(1, people), (3, people), (2, "Code")], "edition long, content string").write.parquet(f"{tmp_path}/population_sheets.parquet")
    got = sorted(map(tuple, sheets.sheet_export_report(spark, str(tmp_path)).collect()))
    assert got == [(1, "01", 5, 10.5, 100, 2.1, 0.05), (1, "2A", 0, 4.0, 50, None, 0.0)]


def test_open_campaigns_are_scored_by_the_saved_model(spark, sf_mid, tmp_path):
    campaigns.train_campaign_classifier(spark, sf_mid, f"{tmp_path}/clf", reg_grid=[1e-3], min_df_grid=[55.0])
    first, again = (campaigns.score_open_campaigns(spark, sf_mid, f"{tmp_path}/clf").collect() for _ in range(2))
    assert first and sorted(first) == sorted(again) and len({r.project_id for r in first}) == len(first)
    assert all(r.prediction == (r.probability > 0.3) for r in first)
    finished = {r.project_id for r in campaigns.prepared_strict(spark, sf_mid).select("project_id").collect()}
    assert not finished & {r.project_id for r in first}
