"""Crawl jobs on small pages built here (made up for the tests), plus the real tables."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from quarry.functions.html import Select, parse_elements
from quarry.plans import crawl
from tests.conftest import data_root

T0 = dt.datetime(2018, 3, 1)


def test_parser_ignores_script_markup_and_survives_unclosed_tags():
    html = ("<html><body><script>var t='<h1 class=\"title\">fake</h1>';</script>"
            "<h1 class='title'>Real <b>one</b></h1><p>text<div class='price'>9 990 €</div>"
            "<table class='sales'><tr><td>Q3</td><td>1</td><tr><td>Q4</td><td>2,5</td></table>"
            "<a class='ad-link x' href='/ad/1'>a</a><a class='ad-link'>no href</a>")
    rules = (Select("h1", cls="title"), Select("div", cls="price"), Select("a", cls="ad-link", attr="href"),
             Select(("td", "th"), inside=Select("table", cls="sales")))
    got = parse_elements(html, rules)
    by_rule = {}
    for rec in got:
        by_rule.setdefault(rec["rule"], []).append(rec)
    assert [r["text"] for r in by_rule[0]] == ["Real one"]
    assert by_rule[1][0]["text"] == "9 990 €"
    assert [(r["position"], r["attr"]) for r in by_rule[2]] == [(0, "/ad/1")]
    cells = [(r["row"], r["text"]) for r in by_rule[3]]
    assert cells == [(0, "Q3"), (0, "1"), (1, "Q4"), (1, "2,5")]
    assert parse_elements(None, rules) == []
    assert parse_elements("<h1 class='title'>cut", rules)[0]["text"] == "cut"


def test_canonical_versions(spark):
    titles = ["palan  life type 2", "MIRO Intens", "kestra edition one", "volta business", "miro int",
              "zeno type 2", "Volta  Sport  TYPE 2 "]
    df = spark.createDataFrame([(t,) for t in titles], "title string")
    got = [r.v for r in df.select(crawl.canonical_version(F.col("title")).alias("v")).collect()]
    assert got == ["PALAN LIFE TYPE 2", "MIRO INTENS", "KESTRA EDITION ONE", "VOLTA BUSINESS", "MIRO INTENS",
                   "ZENO ZEN TYPE 2", "VOLTA SPORT TYPE 2"]


def test_share_counts(spark):
    df = spark.createDataFrame([("  86\n",), ("5,84K",), (" 1,6K ",), ("12K",), ("n/a",), (None,)], "s string")
    assert [r[0] for r in df.select(crawl.share_count(F.col("s"))).collect()] == [86, 5840, 1600, 12000, None, None]


def _pages(spark, rows):
    return spark.createDataFrame(rows, "page_id long, url string, site string, fetched_at timestamp, "
                                       "http_status int, html string")


def test_latest_fetch_wins_over_late_arrivals(spark):
    url = crawl.AUTOS_AD + "1"
    ad = "<h1 class='title'>miro zen</h1><div class='price'>{}</div><div class='phone'>{}</div>"
    df = _pages(spark, [
        (1, url, "autos.example", T0 + dt.timedelta(days=2), 200, ad.format("10 000 €", "01 02 03 04 05")),
        (2, url, "autos.example", T0, 200, ad.format("9 000 €", "x")),  # older fetch stored later
        (3, url, "autos.example", T0 + dt.timedelta(days=3), 404, None),
        (4, crawl.AUTOS_AD + "2", "autos.example", T0, 200,
         ad.format("abc", "01 02 03 04 05 / 06 07 08 09 10")),
    ])
    latest = crawl.latest_fetches(crawl.advert_pages(df).select("url", "page_id", "fetched_at", "html"))
    guide = spark.createDataFrame([("MIRO ZEN", None, 9000)], "version string, year int, guide_price long")
    rows = {r.url: r for r in crawl.listing_rows(latest, guide).collect()}
    assert rows[url].price == 10000 and rows[url].phone == "0102030405"
    other = rows[crawl.AUTOS_AD + "2"]
    assert other.price is None and other.phone == "0102030405 / 0607080910" and other.above_guide is None


def test_ranks_compare_as_numbers(spark, tmp_path, monkeypatch):
    html = ('<h3>Popularity in 1990</h3><table><tr align="right"><td>100</td><td>Léa</td><td>Tom</td>'
            '<tr align="right"><td>20</td><td>Tom</td><td>Zoé</td></table>')
    df = _pages(spark, [(7, "https://names.example/popular/1990.html", "names.example", T0, 200, html),
                        (8, "https://names.example/popular/x.html", "names.example", T0, 200, html)])
    monkeypatch.setattr(crawl, "pages", lambda spark, data_dir: df)
    out = {(r.name, r.best_rank) for r in crawl.name_best_ranks(spark, "unused", str(tmp_path / "s")).collect()}
    assert out == {("Léa", 100), ("Tom", 20), ("Zoé", 20)}
    lines = spark.read.text(str(tmp_path / "s" / "page_id=7")).collect()
    assert [r.value for r in lines] == ["1990", "Léa 100", "Tom 20", "Zoé 20"]


def test_brand_without_badges_averages_zero(spark, monkeypatch):
    df = _pages(spark, [
        (1, crawl.SHOP_BRAND + "a?page=1", "shop.example", T0, 200,
         "<h1 class='brand'> a </h1><span class='badge'>-10%</span><span class='badge'>-15%</span>"),
        (2, crawl.SHOP_BRAND + "a?page=2", "shop.example", T0, 200, "<h1 class='brand'>a</h1><span class='badge'>-20%</span>"),
        (3, crawl.SHOP_BRAND + "b?page=1", "shop.example", T0, 200, "<h1 class='brand'>b</h1>"),
    ])
    monkeypatch.setattr(crawl, "pages", lambda spark, data_dir: df)
    got = {r.brand: (r.badges, r.avg_discount) for r in crawl.brand_average_discount(spark, "unused").collect()}
    assert got == {"a": (3, 15.0), "b": (0, 0.0)}


def test_quotes_read_cells_by_their_labels(spark, monkeypatch):
    html = ("<h1 class='company'> Acme </h1><span class='last'>1,234.5</span><span class='change'>(+2.5%)</span>"
            "<div class='holders'>held: 61.2 % of shares</div>"
            "<table class='sales'><tr><td>Q3</td><td>1</td><tr><th> Q4 </th><td>2,000</td><td>9</td><tr><td>Q4</td><td>3</td></table>"
            "<table class='yield'><tr><td>Sector</td></tr><tr><td>Industry</td><td>n/a</td></tr><tr><td>Company</td><td>1.5</td></tr></table>")
    df = _pages(spark, [(1, crawl.QUOTES + "a", "quotes.example", T0, 200, html), (2, crawl.QUOTES + "b", "quotes.example", T0, 200, "<p>"),
                        (3, crawl.QUOTES + "a", "quotes.example", T0 - dt.timedelta(days=1), 200, "<p>")])
    monkeypatch.setattr(crawl, "pages", lambda spark, data_dir: df)
    frame = crawl.financial_snapshot(spark, "unused")
    assert sorted(map(tuple, frame.collect())) == [
        (crawl.QUOTES + "a", "Acme", 1234.5, 2.5, 2000.0, 61.2, 1.5, None, None), (crawl.QUOTES + "b", *[None] * 8)]


def test_shares_count_once_for_each_link(spark, monkeypatch):
    search = "<h2 class='query'>{}</h2>" + "<a class='result' href='/article/1'>x</a>" * 2 + "<a class='result' href='/article/{}'>y</a><a class='result'>z</a>"
    df = _pages(spark, [
        (1, crawl.NEWS_SEARCH + "?q=a", "news.example", T0, 200, search.format("a", 2)),
        (2, crawl.NEWS_SEARCH + "?q=a&page=2", "news.example", T0, 200, search.format("a", 9)),
        (3, crawl.NEWS_SEARCH + "?q=b", "news.example", T0, 200, "<h2 class='query'>b</h2>"),
        (4, crawl.NEWS_ARTICLE + "1", "news.example", T0, 200, "<span class='shares'> 1,6K </span>"),
        (5, crawl.NEWS_ARTICLE + "2", "news.example", T0, 200, "<span class='shares'>86</span>"),
        (6, crawl.NEWS_ARTICLE + "2", "news.example", T0 - dt.timedelta(days=1), 200, "<span class='shares'>5</span>"),
    ])
    monkeypatch.setattr(crawl, "pages", lambda spark, data_dir: df)
    got = sorted(map(tuple, crawl.article_popularity_by_query(spark, "unused").collect()))
    assert got == [("a", 6, 4 * 1600 + 86), ("b", 0, 0)]


def test_page_bodies_stay_out_of_the_search_for_the_latest_fetch(spark, sf_small):
    latest = crawl.latest_fetches(crawl.pages(spark, sf_small).select("url", "page_id", "fetched_at", "html"))
    plan = latest._jdf.queryExecution().executedPlan().toString()
    assert not [line for line in plan.splitlines() if "Aggregate" in line and "html" in line] and "LeftSemi" in plan


@pytest.mark.parametrize("fn,key", [
    (crawl.page_headings, ["page_id", "position"]), (crawl.ad_links, ["page_id", "position"]),
    (crawl.canonical_car_versions, ["title"]), (crawl.latest_listing_per_advert, ["url"]),
    (crawl.car_listing_report, ["url"]), (crawl.approx_price_quantiles, ["version"]),
    (crawl.article_popularity_by_query, ["query"]), (crawl.brand_average_discount, ["brand"]),
    (crawl.financial_snapshot, ["url"]), (crawl.name_best_ranks, ["page_id", "name"]),
])
def test_keys_unique_on_odd_tables(spark, fn, key):
    df = fn(spark, f"{data_root()}/odd")
    assert df.count() == df.select(*key).distinct().count() > 0


def test_price_quantiles_within_rank_tolerance(spark, tmp_path):
    data = f"{data_root()}/sf0.01"
    got = {r.version: r for r in crawl.approx_price_quantiles(spark, data).collect()}
    report = crawl.car_listing_report(spark, data, str(tmp_path / "r")).where("price IS NOT NULL").toPandas()
    for version, group in report.groupby(report["version"].fillna("\0")):
        prices = sorted(group["price"].tolist())
        n = len(prices)
        row = got[None if version == "\0" else version]
        assert row.adverts == n
        slack = max(1, int(0.01 * n))
        for q, value in ((0.5, row.p50), (0.9, row.p90)):
            ranks = [i for i, p in enumerate(prices) if p == value]
            assert ranks and min(abs(i - q * n) for i in ranks) <= slack + 1, (version, q, value)


def test_ad_links_resolve_relative_and_keep_repeats(spark, monkeypatch):
    html = ("<ul><li><a class='ad-link' href='/ad/1'>a</a><a class='ad-link' href='ad/2'>b</a>"
            "<a class='ad-link' href='https://autos.example/ad/3'>c</a><a class='ad-link' href='/ad/1'>d</a>"
            "<a class='nav' href='/search?page=2'>next</a></ul>")
    df = _pages(spark, [(9, "https://autos.example/search?page=1", "autos.example", T0, 200, html)])
    monkeypatch.setattr(crawl, "pages", lambda spark, data_dir: df)
    got = [(r.position, r.href, r.link) for r in crawl.ad_links(spark, "unused").orderBy("position").collect()]
    assert got == [(0, "/ad/1", "https://autos.example/ad/1"), (1, "ad/2", "https://autos.example/ad/2"),
                   (2, "https://autos.example/ad/3", "https://autos.example/ad/3"),
                   (3, "/ad/1", "https://autos.example/ad/1")]
