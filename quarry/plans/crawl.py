"""Jobs over stored crawl responses (``crawl_pages``): headings, links, adverts, reports.

The same URL is fetched repeatedly and some fetches arrive late, so every report that
speaks about "a page" first keeps each URL's latest fetch (greatest ``fetched_at``, then
larger ``page_id``) with one partial aggregate per URL -- never a window over a
possibly huge group. Filters on site, URL prefix and status are pushed into the
Parquet scan; only ``(page_id, html)`` is shipped to the HTML parser.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.casts import digits_number, plain_number
from quarry.functions.html import Select, extract_elements, resolve_url
from quarry.functions.text import collapse_ws, strip_ws
from quarry.operators.aggregates import round_half_up
from quarry.operators.relational import compare_to_price_book
from quarry.operators.windows import latest_per_key, latest_rows
from quarry.session import cut_lineage, job_dir
from quarry.sources import read_table, scan_whole_files

AUTOS_AD = "https://autos.example/ad/"
AUTOS_SEARCH = "https://autos.example/search"
NEWS_SEARCH = "https://news.example/search"
NEWS_ARTICLE = "https://news.example/article/"
SHOP_BRAND = "https://shop.example/brand/"
QUOTES = "https://quotes.example/equity/"
NAMES_PAGE = r"^https://names\.example/popular/[0-9]+\.html$"

# Ordered trim rules of advert titles: the first text found in the title wins.
TRIM_RULES = [("LIFE", "LIFE"), ("ZEN", "ZEN"), ("INTENS", "INTENS"), ("INT", "INTENS"),
              ("EDITION ONE", "EDITION ONE")]
TYPE_SUFFIX = "TYPE 2"


def pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "crawl_pages")


def usable(df: DataFrame, prefix: str | None = None, pattern: str | None = None) -> DataFrame:
    """Successful fetches with a body, optionally of URLs with a prefix or matching a pattern."""
    out = df.where((F.col("http_status") == 200) & F.col("html").isNotNull())
    if prefix is not None:
        out = out.where(F.col("url").startswith(prefix))
    if pattern is not None:
        out = out.where(F.col("url").rlike(pattern))
    return out


def latest_fetches(df: DataFrame) -> DataFrame:
    """Each URL's latest fetch among the given rows, with all columns."""
    return latest_rows(df, "url", ["fetched_at", "page_id"])


def elements(df: DataFrame, rules: list[Select], keep: list[str]) -> DataFrame:
    """Exploded element records ``(*keep, rule, position, row, text, attr)``."""
    parsed = df.select(*keep, extract_elements("html", rules).alias("_el"))
    return parsed.select(*keep, F.inline("_el"))


def first_text(found: str, rule: int) -> Column:
    """Text of the first element of ``rule`` in a page's array of elements."""
    return F.get(F.filter(found, lambda e: e["rule"] == rule), F.lit(0))["text"]


def table_rows(found: str, rule: int) -> Column:
    """The cells of ``rule`` in a page's array of elements, one array of texts for each table row."""
    cells = F.filter(found, lambda e: e["rule"] == rule)
    return F.transform(F.array_distinct(F.transform(cells, lambda c: c["row"])),
                       lambda row: F.transform(F.filter(cells, lambda c: c["row"] == row), lambda c: c["text"]))


def second_cell(rows: str, label: str) -> Column:
    """Second cell of the first table row whose first cell is ``label``."""
    return F.get(F.get(F.filter(rows, lambda row: strip_ws(row[0]) == label), F.lit(0)), F.lit(1))


# --- headings and links ------------------------------------------------------------

def page_headings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text of every ``h1`` of every stored page, in document order."""
    els = elements(usable(pages(spark, data_dir)).select("page_id", "html"), [Select("h1")], ["page_id"])
    return els.select("page_id", "position", strip_ws("text").alias("text"))


def search_links(df: DataFrame) -> DataFrame:
    """``(page_id, url, position, href, link)`` of the advert links on search-result pages."""
    src = usable(df, AUTOS_SEARCH).select("page_id", "url", "html")
    els = elements(src, [Select("a", cls="ad-link", attr="href")], ["page_id", "url"])
    return els.select("page_id", "url", "position", F.col("attr").alias("href"),
                      resolve_url("url", "attr").alias("link"))


def ad_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Advert links of search-result pages, with the href as written and resolved."""
    return search_links(pages(spark, data_dir)).drop("url")


def adverts_to_fetch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adverts that search pages link to but no fetch has stored yet: the next crawl's work list.

    Each link has the number of search pages that list it, the attempts made so far and the
    status of the latest one.
    """
    crawled = pages(spark, data_dir)
    listed = (search_links(crawled).where(F.col("link").isNotNull()).select("link", "url").distinct()
              .groupBy("link").agg(F.count(F.lit(1)).alias("search_pages")))
    stored = (F.col("http_status") == 200) & F.col("html").isNotNull()
    tried = crawled.groupBy(F.col("url").alias("link")).agg(
        F.count(F.lit(1)).alias("attempts"), F.bool_or(stored).alias("_stored"),
        F.max(F.struct("fetched_at", "page_id", "http_status"))["http_status"].cast("int").alias("last_status"))
    return (listed.join(tried, ["link"], "left").where(~F.coalesce("_stored", F.lit(False)))
            .select("link", "search_pages", F.coalesce("attempts", F.lit(0)).cast("bigint").alias("attempts"), "last_status"))


# --- adverts -----------------------------------------------------------------------

def canonical_version(title: Column) -> Column:
    """Canonical ``MODEL TRIM [TYPE 2]`` of a raw advert title (case does not matter)."""
    u = F.upper(collapse_ws(title))
    model = F.split(u, " ", 2)[0]
    rest = F.regexp_extract(u, r"^[^ ]* (.*)$", 1)
    fallback = strip_ws(F.regexp_replace(rest, TYPE_SUFFIX, ""))
    trim = None
    for needle, value in TRIM_RULES:
        hit = u.contains(needle)
        trim = F.when(hit, F.lit(value)) if trim is None else trim.when(hit, F.lit(value))
    trim = trim.otherwise(fallback)
    suffix = F.when(u.contains(TYPE_SUFFIX), F.lit(" " + TYPE_SUFFIX)).otherwise(F.lit(""))
    return F.when(title.isNotNull(), F.concat(model, F.lit(" "), trim, suffix))


AD_RULES = [Select("h1", cls="title"), Select("span", cls="year"), Select("span", cls="km"),
            Select("div", cls="price"), Select("div", cls="phone"), Select("div", cls="seller"),
            Select("div", cls="region")]
AD_FIELDS = ["title", "year", "km", "price", "phone", "seller", "region"]


def advert_pages(df: DataFrame) -> DataFrame:
    return usable(df, AUTOS_AD)


def ad_fields(df: DataFrame, keep: list[str]) -> DataFrame:
    """Columns ``keep`` of each page and the first text of each advert field, all from one parse."""
    return df.select(*keep, extract_elements("html", AD_RULES).alias("_el")).select(
        *keep, *[first_text("_el", i).alias(name) for i, name in enumerate(AD_FIELDS)])


def canonical_car_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per distinct advert title with its canonical version."""
    titles = ad_fields(advert_pages(pages(spark, data_dir)), [])
    return (titles.where(F.col("title").isNotNull()).select("title").distinct()
            .select("title", canonical_version(F.col("title")).alias("version")))


def latest_listing_per_advert(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest fetched page of each advert URL (late older fetches never win)."""
    return latest_per_key(advert_pages(pages(spark, data_dir)), "url", ["fetched_at", "page_id"], []).select(
        "url", "page_id", "fetched_at")


def listing_rows(latest: DataFrame, guide: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Report rows from latest advert pages ``(url, html, ...)`` and the guide book.

    ``keep`` names further columns of ``latest`` to carry along (for instance the fetch time).
    """
    keep = keep or []
    fields = ad_fields(latest, ["url", *keep])
    year_text = strip_ws("year")
    digits = F.regexp_replace(F.col("phone"), r"[^0-9]", "")
    phone = (F.when(digits == F.lit(""), F.lit(None))
             .when(F.length(digits) > 10,
                   F.concat(F.substring(digits, 1, 10), F.lit(" / "), F.substring(digits, 11, 1 << 30)))
             .otherwise(digits))
    report = fields.select(
        "url", *keep,
        canonical_version(F.col("title")).alias("version"),
        F.when(year_text.rlike(r"^[+-]?[0-9]+$"), year_text.try_cast("int")).alias("year"),
        digits_number("km").alias("km"),
        digits_number("price").alias("price"),
        phone.alias("phone"),
        F.when(strip_ws("seller") != F.lit(""), F.split(strip_ws("seller"), r"(?U)\s+")[0]).alias("seller"),
        strip_ws("region").alias("region"),
    )
    book = guide.select("version", "year", F.col("guide_price").cast("bigint"))
    joined = compare_to_price_book(report, book, ["version", "year"], "price", "guide_price", "above_guide")
    return joined.select("url", "version", "year", "km", "price", "phone", "seller", "region", "guide_price",
                         "above_guide", *keep)


REPORT_COLUMNS = ["url", "version", "year", "km", "price", "phone", "seller", "region", "guide_price",
                  "above_guide"]


def guide_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "guide_prices")


def car_listing_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """One row per advert (latest fetch): version, year, km, price, phone, seller, region and
    the guide price of (version, year) with whether the advert is priced above it.

    The report is written as a table (replacing earlier versions) and read back.
    """
    ads = advert_pages(pages(spark, data_dir))
    latest = latest_fetches(ads.select("url", "page_id", "fetched_at", "html"))
    report = listing_rows(latest, guide_prices(spark, data_dir))
    path = out_dir or job_dir(spark, "car_listing_report")
    report.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def approx_price_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th-percentile asking price per version (NULL is a group).

    ``percentile_approx`` keeps a bounded summary per group and task, so a version holding
    a third of all adverts costs no more memory than a rare one; rank error is at most
    ``n / accuracy``.
    """
    ads = advert_pages(pages(spark, data_dir))
    latest = latest_fetches(ads.select("url", "page_id", "fetched_at", "html"))
    report = listing_rows(latest, guide_prices(spark, data_dir)).where(F.col("price").isNotNull())
    q = F.percentile_approx("price", [0.5, 0.9], accuracy)
    return (report.groupBy("version").agg(F.count(F.lit(1)).alias("adverts"), q.alias("_q"))
            .select("version", "adverts", F.col("_q")[0].cast("bigint").alias("p50"),
                    F.col("_q")[1].cast("bigint").alias("p90")))


def _price_periods(offers: DataFrame, keys: list[str]) -> DataFrame:
    """Merge neighbouring offers of equal price, in order of ``first``, within each group of ``keys``."""
    order = Window.partitionBy(*keys).orderBy("first")
    fresh = (~F.lag("price").over(order).eqNullSafe(F.col("price"))).cast("int")
    numbered = offers.withColumn("_fresh", fresh).withColumn("period", F.sum("_fresh").over(order).cast("int"))
    return numbered.groupBy(*keys, "period", "price").agg(
        F.min("first").alias("first"), F.max("last").alias("last"), F.sum("offers").alias("offers"))


def advert_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Periods of unchanged asking price of every advert, with the change from the period before.

    Fetches are merged day by day first, so an advert that is fetched very often is spread over
    many tasks and only its daily periods meet.
    """
    src = advert_pages(pages(spark, data_dir)).select("url", "page_id", "fetched_at", "html")
    prices = ad_fields(src, ["url", "page_id", "fetched_at"])
    seen = F.struct("fetched_at", "page_id")
    offers = prices.select("url", F.to_date("fetched_at").alias("day"), digits_number("price").alias("price"),
                           seen.alias("first"), seen.alias("last"), F.lit(1).cast("bigint").alias("offers")).where("price is not null")
    periods = _price_periods(_price_periods(offers, ["url", "day"]).drop("period"), ["url"])
    before = F.lag("price").over(Window.partitionBy("url").orderBy("period"))
    return periods.select("url", "period", "price", F.col("first.fetched_at").alias("first_seen"),
                          F.col("last.fetched_at").alias("last_seen"), "offers", (F.col("price") - before).alias("change"))


# --- news, shop, quotes ------------------------------------------------------------

def share_count(text: Column) -> Column:
    """``'86'`` -> 86; ``'1,6K'`` -> 1600 (comma as decimal point, rounded); else NULL."""
    t = strip_ws(text)
    k = F.regexp_extract(t, r"^([0-9]+(?:,[0-9]+)?)K$", 1)
    thousands = F.round(F.regexp_replace(k, ",", ".").cast("decimal(20,6)") * 1000, 0).cast("bigint")
    return (F.when(t.rlike(r"^[0-9]+(,[0-9]+)?K$"), thousands)
            .when(t.rlike(r"^[0-9]+$"), t.try_cast("bigint")))


def article_popularity_by_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per news search query: number of result links and the summed shares of linked articles."""
    news = usable(pages(spark, data_dir), "https://news.example/")
    latest = latest_fetches(news.select("url", "page_id", "fetched_at", "html"))
    results = latest.where(F.col("url").startswith(NEWS_SEARCH)).select(
        "url", extract_elements("html", [Select("h2", cls="query"), Select("a", cls="result", attr="href")]).alias("_el"))
    hrefs = F.transform(F.filter("_el", lambda e: e["rule"] == 1), lambda e: e["attr"])
    links = results.select("url", first_text("_el", 0).alias("query"), F.explode_outer(hrefs).alias("href")).withColumn(
        "link", resolve_url("url", "href"))
    articles = latest.where(F.col("url").startswith(NEWS_ARTICLE)).select(
        F.col("url").alias("link"), extract_elements("html", [Select("span", cls="shares")]).alias("_el"))
    shares = articles.select("link", share_count(first_text("_el", 0)).alias("shares"))
    return links.join(shares, ["link"], "left").groupBy("query").agg(
        F.count("href").alias("links"), F.coalesce(F.sum("shares"), F.lit(0)).cast("bigint").alias("shares"))


def brand_average_discount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean discount per brand over every badge of its latest shop pages (2 places, half up)."""
    shop = latest_fetches(usable(pages(spark, data_dir), SHOP_BRAND).select("url", "page_id", "fetched_at", "html"))
    found = shop.select(extract_elements("html", [Select("h1", cls="brand"), Select("span", cls="badge")]).alias("_el"))
    texts = F.transform(F.filter("_el", lambda e: e["rule"] == 1), lambda e: F.regexp_extract(strip_ws(e["text"]), r"^-([0-9]+)%$", 1))
    badges = found.select(strip_ws(first_text("_el", 0)).alias("brand"), F.explode_outer(F.filter(texts, lambda t: t != "")).alias("n"))
    return badges.groupBy("brand").agg(
        F.count("n").alias("badges"),
        F.coalesce(round_half_up(F.sum(F.col("n").cast("decimal(18,0)")).cast("decimal(20,0)") / F.count("n").cast("decimal(12,0)"), 2), F.lit(0.0)).alias("avg_discount"))


QUOTE_RULES = [Select("h1", cls="company"), Select("span", cls="last"), Select("span", cls="change"),
               Select("div", cls="holders"), Select(("td", "th"), inside=Select("table", cls="sales")),
               Select(("td", "th"), inside=Select("table", cls="yield"))]


def financial_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per equity quote page (latest fetch): price, change, sales, holders, yields."""
    quotes = latest_fetches(usable(pages(spark, data_dir), QUOTES).select("url", "page_id", "fetched_at", "html"))
    found = quotes.select("url", extract_elements("html", QUOTE_RULES).alias("_el")).select(
        "url", *[first_text("_el", i).alias(name) for i, name in enumerate(["company", "price", "change", "holders"])],
        table_rows("_el", 4).alias("sales"), table_rows("_el", 5).alias("yields"))
    holders = F.regexp_extract("holders", r"([-+]?[0-9][0-9,]*(?:\.[0-9]+)?)\s*%", 1)
    return found.select(
        "url", strip_ws("company").alias("company"), plain_number("price").alias("price"),
        plain_number(F.regexp_replace("change", r"[()%+]", "")).alias("pct_change"),
        plain_number(second_cell("sales", "Q4")).alias("q4_sales"), plain_number(holders).alias("pct_institutional"),
        *[plain_number(second_cell("yields", label)).alias(f"yield_{label.lower()}") for label in ("Company", "Industry", "Sector")])


# --- yearly name rankings ----------------------------------------------------------

RANK_ROW = r'(?U)<tr align="right"><td>([0-9]+)</td><td>(\w+)</td><td>(\w+)</td>'


def listed_names(ranking_pages: DataFrame) -> DataFrame:
    """``(page_id, year, name, rank)`` for every name on ranking pages ``(page_id, html)``.

    Rows are found with native regular expressions over the raw page; ranks are numbers, so 20
    beats 100. Pages without a year give no rows.
    """
    head = F.regexp_extract("html", r"(?s)^.*?Popularity in (.{0,4})", 1)
    ranked = ranking_pages.select(
        "page_id", F.when(head.rlike(r"^[0-9]{4}$"), head.cast("int")).alias("year"),
        F.arrays_zip(F.regexp_extract_all("html", F.lit(RANK_ROW), 1).alias("r"),
                     F.regexp_extract_all("html", F.lit(RANK_ROW), 2).alias("m"),
                     F.regexp_extract_all("html", F.lit(RANK_ROW), 3).alias("f")).alias("rows"),
    ).where(F.col("year").isNotNull())
    return ranked.select("page_id", "year", F.inline("rows")).select(
        "page_id", "year", F.inline(F.array(
            F.struct(F.col("m").alias("name"), F.col("r").cast("int").alias("rank")),
            F.struct(F.col("f").alias("name"), F.col("r").cast("int").alias("rank")))))


def name_best_ranks(spark: SparkSession, data_dir: str, summary_dir: str | None = None) -> DataFrame:
    """Best rank of each name on each yearly ranking page, plus one text summary per page.

    The summary of a page is its year, then ``name rank`` lines sorted by name, written to one
    folder per page.
    """
    names = listed_names(usable(pages(spark, data_dir), pattern=NAMES_PAGE).select("page_id", "html"))
    best = cut_lineage(names.groupBy("page_id", "year", "name").agg(F.min("rank").cast("int").alias("best_rank")))
    _write_rank_summaries(best, summary_dir or job_dir(best.sparkSession, "name_rank_summaries"))
    return best.select("page_id", "year", "name", "best_rank")


#: Saved pages start with a comment that tells their url, fetch time in microseconds and number.
SAVED_PAGE = r"(?s)^<!-- saved (\S+) at (-?[0-9]+) as ([0-9]+) -->\n(.*)$"


def first_name_trends(spark: SparkSession, folder: str, packed: bool = False) -> DataFrame:
    """Rank of each first name in every year that lists it, and its change since the year before.

    ``folder`` holds saved pages of any kind, one in each file or, if ``packed``, one on each line
    (see :func:`scan_whole_files`); only files named ``popular-*`` are opened. A page saved several times counts through its latest copy. A name's rank is its best one over the
    pages of a year, and ``change`` is above 0 when it rose.
    """
    saved = scan_whole_files(spark, folder, names="popular-*", packed=packed).select(
        *[F.regexp_extract("content", SAVED_PAGE, i).alias(name) for i, name in enumerate(["url", "fetched_at", "page_id", "html"], 1)])
    ranking = saved.where(F.col("url").rlike(NAMES_PAGE)).withColumns({c: F.col(c).cast("bigint") for c in ("fetched_at", "page_id")})
    yearly = listed_names(latest_fetches(ranking)).groupBy("name", "year").agg(F.min("rank").alias("rank"))
    # A name has one row for each year, so its window stays small.
    by_year = Window.partitionBy("name").orderBy("year")
    before = {f"previous_{c}": F.lag(c).over(by_year) for c in ("year", "rank")}
    return yearly.withColumns(before).withColumn("change", F.col("previous_rank") - F.col("rank"))


def _write_rank_summaries(best: DataFrame, path: str) -> None:
    lines = (best.select("page_id", F.lit(1).alias("_o"), F.col("name").alias("_k"),
                         F.concat_ws(" ", "name", F.col("best_rank").cast("string")).alias("value"))
             .unionByName(best.select("page_id", F.lit(0).alias("_o"), F.lit("").alias("_k"),
                                      F.col("year").cast("string").alias("value")).distinct()))
    (lines.repartition("page_id").sortWithinPartitions("page_id", "_o", "_k")
     .select("value", "page_id").write.mode("overwrite").partitionBy("page_id").text(path))

