"""Streaming jobs: results after stops and restarts equal the batch jobs over the same rows."""

from __future__ import annotations

import datetime as dt

from quarry.operators import text as tx
from quarry.plans import crawl
from quarry.plans.corpus import TEXT_LINES_SCHEMA
from quarry.streaming import listings, word_counts
from tests.conftest import data_root, frames_equal

T0 = dt.datetime(2018, 3, 1)


def _counts(df):
    return {r["word"]: r["count"] for r in df.collect()}


def test_word_count_stream_survives_restart(spark, tmp_path):
    batches = [[("a.txt", 1, "The river, the RIVER"), ("a.txt", 2, "")],
               [("b.txt", 1, "\tthe  end\\ "), ("a.txt", 1, "The river, the RIVER")],  # a repeated row
               [("c.txt", 7, "end")]]
    src, table, ckpt = str(tmp_path / "src"), str(tmp_path / "table"), str(tmp_path / "ckpt")
    for i, rows in enumerate(batches[:2]):
        spark.createDataFrame(rows, TEXT_LINES_SCHEMA).write.parquet(f"{src}/part{i}")
    word_counts.run_word_count_stream(spark, f"{src}/*", table, ckpt)
    # stop, more lines arrive, restart from the same checkpoint
    spark.createDataFrame(batches[2], TEXT_LINES_SCHEMA).write.parquet(f"{src}/part2")
    word_counts.run_word_count_stream(spark, f"{src}/*", table, ckpt)
    word_counts.run_word_count_stream(spark, f"{src}/*", table, ckpt)  # nothing new: no change
    got = _counts(word_counts.current_counts(spark, table))
    everything = spark.createDataFrame([r for b in batches for r in b], TEXT_LINES_SCHEMA)
    assert got == _counts(tx.word_count(everything, "line"))
    assert got["the"] == 5 and got["end\\"] == 1 and got["end"] == 1


def test_small_files_share_a_batch(spark, tmp_path):
    rows = [(f"{i}.txt", 1, f"river {i}") for i in range(6)]
    spark.createDataFrame(rows, TEXT_LINES_SCHEMA).repartition(6, "file_name").write.option("maxRecordsPerFile", 1).parquet(str(tmp_path / "src"))
    word_counts.run_word_count_stream(spark, str(tmp_path / "src"), str(tmp_path / "table"), str(tmp_path / "ckpt"))
    assert len(list((tmp_path / "table").glob("batch_id=*"))) == 1
    assert _counts(word_counts.current_counts(spark, str(tmp_path / "table")))["river"] == 6


def test_word_count_stream_over_table_matches_batch(spark, sf_small, tmp_path):
    got = word_counts.word_count_stream(spark, sf_small, str(tmp_path / "w")).toPandas()
    from quarry.plans import corpus
    want = corpus.word_counts(spark, sf_small).toPandas()
    assert frames_equal(got, want) is None


def _page(i, url, when, price):
    # a made-up advert page
    html = (f"<h1 class='title'>miro zen</h1><span class='year'>2014</span>"
            f"<div class='price'>{price} €</div><div class='seller'>Pro x</div>")
    return (i, url, "autos.example", when, 200, html)


def test_listing_stream_upsert_ignores_late_older_fetches(spark, tmp_path):
    ad1, ad2 = crawl.AUTOS_AD + "1", crawl.AUTOS_AD + "2"
    files = [[_page(1, ad1, T0 + dt.timedelta(days=5), "12 000"), _page(2, ad2, T0, "9 000")],
             [_page(3, ad1, T0, "11 000")],  # an older fetch of ad1 arriving late
             [_page(4, ad2, T0 + dt.timedelta(days=1), "8 500"), (5, ad2, "autos.example", T0, 404, None)]]
    src, table, ckpt = str(tmp_path / "src"), str(tmp_path / "table"), str(tmp_path / "ckpt")
    guide = str(tmp_path / "guide")
    spark.createDataFrame([("MIRO ZEN", 2014, 10000)], "version string, year int, guide_price bigint") \
        .write.parquet(f"{guide}/guide_prices.parquet")
    for i, rows in enumerate(files[:2]):
        spark.createDataFrame(rows, listings.CRAWL_SCHEMA).write.parquet(f"{src}/part{i}")
    listings.run_listing_stream(spark, f"{src}/*", guide, table, ckpt)
    spark.createDataFrame(files[2], listings.CRAWL_SCHEMA).write.parquet(f"{src}/part2")
    listings.run_listing_stream(spark, f"{src}/*", guide, table, ckpt)
    got = {r.url: (r.price, r.above_guide) for r in listings.advert_table(spark, table).collect()}
    assert got == {ad1: (12000, True), ad2: (8500, False)}


def test_listing_stream_over_table_matches_report(spark, tmp_path):
    data = f"{data_root()}/odd"
    got = listings.listing_stream_upsert(spark, data, str(tmp_path / "l")).toPandas()
    want = crawl.car_listing_report(spark, data, str(tmp_path / "report")).toPandas()
    assert frames_equal(got, want) is None, frames_equal(got, want)
