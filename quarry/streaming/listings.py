"""The car advert table, maintained from a stream of crawled pages by upsert on URL.

Each micro-batch keeps its own latest fetch per advert URL, parses only those pages,
and merges them into the advert table: the merged version keeps, per URL, the row with
the greatest ``(fetched_at, page_id)``, so a late-arriving older fetch never replaces a
newer one. Version ``n`` of the table is written by batch ``n`` from version ``n - 1``;
a batch replayed after a restart rewrites the same version from the same input, so the
result does not depend on where the stream was stopped. Source offsets live in the
checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.operators.windows import latest_per_key
from quarry.plans import crawl
from quarry.session import run_dir

CRAWL_SCHEMA = ("page_id bigint, url string, site string, fetched_at timestamp_ntz, "
                "http_status int, html string")


def _version_path(table_dir: str, batch_id: int) -> str:
    return f"{table_dir}/v={batch_id:012d}"


def latest_version(spark: SparkSession, table_dir: str) -> str | None:
    """Path of the newest committed version of the table, or None before the first batch."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(table_dir)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return None
    names = sorted(s.getPath().getName() for s in fs.listStatus(path)
                   if s.isDirectory() and s.getPath().getName().startswith("v=")
                   and fs.exists(jvm.org.apache.hadoop.fs.Path(s.getPath(), "_SUCCESS")))
    return f"{table_dir}/{names[-1]}" if names else None


def _merge_batch(table_dir: str, guide_dir: str):
    def merge(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        latest = crawl.latest_fetches(crawl.advert_pages(batch).select("url", "page_id", "fetched_at", "html"))
        fresh = crawl.listing_rows(latest, crawl.guide_prices(spark, guide_dir), keep=["fetched_at", "page_id"])
        if batch_id > 0:
            fresh = fresh.unionByName(spark.read.parquet(_version_path(table_dir, batch_id - 1)))
        merged = latest_per_key(fresh, "url", ["fetched_at", "page_id"],
                                      [c for c in crawl.REPORT_COLUMNS if c != "url"])
        merged.write.mode("overwrite").parquet(_version_path(table_dir, batch_id))
    return merge


def run_listing_stream(spark: SparkSession, source_dir: str, guide_dir: str, table_dir: str,
                       checkpoint_dir: str, glob: str | None = None, files_per_batch: int = 1) -> None:
    """Merge every page available now into the advert table, continuing from the checkpoint."""
    reader = spark.readStream.schema(CRAWL_SCHEMA).option("maxFilesPerTrigger", files_per_batch)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    stream = reader.parquet(source_dir)
    query = (stream.writeStream.foreachBatch(_merge_batch(table_dir, guide_dir))
             .option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start())
    query.awaitTermination()


def advert_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The current advert table (report columns only)."""
    current = latest_version(spark, table_dir)
    if current is None:
        raise FileNotFoundError(f"no committed version under {table_dir}")
    return spark.read.parquet(current).select(*crawl.REPORT_COLUMNS)


def listing_stream_upsert(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Stream the crawl table's files into the advert table and return the final table."""
    base = work_dir or run_dir(spark, "listing_stream")
    # A pattern, since the table may be one file or a folder; all files make one batch, so the table is written once.
    run_listing_stream(spark, f"{data_dir}/crawl_pages.parque[t]", data_dir, f"{base}/table", f"{base}/checkpoint", files_per_batch=100_000)
    return advert_table(spark, f"{base}/table")
