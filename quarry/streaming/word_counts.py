"""Running word counts over a stream of corpus lines, exact across restarts.

The stream reads appended Parquet files of ``(file_name, line_no, line)``. Tokens are
counted by Structured Streaming's stateful aggregation, whose state and source offsets
live in the checkpoint folder. Each micro-batch's updated counts are written to the
table under ``batch_id=<n>``; a batch replayed after a failure overwrites its own
folder, so nothing is counted twice. Counts only grow, so a word's current count is the
largest count written for it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quarry.functions.text import whitespace_tokens
from quarry.plans.corpus import TEXT_LINES_SCHEMA
from quarry.session import run_dir


#: Bytes in the files of one batch; every batch costs a report of each of its tasks.
BATCH_SIZE = 1 << 30


def _write_batch(table_dir: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{table_dir}/batch_id={batch_id}")
    return write


def run_word_count_stream(spark: SparkSession, source_dir: str, table_dir: str, checkpoint_dir: str,
                          glob: str | None = None, schema: StructType = TEXT_LINES_SCHEMA,
                          files_per_batch: int | None = None) -> None:
    """Process every line available now, continuing from the checkpoint, then stop.

    A batch takes ``files_per_batch`` files or, without that, files of about ``BATCH_SIZE`` bytes, so that
    many small files need few batches.
    """
    limit = ("maxBytesPerTrigger", BATCH_SIZE) if files_per_batch is None else ("maxFilesPerTrigger", files_per_batch)
    reader = spark.readStream.schema(schema).option(*limit)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    lines = reader.parquet(source_dir)
    counts = (lines.select(F.explode(whitespace_tokens("line")).alias("word"))
              .groupBy("word").agg(F.count(F.lit(1)).alias("count")))
    query = (counts.writeStream.outputMode("update").foreachBatch(_write_batch(table_dir))
             .option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start())
    query.awaitTermination()


def current_counts(spark: SparkSession, table_dir: str) -> DataFrame:
    """The table's current counts: each word's largest (latest) written count."""
    return spark.read.parquet(table_dir).groupBy("word").agg(F.max("count").alias("count"))


def word_count_stream(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Stream the corpus table's files through the running counter and return the final counts."""
    base = work_dir or run_dir(spark, "word_count_stream")
    # A pattern, since the table may be one file or a folder of files.
    run_word_count_stream(spark, f"{data_dir}/text_lines.parque[t]", f"{base}/table", f"{base}/checkpoint")
    return current_counts(spark, f"{base}/table")
