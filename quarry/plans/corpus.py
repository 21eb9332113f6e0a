"""Corpus jobs over ``text_lines`` (file_name, line_no, line): word statistics.

The corpus is one row per line. A file may hold a large share of all lines; every job
here aggregates with partial (map-side) aggregation or mergeable sketches, so no task
ever holds one file's or one word's rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.functions.text import lower_each
from quarry.operators import text as tx
from quarry.session import job_dir
from quarry.sources import read_table, write_key_value_text
from quarry.sources.readers import scan_text_lines

TEXT_LINES_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])


def corpus_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The corpus as lines, read with an explicit schema."""
    return read_table(spark, data_dir, "text_lines", TEXT_LINES_SCHEMA)


# Oracle SQL (DuckDB) for the lower-cased white-space word count.
WORD_COUNT_SQL = """
SELECT word, count(*)::BIGINT AS count
FROM (SELECT unnest(string_split_regex(lower(line), '[ \\t\\n\\r\\x0b\\x0c]+')) AS word FROM text_lines)
WHERE word <> ''
GROUP BY word
"""


def word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lower-cased, white-space separated word counts over every corpus line."""
    return tx.word_count(corpus_lines(spark, data_dir).select("line"), "line", "whitespace")


def distributed_word_count(spark: SparkSession, data_dir: str, out_dir: str | None = None
                           ) -> DataFrame:
    """Word counts of the corpus, also written as ``word count`` text lines.

    Returns the counts read back from the written folder, so the result is what a
    downstream consumer of the text files sees.
    """
    counts = word_counts(spark, data_dir)
    target = out_dir or job_dir(spark, "word_counts_text")
    write_key_value_text(counts, "word", "count", target)
    back = scan_text_lines(spark, target)
    parts = F.split(F.col("line"), " (?=[0-9]+$)", 2)
    return back.select(parts[0].alias("word"), parts[1].cast("bigint").alias("count"))


WORD_COUNT_DIALECTS_SQL = """
WITH t AS (SELECT line FROM text_lines),
sp AS (SELECT 'space' AS dialect, unnest(string_split(line, ' ')) AS word FROM t),
sl AS (SELECT 'space_leading' AS dialect,
              CASE WHEN line = '' THEN ['']
                   WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
                   ELSE string_split(rtrim(line, ' '), ' ') END AS arr FROM t),
sa AS (SELECT 'space_all' AS dialect, unnest(string_split(lower(line), ' ')) AS word FROM t)
SELECT dialect, word, count(*)::BIGINT AS count FROM (
  SELECT * FROM sp WHERE word <> ''
  UNION ALL SELECT dialect, unnest(arr) AS word FROM sl
  UNION ALL SELECT * FROM sa)
GROUP BY dialect, word
"""


def word_count_dialects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts under the ``space``, ``space_leading`` and ``space_all`` dialects, side by side."""
    return tx.word_count_dialects(corpus_lines(spark, data_dir).select("line"), "line")


TOP_WORDS_SQL = """
SELECT (row_number() OVER (ORDER BY count DESC, word))::INTEGER AS rank, word, count
FROM (""" + WORD_COUNT_SQL + """) ORDER BY count DESC, word LIMIT 50
"""


def top_words(spark: SparkSession, data_dir: str, k: int = 50) -> DataFrame:
    """The ``k`` most frequent words, ties by word in code-point order, ranked from 1."""
    counts = word_counts(spark, data_dir)
    ranked = tx.top_k(counts, [F.col("count").desc(), F.col("word").asc()], k)
    return ranked.select(F.col("rank").cast("int"), "word", "count")


CASE_FOLDED_COUNTS_SQL = """
SELECT lower(word) AS word, sum(count)::BIGINT AS count FROM (
  SELECT word, count(*) AS count
  FROM (SELECT unnest(string_split(line, ' ')) AS word FROM text_lines) WHERE word <> ''
  GROUP BY word)
GROUP BY lower(word)
"""


def case_folded_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Case-sensitive ``space`` dialect counts folded onto lower-cased words by summing."""
    exact = tx.word_count(corpus_lines(spark, data_dir).select("line"), "line", "space")
    return tx.merge_counts(exact, lower_each("word"))


WORD_INVERTED_INDEX_SQL = """
SELECT DISTINCT word, file_name FROM (
  SELECT file_name, unnest(string_split_regex(lower(line), '[ \\t\\n\\r\\x0b\\x0c]+')) AS word
  FROM text_lines) WHERE word <> ''
"""


def word_inverted_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (word, file_name) pairs: the files that contain each word."""
    lines = corpus_lines(spark, data_dir).select("file_name", "line")
    return tx.inverted_index(lines, "file_name", "line")


CHARACTER_FREQUENCIES_SQL = """
SELECT character, count(*)::BIGINT AS count
FROM (SELECT unnest(string_split(line, '')) AS character FROM text_lines WHERE line <> '')
GROUP BY character
"""


def character_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of every code point over all corpus lines."""
    return tx.character_frequencies(corpus_lines(spark, data_dir).select("line"), "line")


TOKEN_LENGTH_PROFILE_SQL = """
SELECT file_name, length(word)::INTEGER AS length, count(*)::BIGINT AS tokens FROM (
  SELECT file_name, unnest(string_split_regex(lower(line), '[ \\t\\n\\r\\x0b\\x0c]+')) AS word
  FROM text_lines) WHERE word <> ''
GROUP BY file_name, length(word)
"""


def token_length_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token occurrences per (file, token length in code points)."""
    lines = corpus_lines(spark, data_dir).select("file_name", "line")
    return tx.token_length_profile(lines, "line", by=["file_name"])


def approx_vocabulary_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct words per file (HyperLogLog++, about 1% relative error)."""
    lines = corpus_lines(spark, data_dir).select("file_name", "line")
    return tx.approx_distinct_words(lines, "line", by=["file_name"], rsd=0.01)


TOP_WORDS_PER_FILE_SQL = """
SELECT file_name, rank::INTEGER AS rank, word, count FROM (
  SELECT file_name, word, count, row_number() OVER (PARTITION BY file_name ORDER BY count DESC, word) AS rank
  FROM (SELECT file_name, word, count(*)::BIGINT AS count FROM (
          SELECT file_name, unnest(string_split_regex(lower(line), '[ \\t\\n\\r\\x0b\\x0c]+')) AS word
          FROM text_lines) WHERE word <> '' GROUP BY file_name, word))
WHERE rank <= 10
"""


def top_words_per_file(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most frequent words of every corpus file, ties by word, ranked from 1.

    Words are counted per file first (a partial aggregate), so the ranking window sees
    one row per distinct word of a file, however many lines the file has.
    """
    lines = corpus_lines(spark, data_dir).select("file_name", "line")
    counts = (tx.tokens(lines, "line", keep=["file_name"]).groupBy("file_name", "word")
              .agg(F.count(F.lit(1)).alias("count")))
    w = Window.partitionBy("file_name").orderBy(F.col("count").desc(), F.col("word").asc())
    return (counts.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
            .select("file_name", "rank", "word", "count"))
