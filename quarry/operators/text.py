"""Corpus statistics: word counts in several dialects, merging, inverted index, profiles.

All counts are ``explode`` + ``groupBy().count()``: Spark adds a map-side partial
aggregate before the shuffle, so a very frequent word or a very large file costs one
partial row per task, never a hot reducer fed with every occurrence.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.text import WORD_DIALECTS, code_points, space_tokens


def tokens(df: DataFrame, text: str, dialect: str = "whitespace", keep: list[str] | None = None,
           name: str = "word") -> DataFrame:
    """One row per token occurrence (empty tokens kept where the dialect keeps them)."""
    return df.select(*(keep or []), F.explode(space_tokens(text, dialect)).alias(name))


def word_count(df: DataFrame, text: str, dialect: str = "whitespace") -> DataFrame:
    """Token frequencies ``(word, count)`` of a text column under one dialect."""
    return tokens(df, text, dialect).groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def word_count_dialects(df: DataFrame, text: str, dialects: tuple[str, ...] = WORD_DIALECTS[1:]
                        ) -> DataFrame:
    """``(dialect, word, count)`` for several dialects from a single scan of the text.

    Each line is tokenised once per dialect into an array of (dialect, token) pairs, so
    the corpus is read once and shuffled once for all dialects.
    """
    def tagged(dialect: str):
        # transform() reads a two-argument lambda as (element, index): bind the name here
        return lambda t: F.struct(F.lit(dialect).alias("dialect"), t.alias("word"))

    pairs = F.flatten(F.array(*[F.transform(space_tokens(text, d), tagged(d)) for d in dialects]))
    return (df.select(F.inline(pairs))
            .groupBy("dialect", "word").agg(F.count(F.lit(1)).alias("count")))


def merge_counts(counts: DataFrame, key_expr: Column, word: str = "word", count: str = "count"
                 ) -> DataFrame:
    """Fold existing counts onto a derived key (for instance the lower-cased word) by summing."""
    return (counts.select(key_expr.alias(word), F.col(count))
            .groupBy(word).agg(F.sum(count).cast("bigint").alias(count)))


def inverted_index(df: DataFrame, doc: str, text: str, dialect: str = "whitespace") -> DataFrame:
    """Distinct ``(word, doc)`` pairs: which inputs hold each word.

    Kept as rows rather than one ``collect_set`` per word, so a word present in every
    document never has to fit in one row.
    """
    return tokens(df, text, dialect, keep=[doc]).select("word", doc).distinct()


def character_frequencies(df: DataFrame, text: str, by: list[str] | None = None) -> DataFrame:
    """Histogram of Unicode code points ``(*by, character, count)``; NULL text counts nothing."""
    by = by or []
    return (df.select(*by, F.explode(code_points(text)).alias("character"))
            .groupBy(*by, "character").agg(F.count(F.lit(1)).alias("count")))


def token_length_profile(df: DataFrame, text: str, by: list[str] | None = None,
                         dialect: str = "whitespace", where: Column | None = None) -> DataFrame:
    """Number of token occurrences per length in code points, per group ``by``."""
    by = by or []
    toks = tokens(df, text, dialect, keep=by)
    if where is not None:
        toks = toks.where(where)
    return (toks.select(*by, F.length("word").alias("length"))
            .groupBy(*by, "length").agg(F.count(F.lit(1)).alias("tokens")))


def approx_distinct_words(df: DataFrame, text: str, by: list[str], rsd: float = 0.01,
                          dialect: str = "whitespace") -> DataFrame:
    """Estimated number of distinct tokens per group, with a mergeable HyperLogLog++ sketch.

    Each task builds a fixed-size sketch per group and only sketches are shuffled, so a
    group holding a third of the corpus costs no more network than a small one.
    """
    return (tokens(df, text, dialect, keep=by).groupBy(*by)
            .agg(F.approx_count_distinct("word", rsd).cast("bigint").alias("distinct_words")))


def top_k(df: DataFrame, order: list[Column], k: int, rank: str | None = "rank") -> DataFrame:
    """The first ``k`` rows under a total order, optionally numbered 1..k.

    ``orderBy().limit()`` plans as TakeOrderedAndProject: each task keeps its own
    top ``k`` and only those reach the final merge.
    """
    top = df.orderBy(*order).limit(k)
    if rank is None:
        return top
    from pyspark.sql import Window
    # the window runs over the k rows that survived the limit only
    return top.withColumn(rank, F.row_number().over(Window.orderBy(*order)))
