"""Corpus jobs: small hand-built lines, then the whole tables against DuckDB SQL."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from quarry.operators import text as tx
from quarry.plans import corpus
from tests.conftest import duck, frames_equal, to_pandas


def counts(df):
    return {r["word"]: r["count"] for r in df.collect()}


def test_whitespace_dialect_small_text(spark):
    # lines shaped like a tiny word-count input: repeated words, tabs, punctuation
    lines = spark.createDataFrame(
        [("Dog car  dog",), ("\tCAR, dog\\ ",), ("",), ("deer dog river river",)], "line string")
    got = counts(tx.word_count(lines, "line", "whitespace"))
    assert got == {"dog": 3, "car": 1, "car,": 1, "dog\\": 1, "deer": 1, "river": 2}
    assert sum(got.values()) == 9


def test_space_dialects(spark):
    lines = spark.createDataFrame([("a  B",), ("",), (" a ",), ("   ",)], "line string")
    got = {(r["dialect"], r["word"]): r["count"] for r in tx.word_count_dialects(lines, "line").collect()}
    assert got[("space", "a")] == 2 and got[("space", "B")] == 1
    assert ("space", "") not in got
    # space_leading: "a  B" -> a,'',B ; "" -> '' ; " a " -> '',a ; "   " -> nothing
    assert got[("space_leading", "")] == 3 and got[("space_leading", "a")] == 2
    # space_all: "a  B" -> a,'',b ; "" -> '' ; " a " -> '',a,'' ; "   " -> 4 empties
    assert got[("space_all", "")] == 1 + 1 + 2 + 4 and got[("space_all", "b")] == 1


def test_character_frequencies_sum_to_length(spark):
    lines = spark.createDataFrame([("héllo wörld",), ("😀a",), (None,)], "line string")
    got = tx.character_frequencies(lines, "line").collect()
    total = sum(r["count"] for r in got)
    assert total == len("héllo wörld") + 2
    assert {r["character"]: r["count"] for r in got}["😀"] == 1


def test_top_k_total_order(spark):
    df = spark.createDataFrame([("b", 2), ("a", 2), ("c", 5), ("d", 1)], "word string, count long")
    top = tx.top_k(df, [F.col("count").desc(), F.col("word")], 3).collect()
    assert [(r["rank"], r["word"]) for r in top] == [(1, "c"), (2, "a"), (3, "b")]


def test_approx_vocabulary_close_to_exact(spark, sf_mid):
    est = {r["file_name"]: r["distinct_words"]
           for r in corpus.approx_vocabulary_per_file(spark, sf_mid).collect()}
    exact = {r["file_name"]: r["n"] for r in
             corpus.word_inverted_index(spark, sf_mid).groupBy("file_name")
             .agg(F.count(F.lit(1)).alias("n")).collect()}
    assert est.keys() == exact.keys()
    for name, n in exact.items():
        assert abs(est[name] - n) <= max(0.05 * n, 2 if n < 40 else 0), (name, est[name], n)


@pytest.mark.parametrize("name,fn,sql", [
    ("word_count", corpus.word_counts, corpus.WORD_COUNT_SQL),
    ("dialects", corpus.word_count_dialects, corpus.WORD_COUNT_DIALECTS_SQL),
    ("top", corpus.top_words, corpus.TOP_WORDS_SQL),
    ("folded", corpus.case_folded_counts, corpus.CASE_FOLDED_COUNTS_SQL),
    ("index", corpus.word_inverted_index, corpus.WORD_INVERTED_INDEX_SQL),
    ("chars", corpus.character_frequencies, corpus.CHARACTER_FREQUENCIES_SQL),
    ("lengths", corpus.token_length_profile, corpus.TOKEN_LENGTH_PROFILE_SQL),
    ("top_per_file", corpus.top_words_per_file, corpus.TOP_WORDS_PER_FILE_SQL),
])
def test_corpus_against_sql(spark, sf_mid, name, fn, sql):
    got = to_pandas(fn(spark, sf_mid))
    want = duck(sf_mid).execute(sql).df()
    assert frames_equal(got, want) is None, frames_equal(got, want)


def test_distributed_word_count_round_trip(spark, sf_small):
    got = to_pandas(corpus.distributed_word_count(spark, sf_small))
    want = duck(sf_small).execute(corpus.WORD_COUNT_SQL).df()
    assert frames_equal(got, want) is None
