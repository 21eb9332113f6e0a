"""Values at the edge of what jobs accept; good rows beside them come out right."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from quarry.functions.html import resolve_url
from quarry.functions.text import space_tokens, whitespace_tokens
from quarry.operators.dependencies import fd_violations
from quarry.operators.relational import entities_with_none
from quarry.operators.windows import completion_curve
from quarry.plans import corpus
from quarry.streaming.word_counts import word_count_stream


def test_malformed_link_is_null(spark):
    rows = spark.createDataFrame([("http://a.example/x", "http://[bad"), ("http://a.example/x", "y")], "b string, r string")
    assert [r[0] for r in rows.select(resolve_url("b", "r")).collect()] == [None, "http://a.example/y"]


def test_spaces_before_a_carriage_return_stay(spark):
    row = spark.createDataFrame([("abc  \r",)], "t string").select(space_tokens("t", "space_leading")).first()
    assert row[0] == ["abc", "", "\r"]


def test_not_in_over_no_facts_keeps_null_keys(spark):
    people = spark.createDataFrame([(1,), (None,)], "k int")
    none = people.where(F.lit(False))
    assert entities_with_none(people, none, "k", null_aware=True).count() == 2


def test_stream_reads_a_folder_of_files(spark, sf_small, tmp_path):
    lines = spark.read.parquet(os.path.join(sf_small, "text_lines.parquet")).limit(300)
    lines.repartition(3).write.parquet(f"{tmp_path}/text_lines.parquet")
    want = {(r["word"], r["count"]) for r in corpus.distributed_word_count(spark, str(tmp_path)).collect()}
    got = {(r["word"], r["count"]) for r in word_count_stream(spark, str(tmp_path), f"{tmp_path}/work").collect()}
    assert got == want and got


def test_capital_sigma_at_a_word_end(spark):
    row = spark.createDataFrame([("ΟΔΟΣ Σ",)], "t string").select(whitespace_tokens("t")).first()
    assert row[0] == ["οδοσ", "σ"]


def test_several_left_columns_keep_null_apart(spark):
    rows = spark.createDataFrame([("x", None, 1), (None, "x", 2), ("a", "b", 1), ("a", "b", 2)], "p string, q string, v int")
    assert [tuple(r) for r in fd_violations(rows, [(["p", "q"], ["v"])]).collect()] == [("p,q->v", "a,b", 2)]


def test_completion_of_a_null_group(spark):
    rows = spark.createDataFrame([(None, 1, 10), (None, 2, 12), ("s", 3, 5)], "g string, id int, t int").withColumn("t", F.timestamp_seconds("t"))
    got = {tuple(r) for r in completion_curve(rows, "t", ["g"], "id").collect()}
    assert got == {(None, 1, 0.0, 0.0), (None, 2, 2.0, 0.5), ("s", 3, 0.0, 0.0)}
