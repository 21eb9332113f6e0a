"""Readers and writers: exact round trips through files the tests write."""

from __future__ import annotations

from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.sources import (flatten_header, scan_json_pages,
                            scan_sheet_export, scan_text_lines, scan_whole_files
                            )


def test_text_lines_and_whole_files(spark, tmp_path):
    (tmp_path / "docs").mkdir()
    (tmp_path / "docs" / "a.txt").write_text("one\ntwo\n\nthree")
    (tmp_path / "docs" / "b.log").write_text("x\n")
    lines = scan_text_lines(spark, str(tmp_path / "docs"))
    assert lines.where(F.col("file_name") == "a.txt").count() == 4
    files = scan_whole_files(spark, str(tmp_path / "docs"), name_regex=r"\.txt$").collect()
    assert [(r.file_name, r.content) for r in files] == [("a.txt", "one\ntwo\n\nthree")]


def test_json_pages_with_explicit_schema(spark, tmp_path):
    (tmp_path / "pages").mkdir()
    (tmp_path / "pages" / "p1.json").write_text('[{"id": 1, "stars": 5},\n {"id": 2}]')
    (tmp_path / "pages" / "p2.json").write_text('[{"id": 3, "stars": 1}]')
    df = scan_json_pages(spark, str(tmp_path / "pages"), "id long, stars long")
    assert sorted((r.id, r.stars) for r in df.collect()) == [(1, 5), (2, None), (3, 1)]


def test_sheet_export_skips_preamble_by_rule(spark, tmp_path):
    # a made-up sheet export: a title line, a two-row header, data, and a footnote
    (tmp_path / "sheet.csv").write_text(
        "Population by department,,\n,Ensemble,\ncode,name,Total\n01,Ain,652432\n2A,Corse-du-Sud,158507\n"
        "Source: census,,\n")
    schema = T.StructType([T.StructField("code", T.StringType()), T.StructField("name", T.StringType()),
                           T.StructField("population", T.LongType())])
    df = scan_sheet_export(spark, str(tmp_path / "sheet.csv"), schema,
                           data_rows=F.col("code").rlike(r"^[0-9A-Z]+$") & F.col("population").isNotNull())
    assert sorted(map(tuple, df.collect())) == [("01", "Ain", 652432), ("2A", "Corse-du-Sud", 158507)]
    assert flatten_header([[None, "Ensemble", None], ["code", "name", "Total"]]) == \
        ["code", "Ensemble name", "Ensemble Total"]
