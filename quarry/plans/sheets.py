"""Spreadsheet-export jobs: practitioner fees against department population.

Both sheets arrive as exported tables and are read with explicit schemas so that codes
such as ``01``, ``2A`` or ``971`` stay text. Summary rows (``TOTAL``), preamble rows and
hidden figures (``nc``) are handled by rules on the values, not by row positions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.functions.text import strip_ws
from quarry.operators.cleaning import replace_sentinels
from quarry.operators.relational import align_on_key
from quarry.session import cut_lineage
from quarry.sources import read_table

FEES_SCHEMA = T.StructType([
    T.StructField("specialty", T.StringType()), T.StructField("department", T.StringType()),
    T.StructField("headcount", T.LongType()), T.StructField("excess_fees", T.StringType()),
])
POPULATION_SCHEMA = T.StructType([
    T.StructField("code", T.StringType()), T.StructField("name", T.StringType()),
    T.StructField("population", T.LongType()),
])
CODE_LABEL = r"^([\p{L}\p{N}]+)-(.*)$"


def split_code_label(col: str) -> tuple[Column, Column]:
    """``'2A- Corse-du-Sud'`` -> (``'2A'``, ``' Corse-du-Sud'``); no match gives NULLs."""
    ok = F.col(col).rlike(CODE_LABEL)
    return (F.when(ok, F.regexp_extract(col, CODE_LABEL, 1)),
            F.when(ok, F.regexp_extract(col, CODE_LABEL, 2)))


PRACTITIONER_DENSITY_REPORT_SQL = r"""
WITH f AS (
  SELECT regexp_extract(department, '^([\p{L}\p{N}]+)-', 1) AS code, headcount,
         CASE WHEN excess_fees = 'nc' THEN 0 ELSE TRY_CAST(excess_fees AS DECIMAL(38, 6)) END AS fees
  FROM practitioner_fees
  WHERE regexp_matches(department, '^[\p{L}\p{N}]+-') AND regexp_matches(specialty, '^[0-9]+-')
    AND headcount IS NOT NULL AND excess_fees IS NOT NULL),
g AS (SELECT code, sum(headcount)::BIGINT AS headcount, sum(fees)::DOUBLE AS excess_fees FROM f GROUP BY code)
SELECT g.code, headcount, excess_fees, p.population,
  CASE WHEN headcount <> 0 THEN excess_fees / headcount END AS fees_per_practitioner,
  CASE WHEN p.population <> 0 THEN headcount / p.population END AS practitioners_per_inhabitant
FROM g JOIN (SELECT code, max(population) AS population FROM department_population GROUP BY code) p ON p.code = g.code
WHERE p.population IS NOT NULL
"""


def practitioner_density_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per department: practitioners, excess fees, fees per practitioner, practitioners per inhabitant."""
    return density(read_table(spark, data_dir, "practitioner_fees", FEES_SCHEMA),
                   read_table(spark, data_dir, "department_population", POPULATION_SCHEMA), ["code"])


def density(fees: DataFrame, population: DataFrame, keys: list[str]) -> DataFrame:
    """The practitioner report per ``keys``, of which ``code`` comes from the department's label.

    ``fees(specialty, department, headcount, excess_fees)`` and ``population(code, population)``
    carry the other keys as columns. Of several populations of a department the largest counts;
    departments missing on either side are dropped.
    """
    code, _ = split_code_label("department")
    rows = (fees.where(F.col("specialty").rlike(r"^[0-9]+-") & F.col("department").rlike(CODE_LABEL)
                       & F.col("headcount").isNotNull() & F.col("excess_fees").isNotNull())
            .withColumn("code", code)
            .select(*keys, "headcount", replace_sentinels(F.col("excess_fees"), {"nc": "0"}).try_cast("decimal(38,6)").alias("fees")))
    per_code = rows.groupBy(*keys).agg(F.sum("headcount").cast("bigint").alias("headcount"),
                                       F.sum("fees").cast("double").alias("excess_fees"))
    pop = population.where(F.col("code").isNotNull() & F.col("population").isNotNull()).groupBy(*keys).agg(F.max("population").alias("population"))
    aligned = align_on_key(per_code, pop, keys, complete=False).where(
        F.col("headcount").isNotNull() & F.col("population").isNotNull())
    return aligned.select(
        *keys, "headcount", "excess_fees", "population",
        F.try_divide(F.col("excess_fees"), F.col("headcount")).alias("fees_per_practitioner"),
        F.try_divide(F.col("headcount"), F.col("population")).cast("double").alias("practitioners_per_inhabitant"))


#: A cell with the comma before it: in double quotes, doubled inside, or plain.
CELL = r',(\s*"(?:[^"]|"")*+"\s*(?=,|$)|[^,]*)'


def _cells(line: Column) -> Column:
    """Trimmed cells of a comma-separated line; blank ones are NULL."""
    def value(raw: Column) -> Column:
        cell = strip_ws(raw)
        inner = strip_ws(F.regexp_replace(F.regexp_replace(cell, r'(?s)^"(.*)"$', "$1"), '""', '"'))
        return F.nullif(F.when(cell.rlike(r'(?s)^".*"$'), inner).otherwise(cell), F.lit(""))

    return F.transform(F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(CELL), F.lit(1)), value)


def sheet_records(sheets: DataFrame, mark: str, wanted: dict[str, tuple[str, ...]]) -> DataFrame:
    """Records ``(edition, line, *wanted)`` of raw exports ``sheets(edition, content)``, as text.

    The header is the first line with a cell ``mark`` and the line below it. ``wanted`` names a
    column by its label, or by its label and the one below. A blank cell of the upper line takes
    the label to its left. Sheets without the header or one of the columns give no records.
    """
    # Written once, as everything below looks at the parsed cells several times.
    rows = cut_lineage(sheets.where("content is not null").select("edition", F.transform(F.split("content", "\n"), _cells).alias("rows")))
    marked = F.transform("rows", lambda row: F.exists(row, lambda cell: cell.eqNullSafe(F.lit(mark))))
    found = rows.withColumn("at", F.array_position(marked, F.lit(True)).cast("int")).where("at > 0")
    upper = F.aggregate(F.get("rows", F.col("at") - 1), F.array().cast("array<string>"),
                        lambda done, cell: F.concat(done, F.array(F.coalesce(cell, F.get(done, F.size(done) - 1)))))
    lower = F.coalesce(F.get("rows", F.col("at")), F.array().cast("array<string>"))
    found = found.withColumn("upper", upper).withColumn("both", F.zip_with("upper", lower, lambda a, b: F.concat(a, F.lit("\n"), b)))
    for name, label in wanted.items():
        place = F.array_position("upper" if len(label) == 1 else "both", F.lit("\n".join(label)))
        found = found.withColumn(f"_{name}", place.cast("int")).where(F.col(f"_{name}") > 0)
    records = found.select("edition", *[f"_{name}" for name in wanted], F.posexplode(F.slice("rows", F.col("at") + 2, F.size("rows"))).alias("line", "cells"))
    return records.select("edition", "line", *[F.get("cells", F.col(f"_{name}") - 1).alias(name) for name in wanted])


def sheet_export_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The practitioner report of every survey edition, from raw sheet exports of any column order."""
    fees = sheet_records(read_table(spark, data_dir, "fee_sheets"), "Spécialistes", {
        "specialty": ("Spécialistes",), "department": ("DEPARTEMENT",), "headcount": ("EFFECTIFS",), "excess_fees": ("DEPASSEMENTS", "Euros")})
    amount = F.col("excess_fees")
    fees = fees.withColumns({"headcount": F.col("headcount").try_cast("bigint"),
                             "excess_fees": F.when((amount == "nc") | amount.try_cast("decimal(38,6)").isNotNull(), amount)})
    people = sheet_records(read_table(spark, data_dir, "population_sheets"), "Code", {"code": ("Code",), "population": ("Ensemble", "Total")})
    people = people.groupBy("edition", "code").agg(F.min(F.struct("line", F.col("population").try_cast("bigint").alias("n")))["n"].alias("population"))
    return density(fees, people, ["edition", "code"])
