"""Readers: every job starts from one of these scans.

All readers are lazy: they only declare a relation, so Catalyst can push filters and
column selections into the scan (Parquet and CSV) before anything is read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.functions.text import whole_json


def table_path(data_dir: str, name: str) -> str:
    """Location of a named Parquet table inside a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def scan_parquet(spark: SparkSession, path: str, schema: T.StructType | str | None = None) -> DataFrame:
    """Load a Parquet dataset, optionally with an explicit schema (no footer inference drift)."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def read_table(spark: SparkSession, data_dir: str, name: str,
               schema: T.StructType | str | None = None) -> DataFrame:
    """Load table ``name`` of a data folder."""
    return scan_parquet(spark, table_path(data_dir, name), schema)


def all_text_schema(columns: list[str]) -> T.StructType:
    """A schema that reads every column as text, so that casting is an explicit later step."""
    return T.StructType([T.StructField(c, T.StringType(), True) for c in columns])


#: CSV in which any text survives a round trip: quotes are doubled and white space stays.
CSV_FORMAT = {"header": True, "escape": '"', "lineSep": "\n",
              "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
# Stands for an empty field without quotes, which is NULL; a quoted one is empty text.
NO_VALUE = "\u0000NULL"


def scan_csv(spark: SparkSession, path: str, schema: T.StructType | str | None = None,
             infer: bool = False, sep: str = ",", unread: str | None = None) -> DataFrame:
    """CSV with a header line. Without a schema, columns are text unless ``infer`` is set.

    Quoted text may hold line breaks, so a file is read by one task; many files spread over many.
    With ``unread``, a column of that name holds the raw record wherever a value does not fit its
    declared type or the number of fields is wrong, and NULL for all other records.
    """
    reader = spark.read.options(**CSV_FORMAT, sep=sep, multiLine=True, nullValue=NO_VALUE)
    if schema is not None:
        fields = schema if isinstance(schema, T.StructType) else T.StructType.fromDDL(schema)
        if unread is not None:
            fields = T.StructType([*fields.fields, T.StructField(unread, T.StringType())])
            reader = reader.option("columnNameOfCorruptRecord", unread)
        reader = reader.schema(fields)
    elif infer:
        reader = reader.option("inferSchema", True)
    return reader.csv(path)


def csv_fields(record: F.Column, columns: list[str], damage: str) -> F.Column:
    """The fields of one raw CSV record as text; field ``damage`` is NULL unless their number is wrong."""
    schema = ", ".join(f"`{c}` string" for c in [*columns, damage])
    options = {k: str(v) for k, v in CSV_FORMAT.items() if k != "header"}
    return F.from_csv(record, schema, options | {"multiLine": "true", "nullValue": NO_VALUE, "columnNameOfCorruptRecord": damage})


def scan_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of every text file under ``path``: (file_name, line)."""
    return spark.read.text(path).select(
        F.col("_metadata.file_name").alias("file_name"), F.col("value").alias("line"))


#: JSON whose texts may have any length.
LONG_TEXTS = {"maxStringLen": 2**31 - 1}


def scan_whole_files(spark: SparkSession, path: str, name_regex: str | None = None,
                     names: str | None = None, packed: bool = False) -> DataFrame:
    """One row per file: (file_name, content), optionally only files whose name matches.

    ``names`` is a pattern such as ``popular-*`` that picks files while the folder is listed, so
    others are never opened. ``name_regex`` filters the rows of those that are read. Spark's file
    listing skips names starting with ``_`` or ``.`` (they mark metadata).

    Opening a file costs more than reading a short one. Many texts can therefore share a file, each
    on a line ``{"value": text}``; ``packed`` reads such files and gives one row for each text.
    """
    reader = spark.read if names is None else spark.read.option("pathGlobFilter", names)
    texts = reader.options(**LONG_TEXTS).schema("value string").json(path) if packed else reader.text(path, wholetext=True)
    df = texts.select(F.col("_metadata.file_name").alias("file_name"), F.col("value").alias("content"))
    if name_regex is not None:
        df = df.where(F.col("file_name").rlike(name_regex))
    return df


def scan_json_pages(spark: SparkSession, path: str, record: str, keys: str = "", packed: bool = False) -> DataFrame:
    """Saved API pages, each file one JSON array of objects, as one table of its records.

    ``record`` lists the typed fields of one object and ``keys`` the columns that the folders
    give, as in ``user=ada/page=2/``. ``position`` is the record's place on its page. Documents may
    span lines. Files that are not wholly a JSON array of objects, such as truncated ones, give
    no rows.

    Many pages can share a file instead, each on a line ``{"user": "ada", "page": 2, "value": text}``
    with its keys and its text; ``packed`` reads such files.
    """
    schema = T.StructType.fromDDL(f"value string{', ' if keys else ''}{keys}")
    reader = spark.read.schema(schema)
    files = reader.options(**LONG_TEXTS).json(path) if packed else reader.text(path, wholetext=True)
    objects = whole_json("value", "array<map<string,string>>")
    valid = files.where(objects.isNotNull() & F.forall(objects, lambda o: o.isNotNull()))
    columns = [c for c in schema.names if c != "value"]
    return valid.select(*columns, F.posexplode(F.from_json("value", f"array<struct<{record}>>")).alias("position", "_record")).select(
        *columns, "position", "_record.*")


def flatten_header(levels: list[list[str | None]]) -> list[str]:
    """Join a multi-row sheet header into one name per column (empty levels skipped)."""
    width = max(len(level) for level in levels)
    names = []
    carried = [None] * len(levels)
    for i in range(width):
        parts = []
        for depth, level in enumerate(levels):
            cell = level[i] if i < len(level) else None
            if cell not in (None, ""):
                carried[depth] = cell
            elif depth < len(levels) - 1:
                cell = carried[depth]  # merged cells of upper rows span to the right
            if cell not in (None, ""):
                parts.append(str(cell).strip())
        names.append(" ".join(parts) if parts else f"_c{i}")
    return names


def scan_sheet_export(spark: SparkSession, path: str, schema: T.StructType,
                      data_rows: F.Column | None = None) -> DataFrame:
    """CSV export of a spreadsheet whose preamble and multi-row header precede the data.

    The schema is explicit, so codes such as ``01`` or ``2A`` stay text. Header,
    preamble and footnote lines are told apart from data by ``data_rows``, a predicate
    on the typed columns (for instance "the code is letters or digits"); this works the
    same for one file or many and needs no row numbering.
    """
    df = spark.read.option("header", False).option("mode", "PERMISSIVE").schema(schema).csv(path)
    return df if data_rows is None else df.where(data_rows)
