"""Text expressions: tokenisers in several dialects, white-space trimming, code points.

Everything here is a native Spark expression (split / filter / regexp), so it runs
inside whole-stage code generation with no Python in the task.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space (Java's \s with the UNICODE_CHARACTER_CLASS flag).
WHITESPACE_RUN = r"(?U)\s+"
WORD_DIALECTS = ("whitespace", "space", "space_leading", "space_all")


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: str | Column) -> Column:
    """Remove leading and trailing Unicode white space (``trim`` only removes spaces)."""
    return F.regexp_replace(_col(c), r"(?U)^\s+|\s+$", "")


def collapse_ws(c: str | Column) -> Column:
    """Trim and turn every run of white space into one space."""
    return F.regexp_replace(strip_ws(c), WHITESPACE_RUN, " ")


def lower_each(c: str | Column) -> Column:
    """Lower-case character by character: a capital sigma gives the same letter wherever it stands."""
    return F.lower(F.translate(_col(c), "Σ", "σ"))


def whitespace_tokens(c: str | Column, lower: bool = True) -> Column:
    """Split on runs of Unicode white space, drop empty tokens, optionally lower-case.

    Punctuation stays attached and tokens are otherwise opaque (backslashes kept).
    """
    text = lower_each(c) if lower else _col(c)
    return F.filter(F.split(text, WHITESPACE_RUN, -1), lambda t: t != F.lit(""))


def space_tokens(c: str | Column, dialect: str) -> Column:
    """Split on every single space character under one of the single-space dialects.

    * ``space``: case kept, empty tokens dropped.
    * ``space_leading``: case kept; trailing empty tokens dropped, others kept; an empty
      line gives one empty token and a line of spaces gives none.
    * ``space_all``: lower-cased, every empty token kept (``n`` spaces in a row give
      ``n - 1`` empty tokens between words; an empty line gives one).
    """
    line = _col(c)
    if dialect == "space":
        return F.filter(F.split(line, " ", -1), lambda t: t != F.lit(""))
    if dialect == "space_leading":
        stripped = F.regexp_replace(line, r" +\z", "")
        return (F.when(line == F.lit(""), F.array(F.lit("")))
                .when(stripped == F.lit(""), F.array().cast("array<string>"))
                .otherwise(F.split(stripped, " ", -1)))
    if dialect == "space_all":
        return F.split(lower_each(line), " ", -1)
    if dialect == "whitespace":
        return whitespace_tokens(line)
    raise ValueError(f"unknown dialect {dialect!r}; expected one of {WORD_DIALECTS}")


def code_points(c: str | Column) -> Column:
    """The characters of a string, one array element per Unicode code point."""
    return F.regexp_extract_all(_col(c), F.lit(r"(?s)."), 0)


STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def whole_json(text: str, schema: str) -> Column:
    """The JSON value that makes up the whole text, or NULL.

    The parser stops where the first value ends. The text is therefore read as the only element
    of a list with its length in the field behind it: more text adds elements or hides the length.
    """
    framed = F.concat(F.lit('{"values":['), F.col(text), F.lit('],"length":'), F.length(text), F.lit("}"))
    read = F.from_json(framed, f"struct<values:array<{schema}>,length:int>", STRICT_JSON)
    return F.when((read["length"] == F.length(text)) & (F.size(read["values"]) == 1), F.get(read["values"], F.lit(0)))
