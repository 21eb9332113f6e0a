"""Column expressions that find patterns in whole texts with their places, and act on them.

A span is ``struct(rank, kind, start, end, value)``: places count code points and ``end`` is
exclusive. ``rank`` orders the kinds. Everything stays in Spark's own functions.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

SPAN = "struct<rank:int,kind:string,start:int,end:int,value:string>"
NO_SPANS = f"array<{SPAN}>"


def none() -> Column:
    return F.array().cast(NO_SPANS)


def find(text: Column, pattern: str | Column, kind: str, rank: int, hints: tuple[str, ...] = ()) -> Column:
    """Leftmost non-overlapping matches of a pattern. Every match holds one of ``hints``, if any.

    The pieces between matches and the matches themselves, laid end to end, give all places.
    The pattern must not match an empty string.
    """
    regex = F.lit(pattern) if isinstance(pattern, str) else pattern
    found = F.regexp_extract_all(text, regex, F.lit(0))
    if hints:
        found = F.when(reduce(or_, (F.contains(text, F.lit(h)) for h in hints)), found)
    start = F.struct(F.lit(0).alias("at"), none().alias("spans"))

    def step(acc: Column, pair: Column) -> Column:
        begin = acc["at"] + F.length(pair["gap"])
        end = begin + F.length(pair["value"])
        span = F.struct(F.lit(rank).alias("rank"), F.lit(kind).alias("kind"), begin.alias("start"), end.alias("end"), pair["value"].alias("value"))
        return F.struct(end.alias("at"), F.concat(acc["spans"], F.array(span)).alias("spans"))

    def placed(values: Column) -> Column:
        pairs = F.arrays_zip(F.slice(F.split(text, regex, -1), 1, F.size(values)).alias("gap"), values.alias("value"))
        return F.when(F.size(values) > 0, F.aggregate(pairs, start, step, lambda acc: acc["spans"])).otherwise(none())

    # A one-element array binds the matches to a name, so that the pattern runs once for them.
    return F.coalesce(F.transform(F.array(found), placed)[0], none())


def listed(spans: Column, by_place: bool) -> Column:
    """``kind:start:end`` of all spans, comma-joined, by place then rank or by rank then place."""
    keys = ("start", "rank") if by_place else ("rank", "start")
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(*[s[k].alias(k) for k in (*keys, "end", "kind")])))
    return F.array_join(F.transform(ordered, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def count(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def apart_from(spans: Column, others: Column) -> Column:
    """The spans that share no character with any of ``others``."""
    return F.filter(spans, lambda s: ~F.exists(others, lambda o: (s["start"] < o["end"]) & (o["start"] < s["end"])))


def replaced(text: Column, spans: Column) -> Column:
    """``text`` with each run of spans replaced by ``[kind]``; overlapping spans become one."""
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def step(acc: Column, s: Column) -> Column:
        fresh = F.concat(acc["out"], F.substr(text, acc["at"] + 1, s["start"] - acc["at"]), F.lit("["), s["kind"], F.lit("]"))
        return F.struct(F.greatest(acc["at"], s["end"]).alias("at"), F.when(s["start"] >= acc["at"], fresh).otherwise(acc["out"]).alias("out"))

    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    return F.when(F.size(spans) > 0, F.aggregate(ordered, start, step, lambda acc: F.concat(acc["out"], F.substr(text, acc["at"] + 1)))).otherwise(text)
