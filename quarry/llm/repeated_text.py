"""Remove byte strings that stand earlier in the corpus, by prefix-free parsing.

A rolling hash over short grams sets triggers: in every string of the minimum length, its gram
with the smallest hash. Triggers depend on the string alone, so two equal strings anywhere share
theirs. The strings of a document that share a trigger make one phrase of the parse.

1. The parse: every document becomes a row of phrases, named by hashes. A later use of a whole
   phrase repeats all its strings, and needs no closer look. Equal phrases of a batch of documents
   travel as one row.
2. The dictionary: phrases that differ but share a trigger may have suffixes in common. Only
   their suffixes, cut at the minimum length, are put in order; equal ones meet.
3. Both orders together tell for each string whether it starts earlier in the corpus.
"""

from __future__ import annotations

import hashlib
import itertools
import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm import shingles
from quarry.session import cut_lineage

GRAM = 24
#: Phrases of one trigger that a single task may hold; more are compared string by string.
CROWD = 10_000
#: Phrases whose strings are put in order at a time.
SLICE = 2_000
_PLACE = np.uint64((1 << 22) - 1)


class Hashes:
    """Hashes of any substring of a buffer from one running sum."""

    def __init__(self, data: np.ndarray):
        self.sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(_BYTE[data] * _UP[:len(data)], dtype=np.uint64)))

    def of(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        return shingles.mix((self.sums[stops] - self.sums[starts]) * _DOWN[starts] + (stops - starts).astype(np.uint64))


#: Bytes parsed at a time; places in them must fit ``_PLACE``.
_MOST = 1 << 21
_BASE = 0x9E3779B97F4A7C15
_UP, _DOWN = (np.multiply.accumulate(np.concatenate((np.ones(1, np.uint64), np.full(_MOST, b, np.uint64)))) for b in (np.uint64(_BASE), np.uint64(pow(_BASE, -1, 1 << 64))))
_BYTE = shingles.mix(np.arange(1, 257, dtype=np.uint64))


def phrases(data: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """``(gram, phrase, first, last)`` of a document: its strings start from ``first`` to ``last``.

    A long text is parsed in pieces that overlap by ``length - 1`` bytes, so each string lies whole in
    one piece. A phrase may end at the edge of a piece; its strings keep their trigger.
    """
    step = _MOST - length + 1
    found = [(gram, phrase, first + at, last + at) for at in range(0, max(1, len(data) - length + 1), step)
             for gram, phrase, first, last in [_phrases(data[at:at + _MOST], length)]]
    return tuple(np.concatenate(c) for c in zip(*found))


def _phrases(data: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """The phrases of at most ``_MOST`` bytes."""
    n = len(data) - length + 1
    if n < 1:
        return tuple(np.empty(0, t) for t in (np.int64, np.int64, np.int64, np.int64))
    hashes = Hashes(data)
    at = np.arange(len(data) - GRAM + 1)
    grams = hashes.of(at, at + GRAM)
    least = (grams & ~_PLACE) | at.astype(np.uint64)
    span, width = length - GRAM + 1, 1
    while 2 * width <= span:
        least, width = np.minimum(least[:-width], least[width:]), 2 * width
    least = np.minimum(least[:n], least[span - width:span - width + n])
    trigger = (least & _PLACE).astype(np.int64)
    first = np.flatnonzero(np.concatenate(([True], trigger[1:] != trigger[:-1])))
    last = np.concatenate((first[1:], [n])) - 1
    trigger = trigger[first]
    phrase = hashes.of(first, last + length) ^ shingles.mix((trigger - first).astype(np.uint64))
    return grams[trigger].view(np.int64), phrase.view(np.int64), first, last


def strings_of(rows: pd.DataFrame, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All strings of phrases ``(doc_id, first, content)``, as fixed-width bytes, with their places."""
    rows = rows.sort_values(["doc_id", "first"], kind="stable")
    strings = [np.lib.stride_tricks.sliding_window_view(np.frombuffer(c, np.uint8), length) for c in rows["content"]]
    counts = np.array([len(x) for x in strings])
    starts = np.repeat(rows["first"].to_numpy() - np.concatenate(([0], np.cumsum(counts)[:-1])), counts) + np.arange(counts.sum())
    return np.ascontiguousarray(np.concatenate(strings)).view(f"V{length}").ravel(), np.repeat(rows["doc_id"].to_numpy(), counts), starts


def _as_runs(doc: np.ndarray, start: np.ndarray) -> pd.DataFrame:
    """Neighbouring starts of one document as runs ``(doc_id, first, last)``."""
    head = np.flatnonzero(np.concatenate((np.ones(min(1, len(doc)), bool), (doc[1:] != doc[:-1]) | (start[1:] != start[:-1] + 1))))
    tail = np.concatenate((head[1:], [len(doc)]))[:len(head)] - 1
    return pd.DataFrame({"doc_id": doc[head], "first": start[head], "last": start[tail]})


def repeated_strings(docs: DataFrame, length: int) -> DataFrame:
    """``(doc_id, first, last)``: runs of starts of strings that also start earlier in the corpus.

    ``docs(doc_id, text)`` has one row for each doc_id.
    """
    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [phrases(np.frombuffer(t.encode("utf-8", "surrogatepass"), np.uint8), length) for t in batch["text"].to_pylist()]
            trigger, phrase, first, last = (np.concatenate(c) for c in zip(*found))
            doc, trigger = np.repeat(batch["doc_id"].to_numpy(), [len(f[0]) for f in found]), trigger.astype(np.int32)
            order = np.lexsort((first, doc, phrase, trigger))
            trigger, phrase, doc, first, last = (c[order] for c in (trigger, phrase, doc, first.astype(np.int32), last.astype(np.int32)))
            new = np.ones(len(doc), bool)
            new[1:] = (trigger[1:] != trigger[:-1]) | (phrase[1:] != phrase[:-1])
            uses = np.diff(np.append(np.flatnonzero(new), len(new))) - 1
            places = pa.StructArray.from_arrays([pa.array(doc[~new]), pa.array(first[~new])], ["doc_id", "first"])
            more = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(uses)), pa.int32()), places, mask=pa.array(uses == 0))
            yield pa.RecordBatch.from_arrays([*(pa.array(c[new]) for c in (trigger, phrase, doc, first, last)), more],
                                             ["trigger", "phrase", "doc_id", "first", "last", "more"])

    uses = "array<struct<doc_id: long, first: int>>"
    parsed = docs.select("doc_id", "text").mapInArrow(parse, f"trigger int, phrase long, doc_id long, first int, last int, more {uses}")
    same = Window.partitionBy("trigger").orderBy("phrase", "doc_id", "first")
    dictionary = Window.partitionBy("trigger")
    known = (parsed.withColumn("again", F.coalesce(F.lag("phrase").over(same) == F.col("phrase"), F.lit(False)))
             .withColumn("alone", F.min("phrase").over(dictionary) == F.max("phrase").over(dictionary)))
    known = cut_lineage(known.where("again or not alone or more is not null").drop("phrase"))
    none = F.array().cast(uses)
    later_uses = F.concat(F.when(F.col("again"), F.array(F.struct("doc_id", "first"))).otherwise(none), F.coalesce("more", none))
    whole = (known.select((F.col("last") - F.col("first")).alias("span"), F.explode(later_uses).alias("use"))
             .select("use.doc_id", "use.first", (F.col("use.first") + F.col("span")).alias("last")))

    edges = known.where("not again and not alone")
    crowded = edges.groupBy("trigger").agg((F.count("*") > CROWD).alias("crowded"))
    wanted = edges.join(crowded, "trigger").groupBy("doc_id").agg(F.collect_list(F.struct("trigger", "crowded", "first", "last")).alias("edges"))

    def contents(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(e["trigger"], e["crowded"], doc, e["first"], data[e["first"]:e["last"] + length])
                    for doc, text, found in zip(batch["doc_id"], batch["text"], batch["edges"])
                    for data in [text.encode("utf-8", "surrogatepass")] for e in found]
            yield pd.DataFrame(rows, columns=["trigger", "crowded", "doc_id", "first", "content"])

    suffixes = cut_lineage(docs.join(wanted, "doc_id").mapInPandas(contents, "trigger int, crowded boolean, doc_id long, first int, content binary"))

    def order(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[pd.DataFrame] = []
        for batch in itertools.chain(batches, [None]):
            # Equal strings share a trigger, so triggers are ordered a few at a time; the last one may go on in the next batch.
            rows = pd.concat([*held, batch]) if held or batch is not None else None
            if rows is None or not len(rows):
                continue
            triggers = rows["trigger"].to_numpy()
            done = len(rows) if batch is None else int(np.searchsorted(triggers, triggers[-1]))
            heads = np.flatnonzero(np.diff(triggers[:done], prepend=triggers[0] - 1))
            cuts = heads[np.flatnonzero(np.diff(heads // SLICE, prepend=-1))]
            for low, high in zip(cuts, [*cuts[1:], done]):
                strings, doc, start = strings_of(rows.iloc[low:high], length)
                later = np.ones(len(strings), bool)
                later[np.unique(strings, return_index=True)[1]] = False
                yield _as_runs(doc[later], start[later])
            held = [rows.iloc[done:]]

    def spread(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                strings, doc, start = strings_of(batch, length)
                yield pd.DataFrame({"name": [hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in strings], "doc_id": doc, "start": start})

    runs = "doc_id long, first int, last int"
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    few = suffixes.where("not crowded").select("trigger", "doc_id", "first", "content").repartition(parts, "trigger").sortWithinPartitions("trigger").mapInPandas(order, runs)
    many = suffixes.where("crowded").select("doc_id", "first", "content").mapInPandas(spread, "name binary, doc_id long, start int")
    earliest = many.groupBy("name").agg(F.min(F.struct("doc_id", "start")).alias("e"))
    later = many.join(earliest, "name").where("struct(doc_id, start) != e").select("doc_id", F.col("start").alias("first"), F.col("start").alias("last"))
    return whole.union(few).union(later)


def remove_repeats(docs: DataFrame, length: int = 100) -> DataFrame:
    """``(doc_id, n_bytes, n_removed, n_spans, kept)`` for each doc_id of ``docs(doc_id, text)``.

    Every byte covered by a ``length``-byte string that also starts earlier goes: in a smaller
    doc_id, or earlier in the same document. ``kept`` holds the remaining UTF-8 bytes. A null text
    is empty. Of rows that repeat a doc_id the one with the smallest text counts; rows without
    doc_id are neither searched nor cut.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    twice = cut_lineage(texts.where("doc_id is not null").groupBy("doc_id").agg(F.count("*").alias("n")).where("n > 1").select("doc_id"))
    if not twice.isEmpty():
        texts = texts.join(twice, "doc_id", "left_anti").union(texts.join(twice, "doc_id").groupBy("doc_id").agg(F.min("text")))
    runs = repeated_strings(texts.where("doc_id is not null"), length)
    cuts = runs.groupBy("doc_id").agg(F.collect_list(F.struct("first", "last")).alias("cuts"))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc, text, found in zip(batch["doc_id"], batch["text"], batch["cuts"]):
                data = np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)
                edge = np.zeros(len(data) + 1, dtype=np.int64)
                for run in found if found is not None else ():
                    edge[run["first"]] += 1
                    edge[run["last"] + length] -= 1
                gone = np.cumsum(edge)[:-1] > 0
                spans = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
                rows.append((doc, len(data), int(gone.sum()), spans, data[~gone].tobytes()))
            yield pd.DataFrame(rows, columns=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"]).astype({"doc_id": "Int64"})

    return texts.join(cuts, "doc_id", "left").mapInPandas(cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


np.seterr(over="ignore")
cloudpickle.register_pickle_by_value(sys.modules[__name__])
