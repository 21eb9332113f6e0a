"""Toxic documents by abusive terms, misspelled ones included, and by the words around them.

The lexicon is learned: words that mark labelled toxic documents and are all but absent from the
others. A trie of the lexicon is intersected with Levenshtein automata; the joint automaton is
built state by state as words need it. A term between quotation marks counts for less than one
that stands in the writer's own voice.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import repeat

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import cut_lineage

WORD = r"[^\W_]+"
_WORDS = re.compile(WORD)
_QUOTES = re.compile("[\"“”„«»]")
_WINDOW = 80
_CACHE = 500_000


def allowed_edits(term: str) -> int:
    """No edits for terms under 5 letters, where one edit makes another word; one, or two from 10 letters."""
    return 0 if len(term) < 5 else 1 if len(term) < 10 else 2


class FuzzyLexicon:
    """Finds the lexicon term nearest to a word within its allowed edits."""

    def __init__(self, terms: dict[str, float]):
        self.terms = terms
        self.children: list[dict[str, int]] = [{}]
        self.ends: list[str | None] = [None]
        self.budget: list[int] = [0]  # the most edits that a term below a node allows
        for term in sorted(terms):
            node = 0
            for letter in term:
                self.budget[node] = max(self.budget[node], allowed_edits(term))
                if letter not in self.children[node]:
                    self.children[node][letter] = len(self.children)
                    self.children.append({}), self.ends.append(None), self.budget.append(0)
                node = self.children[node][letter]
            self.budget[node] = max(self.budget[node], allowed_edits(term))
            self.ends[node] = term
        self.moves: dict[tuple[frozenset, str], frozenset] = {}
        self.start = self._closed({(0, 0)})

    def _closed(self, states: set[tuple[int, int]]) -> frozenset:
        """Add states reached when the word lacks a letter of the term; keep the fewest edits per node."""
        best: dict[int, int] = {}
        todo = list(states)
        while todo:
            node, edits = todo.pop()
            if edits <= self.budget[node] and edits < best.get(node, 99):
                best[node] = edits
                todo += [(child, edits + 1) for child in self.children[node].values()]
        return frozenset(best.items())

    def _move(self, states: frozenset, letter: str) -> frozenset:
        after = set()
        for node, edits in states:
            after.add((node, edits + 1))
            after |= {(child, edits + (c != letter)) for c, child in self.children[node].items()}
        return self._closed(after)

    def match(self, word: str) -> tuple[str, int] | None:
        """The nearest term and its distance; ties go to the first by name."""
        states = self.start
        for letter in word:
            key = (states, letter)
            if key not in self.moves:
                if len(self.moves) > _CACHE:
                    self.moves.clear()
                self.moves[key] = self._move(states, letter)
            states = self.moves[key]
            if not states:
                return None
        found = [(edits, self.ends[node]) for node, edits in states if self.ends[node] and edits <= allowed_edits(self.ends[node])]
        return min(found)[::-1] if found else None


@dataclass
class Scorer:
    terms: dict[str, float]
    quoted: float = 0.25
    misspelled: float = 0.8
    seen: dict[str, float] = field(default_factory=dict)

    def __post_init__(self):
        self.lexicon = FuzzyLexicon(self.terms)

    def _weight(self, word: str) -> float:
        if word not in self.seen:
            if len(self.seen) > _CACHE:
                self.seen.clear()
            found = self.lexicon.match(word)
            self.seen[word] = self.terms[found[0]] * self.misspelled ** found[1] if found else 0.0
        return self.seen[word]

    def score(self, text: str | None) -> float:
        """The chance that one term at least is meant, given each term's own chance to mark toxic text."""
        innocent = 1.0
        lowered = (text or "").lower()
        weights = {w: self._weight(w) for w in set(_WORDS.findall(lowered))}
        hits = [w for w, weight in weights.items() if weight]
        if hits:
            for found in re.finditer(rf"(?<![^\W_])(?:{'|'.join(map(re.escape, hits))})(?![^\W_])", lowered):
                before, after = lowered[max(0, found.start() - _WINDOW):found.start()], lowered[found.end():found.end() + _WINDOW]
                quoted = len(_QUOTES.findall(before.rpartition("\n")[2])) % 2 and _QUOTES.search(after.partition("\n")[0])
                innocent *= 1 - weights[found.group()] * (self.quoted if quoted else 1)
        return 1 - innocent


def learn_terms(docs: DataFrame, labels: DataFrame, per_class: int = 5_000, least: float = 0.9, evidence: float = 25.0) -> dict[str, float]:
    """Words whose presence means a toxic document with a chance of ``least`` or more.

    Learned from about ``per_class`` labelled documents of each class, drawn by a hash of doc_id;
    both classes count as equally likely. Uses of a word after the same word count once, so that
    copies of a document don't pass for many witnesses. A word also needs a log-likelihood ratio
    of ``evidence`` against chance and one use for each 200 toxic documents.
    Words of clean documents that look like a misspelled term are listed with a chance of 0.
    ``labels(doc_id, toxic)`` may repeat rows.
    """
    known = labels.where("doc_id is not null and toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sizes = known.groupBy("toxic").agg(F.count("*").alias("n"))
    drawn = known.join(F.broadcast(sizes), "toxic").where(F.pmod(F.xxhash64("doc_id"), F.col("n")) < per_class).select("doc_id", "toxic")
    size = {r["toxic"]: r["n"] for r in drawn.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    if not size.get(1) or not size.get(0):
        return {}
    # The draw holds about twice per_class ids, whatever the input.
    texts = docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id")

    def uses(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = set()
            for toxic, text in zip(batch["toxic"].tolist(), batch["text"]):
                words = _WORDS.findall((text or "").lower())
                found.update(zip(words, ["", *words], repeat(toxic)))
            yield pd.DataFrame(list(found), columns=["word", "before", "toxic"])

    counts = cut_lineage(texts.select("toxic", "text").mapInPandas(uses, "word string, before string, toxic int")
              .groupBy("word", "before").agg(F.max("toxic").alias("t"), F.max(1 - F.col("toxic")).alias("c"))
              .groupBy("word").agg(F.sum("t").alias("t"), F.sum("c").alias("c")))
    share = size[1] / (size[0] + size[1])
    both = F.col("t") + F.col("c")
    gain = 2 * (F.col("t") * F.ln(F.col("t") / (both * share)) + F.when(F.col("c") > 0, F.col("c") * F.ln(F.col("c") / (both * (1 - share)))).otherwise(0.0))
    toxic, clean = F.col("t") / size[1], (F.col("c") + 0.5) / size[0]
    found = (counts.where(F.col("t") >= max(3, size[1] / 200)).where(gain >= evidence)
             .select("word", (toxic / (toxic + clean)).alias("chance")).where(F.col("chance") >= least))
    terms = {r["word"]: min(r["chance"], 0.99) for r in found.collect()}
    lexicon = FuzzyLexicon(terms)

    def alike(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch[[word not in terms and lexicon.match(word) is not None for word in batch["word"]]]

    ordinary = counts.where("c > 0").select("word").mapInPandas(alike, "word string")
    return terms | {r["word"]: 0.0 for r in ordinary.collect()}


def score_toxicity(docs: DataFrame, terms: dict[str, float], limit: float = 0.7) -> DataFrame:
    """``(doc_id, score, predicted)`` for every row of ``docs(doc_id, text)``; null and empty texts score 0."""
    def judge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        scorer = Scorer(terms)
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "score": [scorer.score(text) for text in batch["text"]]})

    scored = docs.select("doc_id", "text").mapInPandas(judge, "doc_id long, score double")
    return scored.withColumn("predicted", (F.col("score") >= limit).cast("int"))


cloudpickle.register_pickle_by_value(sys.modules[__name__])
