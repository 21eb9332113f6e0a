"""Language of whole texts by error-correcting output codes.

Every language has a codeword. One binary classifier per bit, linear in hashed letter n-grams,
tells languages with a 1 there from those with a 0. A text goes to the language whose codeword
fits the classifiers' margins at the least loss; bits that a language's own training text gets
clearly right weigh more. Two codewords that fit about equally well make an ambiguous text.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UNKNOWN = "und"
_BITS = 15


def _folded() -> np.ndarray:
    """Bytes with A-Z in lower case and every other ASCII character that is no letter as a space."""
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    table[[b for b in range(128) if not chr(b).isalpha()]] = 32
    return table


_FOLD = _folded()


def ngrams(text: str) -> np.ndarray:
    """Hashed three-byte windows of a text, without those that span two spaces."""
    data = _FOLD[np.frombuffer(f" {text} ".encode("utf-8", "surrogatepass"), dtype=np.uint8)].astype(np.uint32)
    spaces = data == 32
    data = data[~(spaces & np.concatenate(([False], spaces[:-1])))]
    code = (data[:-2] << np.uint32(16)) | (data[1:-1] << np.uint32(8)) | data[2:]
    return (code * np.uint32(2654435761)) >> np.uint32(32 - _BITS)


def codewords(n: int) -> np.ndarray:
    """An n x bits matrix of +1 and -1: all splits for up to 5 languages, else rows of a Hadamard matrix."""
    if n < 2:
        return np.ones((n, 1), dtype=int)
    if n <= 5:
        splits = [[1] + [1 if bits >> i & 1 else -1 for i in range(n - 1)] for bits in range(2 ** (n - 1) - 1)]
        return np.array(splits).T
    order = np.ones((1, 1), dtype=int)
    while len(order) < 2 * n:
        order = np.block([[order, order], [order, -order]])
    return order[1:n + 1, 1:]


def has_letters(text: str | None) -> bool:
    return text is not None and any(map(str.isalpha, text))


@dataclass
class Model:
    languages: list[str]
    codes: np.ndarray
    weights: np.ndarray
    margins: np.ndarray

    def predict(self, text: str | None) -> tuple[str, float]:
        """The language and, from 0 to 1, by how much it beats the second best."""
        if not self.languages or not has_letters(text):
            return UNKNOWN, 0.0
        if len(self.languages) == 1:
            return self.languages[0], 1.0
        margin = self.weights[ngrams(text)].mean(axis=0)
        own = np.abs(self.margins)
        fit = self.codes * margin / (own.mean(axis=0) + 1e-9)
        loss = (own / own.sum(axis=1, keepdims=True) * np.exp(-2 * np.clip(fit, -5, 5))).sum(axis=1)
        best, second = np.argsort(loss, kind="stable")[:2]
        return self.languages[best], float(1 - loss[best] / loss[second])


def fit(docs: DataFrame, per_language: int = 3_000) -> Model:
    """Train on about ``per_language`` documents of each value of ``lang``, drawn by a hash of doc_id.

    Only the n-gram counts of each language reach the driver. Rows without text or lang are left out.
    """
    rows = docs.where("text is not null and lang is not null and doc_id is not null")
    sizes = rows.groupBy("lang").agg(F.count("*").alias("n"))
    sampled = rows.join(F.broadcast(sizes), "lang").where(F.pmod(F.xxhash64("doc_id"), F.col("n")) < per_language)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, text in zip(batch["lang"], batch["text"]):
                grams = np.bincount(ngrams(text), minlength=1 << _BITS)
                totals[lang] = totals.get(lang, 0) + grams / max(1, grams.sum())
        for lang, total in totals.items():
            at = np.flatnonzero(total)
            yield pd.DataFrame({"lang": lang, "gram": at, "share": total[at]})

    counts = (sampled.select("lang", "text").mapInPandas(count, "lang string, gram int, share double")
              .groupBy("lang", "gram").agg(F.sum("share").alias("share")).toPandas())
    languages = sorted(counts["lang"].unique())
    table = np.full((len(languages), 1 << _BITS), 1e-6)
    for i, lang in enumerate(languages):
        mine = counts[counts["lang"] == lang]
        table[i, mine["gram"]] += mine["share"] / mine["share"].sum()
    codes = codewords(len(languages))
    weights = np.stack([np.log(table[c > 0].mean(axis=0) / table[c < 0].mean(axis=0)) if (c < 0).any() else np.zeros(1 << _BITS)
                        for c in codes.T], axis=1) if languages else np.zeros((1 << _BITS, 1))
    return Model(languages, codes, weights.astype(np.float32), table @ weights)


def identify(docs: DataFrame, model: Model) -> DataFrame:
    """``(doc_id, lang_pred, score)`` for every row of ``docs(doc_id, text)``.

    Texts are read whole. A null text or one without a letter is ``und`` with score 0.
    """
    def judge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [model.predict(text) for text in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "lang_pred": [f[0] for f in found], "score": [f[1] for f in found]})

    return docs.select("doc_id", "text").mapInPandas(judge, "doc_id long, lang_pred string, score double")


def in_known_language(docs: DataFrame, least: float = 0.01) -> DataFrame:
    """``docs`` without texts that have no letters or that two languages fit about equally well.

    Where no row has both a text and a ``lang``, no language is known and all texts with letters stay.
    """
    model = fit(docs)
    names = [c for c in docs.columns if c != "text"]

    def accept(texts: pd.Series) -> pd.Series:
        return pd.Series([has_letters(text) and (not model.languages or model.predict(text)[1] >= least) for text in texts], dtype=bool)

    return docs.where(F.pandas_udf(accept, "boolean")("text")) if names else docs


np.seterr(over="ignore")
cloudpickle.register_pickle_by_value(sys.modules[__name__])
