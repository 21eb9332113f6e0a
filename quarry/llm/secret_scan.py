"""Secrets in whole texts: known forms by pattern, others by two character Markov models.

One first-order model is trained on random strings, one on ordinary identifiers. A long token
is a secret when the random model explains it better: its log-likelihood ratio per character
exceeds a threshold. Few corpora hold enough labelled keys and names of every style, so both
models start from built-in examples. Only Spark's own functions touch the texts.
"""

from __future__ import annotations

import math
import random as rng
import string
from collections import Counter
from functools import cache
from importlib import import_module

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm import spans
from quarry.llm.names import unused_name

ASSIGN = r"""(?i:(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+))"""
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"(?<![0-9a-f])[0-9a-f]{24,}+"
TOKEN = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{16,}+"
_CODES = 128
#: Ratio per character over which a token is random. Of held-out keys in each of ``ALPHABETS`` at
#: least 98% lie above it, of held-out names and paths from source code less than 1%.
THRESHOLD = 0.4
_HEX, _ALL = string.digits + "abcdef", string.ascii_letters + string.digits
ALPHABETS = (_HEX, _HEX.upper(), string.ascii_lowercase + string.digits, string.ascii_uppercase + string.digits,
             string.ascii_letters, _ALL, _ALL + "+/", _ALL + "-_")
#: Their names are ordinary identifiers in all usual styles: snake_case, CamelCase and CONSTANT_CASE.
_NAMED = ("argparse", "ast", "asyncio", "datetime", "email.message", "errno", "functools", "http", "http.client", "inspect", "io", "json",
          "locale", "logging", "os", "pathlib", "pickle", "pyspark.sql.functions", "signal", "socket", "subprocess", "tarfile", "threading",
          "token", "tokenize", "traceback", "types", "typing", "unittest", "urllib.parse", "urllib.request", "uuid", "warnings", "zipfile")


def known_secrets(text: Column) -> Column:
    """Spans of assigned values of 6 characters or more, access keys and long hexadecimal strings."""
    assigned = F.filter(spans.find(text, ASSIGN, "assign", 0, hints=(":", "=")),
                        lambda s: F.length(F.regexp_extract(s["value"], ASSIGN, 2)) >= 6)
    return F.concat(assigned, spans.find(text, ACCESS, "access", 1, hints=("AKIA",)), spans.find(text, HEX, "hex", 2))


@cache
def _examples() -> Counter[tuple[bool, int, int]]:
    """Pairs of characters in built-in examples: random keys of all alphabets, against identifiers and long numbers."""
    draw = rng.Random(7)
    drawn = lambda letters, low, high: ["".join(draw.choices(letters, k=draw.randint(low, high))) for _ in range(1_500)]
    modules = [import_module(m) for m in _NAMED]
    classes = [v for m in modules for v in vars(m).values() if isinstance(v, type)]
    names = sorted({name for holder in (*modules, *classes) for name in dir(holder) if name.isascii()})
    keys = [key for letters in ALPHABETS for key in drawn(letters, 20, 40)]
    return Counter((random, ord(a), ord(b)) for random, tokens in ((True, keys), (False, names + drawn(string.digits, 10, 20)))
                   for token in tokens for a, b in zip(token, token[1:]))


def labelled_tokens(docs: DataFrame, sample: int = 5_000) -> DataFrame:
    """``(token, random)`` from about ``sample`` documents: values of known secrets, and other long tokens.

    Of the others, those that look random by the built-in examples are left out: they may be
    secrets that no pattern knows.
    """
    share = max(1, docs.count())
    some = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(share)) < sample).select(F.coalesce("text", F.lit("")).alias("text"))
    known = some.select(known_secrets(F.col("text")).alias("known"), spans.find(F.col("text"), TOKEN, "token", 3).alias("long"))
    value = lambda s: F.when(s["kind"] == "assign", F.regexp_extract(s["value"], ASSIGN, 2)).otherwise(s["value"])
    secret = F.transform("known", lambda s: F.struct(value(s).alias("token"), F.lit(True).alias("random")))
    plain = F.transform(spans.apart_from(F.col("long"), F.col("known")), lambda s: F.struct(s["value"].alias("token"), F.lit(False).alias("random")))
    tokens = known.select(F.explode(F.concat(secret, plain)).alias("t")).select("t.*")
    return tokens.where(F.col("random") | (randomness(F.col("token"), character_ratios()) <= THRESHOLD))


def _pairs(tokens: DataFrame) -> Counter[tuple[bool, int, int]]:
    """How often each pair of ASCII characters follows one another in ``tokens(token, random)``."""
    letters = F.split("token", "")
    steps = F.transform(F.sequence(F.lit(1), F.length("token") - 1), lambda i: F.struct(
        F.ascii(F.get(letters, i - 1)).alias("a"), F.ascii(F.get(letters, i)).alias("b")))
    pairs = tokens.where(F.length("token") > 1).select("random", F.explode(steps).alias("p")).where(f"p.a < {_CODES} and p.b < {_CODES}")
    return Counter({(r["random"], r["a"], r["b"]): r["n"] for r in pairs.groupBy("random", "p.a", "p.b").agg(F.count("*").alias("n")).collect()})


def character_ratios(tokens: DataFrame | None = None) -> list[float]:
    """Log-likelihood ratio of each pair of ASCII characters, random against ordinary.

    ``tokens(token, random)`` is a labelled sample that adds to the built-in examples. Each row of
    transitions is smoothed towards equal odds. The result has 128 x 128 entries, whatever the sample.
    """
    counts = _examples() if tokens is None else _examples() + _pairs(tokens)
    after: dict[tuple[bool, int], int] = {}
    for (random, a, _), n in counts.items():
        after[random, a] = after.get((random, a), 0) + n
    alphabet = 64

    def log_p(random: bool, a: int, b: int) -> float:
        return math.log((counts.get((random, a, b), 0) + 1) / (after.get((random, a), 0) + alphabet))

    return [log_p(True, a, b) - log_p(False, a, b) for a in range(_CODES) for b in range(_CODES)]


def randomness(token: Column, ratios: list[float]) -> Column:
    """Mean log-likelihood ratio per step of an ASCII token of two characters or more."""
    # One text that Spark folds into an array once; a literal for each entry takes seconds to build.
    table = F.split(F.lit(",".join(map(repr, ratios))), ",").cast("array<double>")
    start = F.struct(F.lit(0.0).alias("sum"), F.lit(-1).alias("last"))

    def step(acc: Column, letter: Column) -> Column:
        code = F.ascii(letter)
        gain = F.when(acc["last"] >= 0, F.get(table, acc["last"] * _CODES + code)).otherwise(0.0)
        return F.struct((acc["sum"] + gain).alias("sum"), code.alias("last"))

    return F.aggregate(F.split(token, ""), start, step, lambda acc: acc["sum"]) / (F.length(token) - 1)


def find_secrets(docs: DataFrame, ratios: list[float], threshold: float = THRESHOLD, name: str = "secrets") -> DataFrame:
    """``docs`` with a column ``name``, an array of spans: known forms and ``random`` tokens.

    A null or empty text has none. A token that overlaps a known secret is not listed again.
    A column of ``docs`` with that name is replaced.
    """
    text = F.coalesce("text", F.lit(""))
    known = F.col(name)
    tokens = F.filter(spans.find(text, TOKEN, "random", 3), lambda s: randomness(s["value"], ratios) > threshold)
    return docs.withColumn(name, known_secrets(text)).withColumn(name, F.concat(known, spans.apart_from(tokens, known)))


def without_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by its kind in brackets; no row is dropped."""
    name = unused_name(docs, "secrets")
    found = find_secrets(docs, character_ratios(labelled_tokens(docs)), name=name).withColumn("text", spans.replaced(F.col("text"), F.col(name)))
    return found.select(*[F.col(f"`{c}`") for c in docs.columns])
