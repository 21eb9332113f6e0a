"""Pack tokenized documents into as few training sequences as possible, by bin completion.

Pieces of one length are interchangeable, so the search works on the table of lengths and their
counts. It has at most one row for each length up to the capacity, whatever the number of
documents. A filling found there serves as many sequences as the counts allow; pieces then take
their places by joins.
"""

from __future__ import annotations

import os
import sys
from array import array
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators.windows import ordered_position
from quarry.session import cut_lineage

#: Words whose tokens a task remembers, and bytes of tokens that it hands on at once.
_KNOWN, _SENT = 1 << 20, 1 << 22
#: Places of one length that share a join key.
_BLOCK = 1_024

#: How often each length stands in one sequence, and how many sequences are filled so.
Filling = tuple[tuple[tuple[int, int], ...], int]


class WordTokens(dict):
    """The tokens of words, each tokenized once; most of a text consists of few words.

    A first letter in lower case and a full stop or comma set apart leave fewer words. Words of
    small Latin letters are one run for the tokenizer and go straight to its merges.
    """

    #: Bytes as the letters that stand for them in byte-level vocabularies: printable ones as they are, the rest from 256 on.
    LETTERS = dict(zip([b for b in range(256) if not (33 <= b <= 126 or 161 <= b <= 172 or b >= 174)], range(256, 512)))

    def __init__(self, model: str):
        super().__init__()
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(model)
        self.marks = {mark: self.tokens(mark) for mark in ".,"}

    def tokens(self, word: str) -> bytes:
        if word.isalpha() and word.islower() and max(word) < "\u0250":
            run = word if word.isascii() else word.encode().decode("latin1").translate(self.LETTERS)
            return array("I", [token.id for token in self.tokenizer.model.tokenize(run)]).tobytes()
        return array("I", self.tokenizer.encode_batch_fast([word], add_special_tokens=False)[0].ids).tobytes()

    def __missing__(self, word: str) -> bytes:
        if "A" <= word[:1] <= "Z":
            found = self[word[0].lower() + word[1:]]
        elif word[-1:] in self.marks and word[-2:-1].isalpha() and word[-2] < "\u0250":
            found = self[word[:-1]] + self.marks[word[-1]]
        else:
            found = self.tokens(word)
        self[word] = found
        return found


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = 2048, end: int = 0) -> DataFrame:
    """``(doc_id, piece, start, length, ids)`` for ``docs(doc_id, text)``; ids as little-endian 32-bit numbers.

    ``tokenizer`` is the path of a file of the library ``tokenizers``: byte-level merges that ignore
    case and stay within runs of letters. Each document ends with the id ``end``; a null text is empty. Documents
    longer than ``capacity`` are cut into full pieces and a last, shorter one. Documents with the
    same doc_id stay apart.
    """
    with open(tokenizer, encoding="utf-8") as file:
        model = file.read()

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known, last, width = WordTokens(model), array("I", [end]).tobytes(), 4 * capacity
        for batch in batches:
            rows, held = [], 0
            for doc_id, text in zip(batch["doc_id"].astype("Int64"), batch["text"]):
                if len(known) > _KNOWN:
                    known.clear()
                ids = b"".join([known[word] for word in (text or "").replace("\n", " ").split(" ")]) + last
                rows += [(doc_id, i // width, i // 4, len(ids[i:i + width]) // 4, ids[i:i + width]) for i in range(0, len(ids), width)]
                held += len(ids)
                if held > _SENT:
                    yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids"])
                    rows, held = [], 0
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(cut, "doc_id long, piece int, start long, length long, ids binary")


def fewest(counts: np.ndarray) -> int:
    """A number of sequences that no packing of ``counts[length]`` pieces can go below.

    Pieces over half the capacity need a sequence each. For every least length, those that leave
    no room for it are set aside, and what smaller pieces overflow the room left by others counts.
    """
    capacity = len(counts) - 1
    number, tokens = np.cumsum(counts), np.cumsum(counts * np.arange(capacity + 1))
    half, least = capacity // 2, np.arange(1, capacity // 2 + 1)
    large = number[capacity] - number[half]
    room = (number[capacity - least] - number[half]) * capacity - (tokens[capacity - least] - tokens[half])
    over = tokens[half] - tokens[least - 1] - room
    return int(large + max(0, (-(-over // capacity)).max(initial=0)))


def best_fit(counts: np.ndarray) -> list[Filling]:
    """Best-fit decreasing: each piece goes where it leaves least room, equal sequences together."""
    capacity = len(counts) - 1
    rooms: dict[int, list[Filling]] = {}
    for length in range(capacity, 0, -1):
        left = int(counts[length])
        while left:
            room = min((r for r in rooms if r >= length), default=capacity)
            filling, number = rooms[room].pop() if room in rooms else ((), left)
            if room in rooms and not rooms[room]:
                del rooms[room]
            each = min(room // length, left)
            full = min(number, left // each)
            rooms.setdefault(room - each * length, []).append(((*filling, (length, each)), full))
            if filling and number > full:
                rooms.setdefault(room, []).append((filling, number - full))
            left -= full * each
    return [filling for group in rooms.values() for filling in group]


def fillings(counts: np.ndarray) -> Iterator[Filling]:
    """Ways to complete a sequence around the largest piece, least waste first.

    Up to three pieces join it, of like lengths first, which spares short ones for later; while
    three can't fill the room, the largest that fits goes in. One piece dominates every filling whose sum
    isn't above it, since all of that would fit in its place.
    """
    lengths = np.flatnonzero(counts)[::-1].tolist()
    left = Counter({length: int(counts[length]) for length in lengths})
    room = len(counts) - 1 - lengths[0]
    chosen = [lengths[0]]
    left[lengths[0]] -= 1
    sums = [1]
    for _ in range(3):
        more = 0
        for length in lengths:
            more |= sums[-1] << length
        sums.append(more & (1 << len(counts)) - 1)
    reached = sums[0] | sums[1] | sums[2] | sums[3]
    while room - (reached & (1 << room + 1) - 1).bit_length() + 1 >= lengths[-1]:
        fit = next((n for n in lengths if n <= room and left[n]), None)
        if fit is None:
            break
        each = max(1, min(left[fit], room // fit - 3))
        chosen += [fit] * each
        left[fit] -= each
        room -= fit * each

    def parts(total: int, number: int, most: int) -> Iterator[list[int]]:
        if not number:
            yield []
        for n in reversed(lengths) if number else []:
            if total <= n * number and n <= min(total, most) and left[n] and sums[number - 1] >> total - n & 1:
                left[n] -= 1
                for rest in parts(total - n, number - 1, n):
                    yield [n, *rest]
                left[n] += 1

    for total in range(room, -1, -1):
        for number in range(4):
            for rest in parts(total, number, total) if sums[number] >> total & 1 else []:
                filling = tuple(Counter(chosen + rest).items())
                yield filling, int(min(counts[n] // each for n, each in filling))
                if number == 1:
                    return


def complete(counts: np.ndarray, effort: int = 10_000) -> list[Filling]:
    """Fill sequences around the largest piece left, with branch and bound over the fillings.

    The best-fit packing is the first solution. A branch ends where its sequences and the fewest
    for the rest can't beat the best one. The search stops at a packing that is proven smallest,
    or after ``effort`` fillings.
    """
    counts = counts.copy()
    best, least = best_fit(counts), fewest(counts)
    size, used, taken, open_ = sum(n for _, n in best), 0, [], [fillings(counts)] if counts.any() else []

    def undo() -> int:
        filling, number = taken.pop()
        for length, each in filling:
            counts[length] += each * number
        return number

    while open_ and size > least and effort:
        effort -= 1
        step = next(open_[-1], None)
        if step is None:
            open_.pop()
            used -= undo() if taken else 0
            continue
        for length, each in step[0]:
            counts[length] -= each * step[1]
        taken.append(step)
        used += step[1]
        if used + fewest(counts) < size and counts.any():
            open_.append(fillings(counts))
            continue
        if used < size and not counts.any():
            best, size = list(taken), used
        used -= undo()
    return best


def pack(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """``pieces(length, ...)`` with ``sequence_id`` and ``offset``, the place of each in its sequence.

    Every sequence is filled without gaps from 0. Pieces without tokens, without a length or longer
    than ``capacity`` get no place. Equal rows are pieces of their own. All other columns stay;
    older ones named like the two added are replaced.
    """
    own = pieces.drop("sequence_id", "offset")
    order = [F.col(f"row.`{c}`") for c, kind in own.dtypes if c in ("doc_id", "piece")]
    rows = cut_lineage(own.select(F.struct(*[F.col(f"`{c}`") for c in own.columns]).alias("row"), F.col("length").cast("long").alias("length")))
    counts = np.zeros(capacity + 1, dtype=np.int64)
    for length, number in rows.where(F.col("length").between(1, capacity)).groupBy("length").count().collect():
        counts[length] = number

    places, placed, base = [], Counter(), 0
    for filling, number in complete(counts):
        offset = 0
        for length, each in filling:
            places.append((length, placed[length], placed[length] + each * number, each, base, offset))
            placed[length] += each * number
            offset += each * length
        base += number
    table = rows.sparkSession.createDataFrame(places, "of long, first long, next long, each long, base long, offset long")
    table = table.withColumn("block", F.explode(F.sequence(F.floor(F.col("first") / _BLOCK), F.floor((F.col("next") - 1) / _BLOCK))))
    ranked = ordered_position(rows, ["length"], order or [F.xxhash64("row")])
    nth = F.col("_pos") - F.col("first")
    here = (F.col("length") == F.col("of")) & (F.floor(F.col("_pos") / _BLOCK) == F.col("block")) & (nth >= 0) & (F.col("_pos") < F.col("next"))
    return ranked.join(table, here, "left").select(
        "row.*", (F.col("base") + F.floor(nth / F.col("each"))).alias("sequence_id"),
        (F.col("offset") + nth % F.col("each") * F.col("length")).alias("offset"))


def sequences(packed: DataFrame) -> DataFrame:
    """``(sequence_id, ids)``: the tokens of every sequence, from the pieces and their places."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    joined = F.aggregate(parts, F.lit(b""), lambda ids, part: F.concat(ids, part["ids"]))
    return packed.where("sequence_id is not null").groupBy("sequence_id").agg(joined.alias("ids"))


cloudpickle.register_pickle_by_value(sys.modules[__name__])
