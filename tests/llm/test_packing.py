"""Packing: the number of sequences against the smallest possible, and tokens there and back."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from quarry.llm import packing

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def smallest(lengths: list[int], capacity: int) -> int:
    """Fewest sequences, by trying every place for every piece."""
    best = len(lengths)

    def place(i: int, rooms: list[int]) -> None:
        nonlocal best
        if len(rooms) >= best:
            return
        if i == len(lengths):
            best = len(rooms)
            return
        for room in {r for r in rooms if r >= lengths[i]}:
            left = list(rooms)
            left[left.index(room)] -= lengths[i]
            place(i + 1, left)
        place(i + 1, [*rooms, capacity - lengths[i]])

    place(0, [])
    return best


def test_fillings_use_every_piece_once_and_few_sequences():
    rng = random.Random(3)
    for _ in range(150):
        capacity = rng.choice([10, 21, 40, 100])
        lengths = sorted((rng.randint(1, capacity) for _ in range(rng.randint(0, 10))), reverse=True)
        counts = np.bincount(np.array(lengths, dtype=int), minlength=capacity + 1)
        found = packing.complete(counts)
        used = np.zeros_like(counts)
        for filling, number in found:
            assert sum(length * each for length, each in filling) <= capacity
            for length, each in filling:
                used[length] += each * number
        assert (used == counts).all()
        assert packing.fewest(counts) <= smallest(lengths, capacity) == sum(number for _, number in found)


def test_search_beats_best_fit_where_that_wastes_room():
    counts = np.zeros(2049, dtype=np.int64)
    np.add.at(counts, np.random.default_rng(0).integers(500, 900, 5_000), 1)
    assert sum(n for _, n in packing.complete(counts)) < sum(n for _, n in packing.best_fit(counts))


def test_sequences_hold_the_tokens_of_every_document(spark):
    rng = random.Random(1)
    texts = ["", None, "One  two\n\nthree's 'll", "é É <|endoftext|>.", "word " * 500,
             *(" ".join(rng.choice(["alpha", "Beta,", "gamma.", "7", "ß"]) for _ in range(rng.randint(1, 60))) for _ in range(80))]
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(3, "again", "x"), (None, "no id", None)]
    pieces = packing.token_pieces(spark.createDataFrame(rows, "doc_id long, text string, offset string"), TOKENIZER, 64)
    packed = packing.pack(pieces, 64)
    assert packed.columns == ["doc_id", "piece", "start", "length", "ids", "sequence_id", "offset"]
    model = Tokenizer.from_file(TOKENIZER)
    want = sorted(model.encode(text or "", add_special_tokens=False).ids + [0] for _, text, _ in rows)
    whole = {r["sequence_id"]: np.frombuffer(r["ids"], "<u4").tolist() for r in packing.sequences(packed).collect()}
    assert max(map(len, whole.values())) <= 64 and len(whole) == -(-sum(map(len, want)) // 64)
    got = packed.toPandas().sort_values(["doc_id", "piece"])
    cut = [whole[r.sequence_id][r.offset:r.offset + r.length] for r in got.itertuples()]
    assert cut == [np.frombuffer(ids, "<u4").tolist() for ids in got["ids"]]
    assert sorted(t for part in cut for t in part) == sorted(t for ids in want for t in ids)
    once = got[got["doc_id"].notna() & (got["doc_id"] != 3)]
    joined = once.groupby("doc_id")["ids"].agg(lambda parts: np.frombuffer(b"".join(parts), "<u4").tolist())
    assert sorted(joined) == sorted(model.encode(t or "", add_special_tokens=False).ids + [0] for i, t in enumerate(texts) if i != 3)


@pytest.mark.parametrize("lengths", [[], [None, 0, 9, 8, 3, 5]])
def test_pieces_that_cannot_stand_in_a_sequence_get_no_place(spark, lengths):
    found = packing.pack(spark.createDataFrame([(n, n, "old") for n in lengths], "length long, row long, sequence_id string"), 8).collect()
    assert {r["length"]: (r["sequence_id"] is not None, r["offset"]) for r in found} == (
        {None: (False, None), 0: (False, None), 9: (False, None), 8: (True, 0), 5: (True, 0), 3: (True, 5)} if lengths else {})
