"""Packed sequences against the tokenizer library and a plain best-fit. All texts are made up for the test."""

from __future__ import annotations

import os
import random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from rentflow.llm import packing
from rentflow.llm.token_ids import TokenIds

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
ODD = [
    None, "", " ", "   ", " a", "a ", "a  b", "a \n b", "x\ny z", "<|endoftext|>", "a <|endoftext|> b", "<|endoftext|>\n b", "don't we'll 'S", "\x1c a \x1cb",
    "Ünï \U0001f600 x\x00b", "日本 語", "12 34 !! ?", "　 a  b", "a  b", "a b \n", "word " * 5000, "x" * 9000, "same text", "same text",
]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(VOCABULARY)


def test_ids_are_those_of_the_library(library):
    pick = random.Random(3)
    parts = ["the", " ", " ", " ", "\n", "é", "Word", "'s", "12", "!", "<|endoftext|>", "\t", " ", " ", "ing", "\U0001f600", "<|"]
    texts = ODD + ["".join(pick.choice(parts) for _ in range(pick.randint(0, 30))) for _ in range(3000)]
    ids, bounds = TokenIds(VOCABULARY).encode(pa.array(texts).slice(1))
    found = [ids[low:high].tolist() for low, high in zip(bounds, bounds[1:])]
    assert found == [library.encode(text or "", add_special_tokens=False).ids for text in texts[1:]]


def test_sequences_hold_all_documents_without_gaps(spark, library):
    docs = spark.createDataFrame([(k // 2, text, 1, "x") for k, text in enumerate(ODD)], "doc_id long, text string, offset int, task string")
    pieces = packing.token_pieces(docs, VOCABULARY, window=512)
    packed = packing.pack(pieces, window=512).collect()
    sequences = {row["sequence_id"]: np.frombuffer(row["ids"], "<u4").tolist() for row in packing.sequence_ids(packing.pack(pieces, window=512)).collect()}
    places = {}
    for row in packed:
        places.setdefault(row["sequence_id"], []).append((row["offset"], row["length"]))
    for found in places.values():
        at = 0
        for offset, length in sorted(found):
            assert offset == at
            at += length
        assert at <= 512
    total = sum(row["length"] for row in packed)
    assert sum(map(len, sequences.values())) == total and len(sequences) == len(places) <= total / 512 + 2
    # Pieces in order give each document's ids and the end mark; only first pieces may be short.
    rows = {}
    for row in sorted(packed, key=lambda r: (r["doc_id"], r["piece"])):
        assert len(row["ids"]) == 4 * row["length"] and (row["piece"] == 0 or row["length"] == 512)
        rows.setdefault((row["doc_id"], row["piece"]), []).append((row["start"], np.frombuffer(row["ids"], "<u4").tolist()))
    texts = {}
    for k, text in enumerate(ODD):
        texts.setdefault(k // 2, []).append([*library.encode(text or "", add_special_tokens=False).ids, 0])
    for doc_id, whole in texts.items():
        expected = {}
        for ids in whole:
            first = len(ids) % 512 or 512
            cuts = [0, *range(first, len(ids) + 1, 512)]
            for piece, (low, high) in enumerate(zip(cuts, cuts[1:])):
                expected.setdefault((doc_id, piece), []).append((low, ids[low:high]))
        for key, parts in expected.items():
            assert sorted(rows.pop(key)) == sorted(parts)
    assert not rows


def test_best_fit_matches_a_plain_search():
    pick = random.Random(5)
    limits = (100, 4, 3000)
    sequences, room = packing.Sequences(*limits), []

    def norm(left):
        return sum(weight * (value / limit) ** 2 for weight, value, limit in zip(packing.WEIGHTS, left, limits))

    for _ in range(3000):
        length = pick.choice([1, 2, 5, 10, 30, pick.randint(1, 100)])
        need = (length, 1, length**2)
        fitting = [tuple(a - b for a, b in zip(left, need)) for left in room if all(a >= b for a, b in zip(left, need))]
        number, offset = sequences.place(length)
        if number == len(room):
            assert not fitting
            room.append(limits)
        left = tuple(a - b for a, b in zip(room[number], need))
        assert offset == limits[0] - room[number][0]
        assert norm(left) <= min(map(norm, fitting), default=norm(left)) + 1e-12
        room[number] = left
    assert all(left[0] >= 0 and left[1] >= 0 for left in room)


def test_packing_of_empty_tables_and_taken_names(spark):
    none = packing.token_pieces(spark.createDataFrame([], "doc_id long, text string"), VOCABULARY)
    assert packing.pack(none).collect() == []
    with pytest.raises(ValueError, match="offset"):
        packing.pack(spark.createDataFrame([(1, 2)], "length long, offset long"))


def test_documents_share_a_sequence_only_within_all_limits(spark):
    pieces = spark.createDataFrame([(k, 10 + k % 50) for k in range(400)], "doc_id long, length long")
    packed = packing.pack(pieces, window=200, documents=5, attention=6000).collect()
    sequences = {}
    for row in packed:
        sequences.setdefault(row["sequence_id"], []).append(row["length"])
    assert all(sum(s) <= 200 and len(s) <= 5 and sum(n * n for n in s) <= 6000 for s in sequences.values())
