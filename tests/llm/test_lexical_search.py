"""Ranked search against plain scoring of all documents. All texts are made up for the test."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from rentflow.llm import lexical_search


def terms(text):
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lowered)


def ranked_by_definition(docs, items, top=10):
    counts = [(doc_id, Counter(terms(text))) for doc_id, text in docs]
    lengths = [sum(c.values()) for _, c in counts]
    documents, total = sum(map(bool, lengths)), sum(lengths)
    having = Counter(term for _, c in counts for term in c)
    found = []
    for item_id, text in items:
        scores = []
        for (doc_id, c), length in zip(counts, lengths):
            score = 0
            for term in terms(text):
                if term in c:
                    weight = math.floor(1000 * math.log((2 * documents + 2) / (2 * having[term] + 1)))
                    score += weight * (10**9 * c[term] // (1000 * c[term] + 8 * (25 + 75 * length * documents // total)))
            if score > 0:
                scores.append((-score, doc_id))
        found += [(item_id, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:top], 1)]
    return sorted(found)


def some_texts(count, seed):
    pick = random.Random(seed)
    words = [f"{a}{b}" for a in ("Da", "é", "x1", "日", "Z") for b in ("k", "M", "ñ", "7", "")]
    between = [" ", " ", ", ", "\n", "-", "_", "\x7f", "\x00"]
    texts = ["".join(pick.choice(words) + pick.choice(between) for _ in range(pick.randint(0, 40))) for _ in range(count)]
    return [pick.choice(texts) if pick.random() < 0.2 else text for text in texts]


@pytest.fixture
def small_trees(monkeypatch):
    for name, value in (("TREE_CELLS", 500), ("LEAF", 4), ("GROUP_TERMS", 15), ("BLOCK_BYTES", 2000), ("RUN_BYTES", 50)):
        monkeypatch.setattr(lexical_search, name, value)


def search(spark, docs, items):
    docs = spark.createDataFrame([(*row, 1, "a", 2) for row in docs], "doc_id long, text string, rank int, term string, item long")
    items = spark.createDataFrame([(*row, 5) for row in items], "item_id long, text string, score long")
    return sorted(map(tuple, lexical_search.search_documents(docs, items).collect()))


def test_ranks_and_scores_match_the_definition(spark, small_trees):
    docs = list(enumerate([*some_texts(500, 1), None, "", " !? ", "k" * 300, "word " * 3000]))
    items = list(enumerate([*some_texts(60, 2), None, "", "?!", "unheard of", "word word"]))
    assert search(spark, docs, items) == ranked_by_definition(docs, items)


def test_equal_scores_go_by_doc_id_and_repeated_items_count_once(spark):
    docs = [(k, "the same words") for k in range(40, 0, -1)] + [(99, "others")]
    items = [(7, "same"), (7, "same")]
    found = search(spark, docs, items)
    assert [row[:3] for row in found] == [(7, k, k) for k in range(1, 11)]
    assert len({row[3] for row in found}) == 1


def test_empty_tables(spark):
    assert search(spark, [], [(1, "word")]) == search(spark, [(1, "word")], []) == search(spark, [(1, None)], [(1, "word")]) == []


def test_no_document_exceeds_the_bounds_of_its_balls():
    pick = np.random.default_rng(4)
    vectors = pick.integers(0, 10**6, (300, 40)).astype(np.float32) * (pick.random((300, 40)) < 0.3)
    vectors[100:200] = vectors[100]
    weights = pick.integers(0, 30_000, (20, 40)) * (pick.random((20, 40)) < 0.2)
    tree = lexical_search.BallTree(vectors)
    scores = weights @ vectors.astype(np.int64).T
    for ball, (low, high) in enumerate(tree.places):
        assert (scores[:, tree.order[low:high]].max(axis=1) <= tree.bounds(weights.astype(float))[:, ball]).all()
