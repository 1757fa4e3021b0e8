"""Ranked lexical search: the documents that share the most telling terms with each item, exactly.

A document is a sparse vector of what each term counts for in it, an item one of how rare its terms
are, and a score is their inner product. Each task puts its documents into ball trees and searches
them for all items.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rentflow.llm.storage import stored
from rentflow.llm.text_batches import RUN_BYTES, byte_codes, text_runs, word_runs

#: Documents returned for each item.
TOP = 10

#: Bytes of item texts whose terms are looked for in one pass over the documents, and terms of the items searched together.
BLOCK_BYTES, GROUP_TERMS = 8 << 20, 4096

#: Numbers in the matrix of the documents that make one tree, and documents in a leaf.
TREE_CELLS, LEAF = 1 << 23, 16

#: Terms that share a radius: a ball is as wide as its documents differ in these terms together. Numbers in a sketch.
RADIUS_TERMS, SKETCH = 2, 16

#: Parts in which an item's best documents of all tasks are compared before the last comparison.
PARTS = 64

# Letters, digits and all characters beyond ASCII make up terms; only A-Z are taken as a-z.
_BETWEEN = bytes(b for b in range(128) if not chr(b).isalnum())
_CODES = byte_codes(_BETWEEN)


def terms_of(text: str) -> np.ndarray:
    """Hashes of a text's terms, repeats included."""
    return np.concatenate([np.zeros(0, np.uint64), *(hashes for hashes, _ in word_runs(pa.array([text]), _CODES, RUN_BYTES))])


def term_vectors(docs: DataFrame, terms: np.ndarray) -> DataFrame:
    """How often each document has each of these terms: doc_id, length, terms and counts.

    terms holds the hashes looked for in ascending order. The column terms gives places in it, length
    counts all terms of the text.
    """

    def run(batches):
        for part in text_runs(batches):
            lengths, pairs = np.zeros(part.num_rows, np.int64), []
            for hashes, text in word_runs(part.column("text"), _CODES, RUN_BYTES):
                lengths += np.bincount(text, minlength=part.num_rows)
                place = np.minimum(np.searchsorted(terms, hashes), len(terms) - 1)
                known = terms[place] == hashes
                pairs.append(text[known] * len(terms) + place[known])
            pairs, counts = np.unique(np.concatenate([np.zeros(0, np.int64), *pairs]), return_counts=True)
            bounds = pa.array(np.searchsorted(pairs, np.arange(part.num_rows + 1) * len(terms)).astype(np.int32))
            yield pa.record_batch(
                {
                    "doc_id": part.column("doc_id"),
                    "length": pa.array(lengths),
                    "terms": pa.ListArray.from_arrays(bounds, pa.array((pairs % len(terms)).astype(np.int32))),
                    "counts": pa.ListArray.from_arrays(bounds, pa.array(counts.astype(np.int32))),
                }
            )

    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return docs.mapInArrow(run, "doc_id long, length long, terms array<int>, counts array<int>")


def _set_lengths(vectors: np.ndarray) -> np.ndarray:
    """Length of each vector within every set of terms. A set's terms lie equally far apart."""
    squares = vectors**2
    sets = vectors.shape[1] // RADIUS_TERMS
    return np.sqrt(sum(squares[:, k * sets : (k + 1) * sets] for k in range(RADIUS_TERMS)))


class BallTree:
    """Documents in balls within balls, each with the centre of its vectors and radii around it.

    No document of a ball scores higher than the centre does plus, for each set of terms, its radius
    times the length of the item's vector there. Radii are rounded up by more than the rounding of
    their computation, so a bound is never too low.
    """

    def __init__(self, vectors: np.ndarray):
        """vectors has a row for each document and a multiple of RADIUS_TERMS columns of whole numbers below 2**24."""
        # Short sketches, which keep distances roughly, are enough to tell which documents belong together.
        sketch = vectors @ np.random.default_rng(0).standard_normal((vectors.shape[1], SKETCH)).astype(np.float32)
        self.order = np.arange(len(vectors))
        self.places: list[tuple[int, int]] = [(0, len(vectors))]
        self.children: list[int] = []  # the number of the first of two balls, or 0 for a leaf
        for low, high in self.places:  # grows meanwhile
            if high - low <= LEAF:
                self.children.append(0)
                continue
            self.children.append(len(self.places))
            rows = sketch[self.order[low:high]]
            one = rows[((rows - rows.mean(axis=0)) ** 2).sum(axis=1).argmax()]
            other = rows[((rows - one) ** 2).sum(axis=1).argmax()]
            half = (high - low) // 2
            self.order[low:high] = self.order[low:high][np.argpartition(rows @ (one - other), half)]
            self.places += [(low, low + half), (low + half, high)]
        self.centres = np.zeros((len(self.places), vectors.shape[1]), np.float32)
        self.radii = np.zeros((len(self.places), vectors.shape[1] // RADIUS_TERMS), np.float32)
        for ball in reversed(range(len(self.places))):
            low, high = self.places[ball]
            if self.children[ball]:
                parts = slice(self.children[ball], self.children[ball] + 2)
                inner, widths = self.centres[parts], self.radii[parts]
            else:
                inner, widths = vectors[self.order[low:high]], 0
            self.centres[ball] = inner.mean(axis=0)
            self.radii[ball] = (_set_lengths(inner - self.centres[ball]) + widths).max(axis=0) * np.float32(1 + 1e-5) + 1

    def bounds(self, weights: np.ndarray) -> np.ndarray:
        """For each row of item weights and each ball, a score that no document in it exceeds."""
        return (weights @ self.centres.T.astype(np.float64) + _set_lengths(weights) @ self.radii.T.astype(np.float64)) * (1 + 1e-9) + 1


class ItemGroup:
    """Items that are searched together: their terms, and for each its weights."""

    def __init__(self, items: list[tuple[int, np.ndarray, np.ndarray]]):
        """items: number, places of the terms in the vocabulary, and weight times repeats of each."""
        self.numbers = [number for number, _, _ in items]
        self.terms = np.unique(np.concatenate([terms for _, terms, _ in items]))
        self.width = -(-len(self.terms) // RADIUS_TERMS) * RADIUS_TERMS
        self.items = [(np.searchsorted(self.terms, terms), weights) for _, terms, weights in items]
        self.weights = np.zeros((len(items), self.width))
        for row, (columns, weights) in zip(self.weights, self.items):
            row[columns] = weights
        self.best: list[list[tuple[int, int]]] = [[] for _ in items]  # heaps of score and -doc_id

    def search(self, doc_ids: np.ndarray, rows: np.ndarray, terms: np.ndarray, impacts: np.ndarray, top: int) -> None:
        """Compare documents with the best so far: row, term and impact of what their vectors hold."""
        column = np.minimum(np.searchsorted(self.terms, terms), len(self.terms) - 1)
        used = self.terms[column] == terms
        vectors = np.zeros((len(doc_ids), self.width), np.float32)
        vectors[rows[used], column[used]] = impacts[used]
        tree = BallTree(vectors)
        for (columns, weights), best, bounds in zip(self.items, self.best, tree.bounds(self.weights).tolist()):
            least = best[0][0] if len(best) == top else 1
            balls = [(-bounds[0], 0)]
            while balls and -balls[0][0] >= least:
                ball = heapq.heappop(balls)[1]
                if tree.children[ball]:
                    for child in (tree.children[ball], tree.children[ball] + 1):
                        if bounds[child] >= least:
                            heapq.heappush(balls, (-bounds[child], child))
                    continue
                low, high = tree.places[ball]
                leaf = tree.order[low:high]
                scores = vectors[leaf[:, None], columns].astype(np.int64) @ weights
                for k in np.flatnonzero(scores >= least).tolist():
                    found = (int(scores[k]), -int(doc_ids[leaf[k]]))
                    if len(best) < top:
                        heapq.heappush(best, found)
                    else:
                        heapq.heappushpop(best, found)
                least = best[0][0] if len(best) == top else 1


def impacts(counts: np.ndarray, lengths: np.ndarray, documents: int, total: int) -> np.ndarray:
    """What a term that a document has so often counts for there; less in long documents, and never 1,000,000."""
    norms = np.array([25 + 75 * length * documents // total for length in lengths.tolist()], np.int64)
    return 1_000_000_000 * counts // (1000 * counts + 8 * norms)


def rarity(documents: int, having: int) -> int:
    """The weight of a term that so many of the documents have."""
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * having + 1)))


def _groups(items: list[tuple[int, dict[int, int]]], weights: dict[int, int]) -> Iterator[list]:
    """Items with weighted terms, in groups with about GROUP_TERMS different terms."""
    group, seen = [], set()
    for number, counts in items:
        if seen and len(seen | counts.keys()) > GROUP_TERMS:
            yield group
            group, seen = [], set()
        seen |= counts.keys()
        terms = sorted(counts)
        group.append((number, np.array(terms), np.array([counts[t] * weights[t] for t in terms], np.int64)))
    if group:
        yield group


def _best(docs: DataFrame, items: list[tuple[int, dict[int, int]]], terms: np.ndarray, top: int) -> DataFrame:
    """The best documents of every task for each numbered item: item, doc_id and score."""
    vectors = stored(term_vectors(docs, terms))
    documents, total = vectors.where("length > 0").agg(F.count("*"), F.sum("length")).first()
    having = dict(vectors.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
    weights = {term: rarity(documents, having.get(term, 0)) for term in range(len(terms))}
    shared = docs.sparkSession.sparkContext.broadcast(list(_groups(items, weights)))

    def run(batches):
        groups = [ItemGroup(group) for group in shared.value]
        rows_at_once = max(LEAF, TREE_CELLS // max(group.width for group in groups))
        for batch in batches:
            for start in range(0, batch.num_rows, rows_at_once):
                part = batch.slice(start, rows_at_once)
                found, counts = part.column("terms"), part.column("counts").flatten().to_numpy().astype(np.int64)
                row = np.repeat(np.arange(part.num_rows), np.diff(found.offsets.to_numpy()))
                values = impacts(counts, part.column("length").to_numpy()[row], documents, total)
                for group in groups:
                    group.search(part.column("doc_id").to_numpy(), row, found.flatten().to_numpy(), values, top)
        rows = [(number, -doc, score) for group in groups for number, best in zip(group.numbers, group.best) for score, doc in best]
        if rows:
            item, doc_id, score = zip(*rows)
            yield pa.record_batch({"item": pa.array(item, pa.int64()), "doc_id": pa.array(doc_id, pa.int64()), "score": pa.array(score, pa.int64())})

    having_terms = vectors.where((F.size("terms") > 0) & F.col("doc_id").isNotNull())
    return having_terms.mapInArrow(run, "item long, doc_id long, score long")


def search_documents(docs: DataFrame, items: DataFrame, top: int = TOP) -> DataFrame:
    """The top documents for each item: item_id, rank, doc_id and score, the highest scores first.

    docs has doc_id and text, items has item_id and text; other columns are ignored. Terms are runs
    of letters, digits and characters beyond ASCII, A-Z taken as a-z. A score adds up, for each term
    of the item, how rare it is times what it counts for in the document; all but the rarity is
    computed in whole numbers. Equal scores rank by doc_id. Only scores above 0 are returned, so
    null and empty texts are neither found nor find anything. Repeated rows of items count once,
    repeated rows of docs each for themselves; rows without a doc_id are not returned, but count.
    """
    spark = docs.sparkSession
    items = items.select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("string").alias("text")).where("text is not null").distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ranked = spark.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    for number in range(size // BLOCK_BYTES + 1 if size else 0):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(size // BLOCK_BYTES + 1)) == number).collect()
        found = [terms_of(row["text"]) for row in rows]
        terms = np.unique(np.concatenate([np.zeros(0, np.uint64), *found]))
        if not len(terms):
            continue
        counted = [(k, dict(Counter(np.searchsorted(terms, own).tolist()))) for k, own in enumerate(found) if len(own)]
        best = _best(docs, counted, terms, top)
        order = [F.col("score").desc(), F.col("doc_id")]
        # Every task may name its best, so they are compared in parts first.
        part = Window.partitionBy("item", F.pmod(F.xxhash64("doc_id"), F.lit(PARTS))).orderBy(*order)
        best = best.withColumn("rank", F.row_number().over(part)).where(F.col("rank") <= top)
        best = best.withColumn("rank", F.row_number().over(Window.partitionBy("item").orderBy(*order))).where(F.col("rank") <= top)
        names = spark.createDataFrame([(k, row["item_id"]) for k, row in enumerate(rows)], "item long, item_id long")
        ranked = ranked.unionByName(best.join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score"))
    return ranked


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return search_documents(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
