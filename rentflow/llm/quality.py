"""Quality of texts from learned vectors of words and character n-grams."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentflow.llm.samples import fold, labelled_texts
from rentflow.llm.text_batches import WHITE_SPACE, byte_codes, scrambled, text_runs, utf8, word_runs

#: Rows that hold the vectors of hashed features, their length, and labelled texts to learn from.
CELLS, WIDTH, SAMPLE = 1 << 15, 8, 4000

#: Features are taken from so many bytes of text at once; they need some hundred times as much memory.
FEATURE_BYTES = 1 << 18

_CODES = byte_codes(WHITE_SPACE, fold=False)
_SHIFT = np.uint64(64 - CELLS.bit_length() + 1)
_AGAIN = np.uint64(0xA5A5A5A5A5A5A5A5)


def feature_runs(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Cells of all features of the texts, and the number of the text that each belongs to, some at a time.

    Features are words, and runs of two and three bytes. A word that repeats the one before it
    counts as one and the same feature, whatever the word.
    """
    last = None
    for words, text in word_runs(column, _CODES, FEATURE_BYTES):
        if len(words):
            again = np.concatenate([[(words[0], text[0]) == last], (words[1:] == words[:-1]) & (text[1:] == text[:-1])])
            last = words[-1], text[-1]
            yield (np.where(again, _AGAIN, words) >> _SHIFT).astype(np.int64), text
    data, bounds = utf8(column)
    for low in range(0, len(data), FEATURE_BYTES):
        wide = data[low : low + FEATURE_BYTES + 2].astype(np.uint64)
        text = np.repeat(np.arange(len(column)), np.diff(np.clip(bounds - low, 0, len(wide))))
        runs = wide
        for reach in (1, 2):
            runs = runs[:-1] << np.uint64(8) | wide[reach:]
            inside = np.flatnonzero(text[reach:][:FEATURE_BYTES] == text[:-reach][:FEATURE_BYTES])
            yield (scrambled(runs[inside] | np.uint64(reach << 32)) >> _SHIFT).astype(np.int64), text[inside]


class QualityModel:
    """A text is the mean of its features' vectors; a softmax over two classes stands behind."""

    def __init__(self, vectors: np.ndarray, classes: np.ndarray):
        self.vectors, self.classes = vectors, classes

    @classmethod
    def learn(cls, rows: list[tuple[int, np.ndarray, np.ndarray]], passes: int = 6, rate: float = 0.5) -> QualityModel:
        """Stochastic gradient descent over (label, cells, shares of the cells)."""
        random = np.random.default_rng(0)
        vectors = random.uniform(-1 / WIDTH, 1 / WIDTH, (CELLS, WIDTH))
        classes = np.zeros((WIDTH, 2))
        steps, step = passes * len(rows), 0
        for _ in range(passes):
            for k in random.permutation(len(rows)):
                label, cells, shares = rows[k]
                mean = shares @ vectors[cells]
                scores = mean @ classes
                error = np.exp(scores - scores.max())
                error /= error.sum()
                error[label] -= 1
                pace = rate * (1 - step / steps)
                back = classes @ error
                classes -= pace * np.outer(mean, error)
                # Shares are small; scaled to their root mean square, common and rare features both move.
                vectors[cells] -= pace * np.outer(shares / np.sqrt((shares**2).sum()), back)
                step += 1
        return cls(vectors, classes)

    def weights(self) -> np.ndarray:
        """What each cell adds to the odds of the better class: vectors and classes in one."""
        return self.vectors @ (self.classes[:, 1] - self.classes[:, 0])


def quality_scores(column: pa.Array, weights: np.ndarray) -> np.ndarray:
    """Chance of good quality per text; even odds for texts without features."""
    many, odds = np.zeros((2, len(column)))
    for cells, text in feature_runs(column):
        many += np.bincount(text, minlength=len(column))
        odds += np.bincount(text, weights=weights[cells], minlength=len(column))
    return 1 / (1 + np.exp(-np.clip(odds / np.maximum(many, 1), -50, 50)))


def _counts(batches):
    """Label, used cells and their counts, the latter as bytes of 32-bit numbers."""
    for part in text_runs(batches):
        rows = []
        for k in range(part.num_rows):
            counts = sum((np.bincount(cells, minlength=CELLS) for cells, _ in feature_runs(part.column("text").slice(k, 1))), np.zeros(CELLS, np.int64))
            used = np.flatnonzero(counts)
            rows.append((used.astype(np.int32).tobytes(), counts[used].astype(np.int32).tobytes()))
        cells, counts = zip(*rows)
        yield pa.record_batch({"label": part.column("label"), "cells": pa.array(cells, pa.binary()), "counts": pa.array(counts, pa.binary())})


def learn_quality(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> QualityModel:
    """Learn from at most sample documents of docs whose quality labels has as 0 or 1."""
    texts = labelled_texts(docs, labels, "quality", sample).select("label", "text")
    rows = texts.mapInArrow(_counts, "label int, cells binary, counts binary").collect()
    known = []
    for row in rows:
        if row["cells"]:
            counts = np.frombuffer(row["counts"], np.int32)
            known.append((row["label"], np.frombuffer(row["cells"], np.int32), counts / counts.sum()))
    return QualityModel.learn(sorted(known, key=lambda r: (r[0], r[1].tobytes(), r[2].tobytes())))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Score every whole text: doc_id and score, the chance that it is good.

    docs has doc_id and text; other columns are ignored. One row per row of docs. Null and empty
    texts, and all texts if nothing was learned, score 0.5.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model.weights())

    def run(batches):
        for part in text_runs(batches):
            yield pa.record_batch({"doc_id": part.column("doc_id"), "score": pa.array(quality_scores(part.column("text"), shared.value))})

    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return docs.mapInArrow(run, "doc_id long, score double")


def good_documents(docs: DataFrame, model: QualityModel, least: float = 0.5) -> DataFrame:
    """The documents, with all their columns, that score least or more."""
    shared = docs.sparkSession.sparkContext.broadcast(model.weights())

    def run(batches):
        for part in text_runs(batches):
            yield part.filter(pa.array(quality_scores(part.column("text"), shared.value) >= least))

    return docs.mapInArrow(run, docs.schema)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of the documents, learned from the labels of two thirds of them."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    model = learn_quality(docs, labels.where(fold(3) != 1))
    scored = score_quality(docs, model)
    return scored.select("doc_id", (fold(3) == 1).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
