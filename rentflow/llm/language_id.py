"""Tell the language of texts from their character n-grams."""

from __future__ import annotations

import sys
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentflow.llm.samples import fold
from rentflow.llm.text_batches import scrambled, text_runs
from rentflow.llm.workers import send_package

#: Cells that n-grams of 1 to 3 letters are hashed into, and texts to learn from over all languages.
CELLS, SAMPLE = 1 << 14, 3000
UNKNOWN = "und"


@cache
def _letters() -> np.ndarray:
    """Code points as lower-case letters; all that is no letter becomes a space."""
    table = np.full(sys.maxunicode + 1, 32, np.uint32)
    for point in range(len(table)):
        char = chr(point)
        if char.isalpha():
            low = char.lower()
            table[point] = ord(low) if len(low) == 1 else point
    return table


def gram_cells(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The cells of a text's n-grams and how often each is hit; nothing for a text without letters."""
    points = _letters()[np.frombuffer(text.encode("utf-32-le"), np.uint32)]
    if not (points != 32).any():
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    points = np.concatenate([[32], points, [32]]).astype(np.uint64)
    points = points[np.concatenate([[True], (points[1:] != 32) | (points[:-1] != 32)])]
    pairs = points[:-1] << np.uint64(21) | points[1:]
    grams = np.concatenate([points, pairs | np.uint64(1 << 42), pairs[:-1] << np.uint64(21) | points[2:] | np.uint64(1 << 63)])
    counts = np.bincount(scrambled(grams) >> np.uint64(64 - CELLS.bit_length() + 1), minlength=CELLS)
    cells = np.flatnonzero(counts)
    return cells, counts[cells]


class LanguageModel:
    """Sparse multinomial logistic regression on TF-IDF weights, with calibrated chances."""

    def __init__(self, languages: list[str], rarity: np.ndarray):
        self.languages, self.rarity = languages, rarity
        self.weights, self.temperature = np.zeros((CELLS, len(languages))), 1.0

    def features(self, cells: np.ndarray, counts: np.ndarray) -> np.ndarray:
        values = (1 + np.log(counts)) * self.rarity[cells]
        return values / (np.sqrt((values**2).sum()) or 1)

    def chances(self, cells: np.ndarray, values: np.ndarray) -> np.ndarray:
        scores = values @ self.weights[cells] / self.temperature
        chances = np.exp(scores - scores.max())
        return chances / chances.sum()

    def learn(self, rows: list[tuple[int, np.ndarray, np.ndarray]], passes: int = 3, rate=0.5, slack=1.0, lasso=0.02, ridge=0.05) -> None:
        """Follow the regularised leader: each weight is the best answer to all gradients so far.

        lasso keeps weights with little evidence at exactly 0, ridge keeps the others small. Every
        fifth row is left out and sets the temperature afterwards.
        """
        rows = [(language, cells, self.features(cells, counts)) for language, cells, counts in rows]
        learned, held = [r for k, r in enumerate(rows) if k % 5], rows[::5]
        pull, spread = np.zeros_like(self.weights), np.zeros_like(self.weights)
        for _ in range(passes):
            for language, cells, values in learned:
                z, n = pull[cells], spread[cells]
                root = np.sqrt(n)
                weights = np.where(np.abs(z) > lasso, (np.sign(z) * lasso - z) / ((slack + root) / rate + ridge), 0)
                scores = values @ weights
                error = np.exp(scores - scores.max())
                error /= error.sum()
                error[language] -= 1
                slopes = values[:, None] * error
                pull[cells] = z + slopes - (np.sqrt(n + slopes**2) - root) / rate * weights
                spread[cells] = n + slopes**2
        self.weights = np.where(np.abs(pull) > lasso, (np.sign(pull) * lasso - pull) / ((slack + np.sqrt(spread)) / rate + ridge), 0)
        if held:
            self.temperature = min(np.geomspace(0.05, 5, 60), key=lambda t: self._surprise(held, t))

    def _surprise(self, rows, temperature: float) -> float:
        self.temperature = temperature
        return -sum(np.log(self.chances(cells, values)[language] + 1e-12) for language, cells, values in rows)


def _gram_rows(batches):
    """Language, used cells and their counts, the latter as bytes of 32-bit numbers."""
    for part in text_runs(batches):
        grams = [gram_cells(text or "") for text in part.column("text").to_pylist()]
        cells, counts = ([values.astype(np.int32).tobytes() for values in kind] for kind in zip(*grams))
        yield pa.record_batch({"lang": part.column("lang"), "cells": pa.array(cells, pa.binary()), "counts": pa.array(counts, pa.binary())})


def _presence(batches):
    """In how many of a task's texts each cell is hit; the last cell counts the texts."""
    seen = np.zeros(CELLS + 1, np.int64)
    for part in text_runs(batches):
        for text in part.column("text").to_pylist():
            seen[gram_cells(text or "")[0]] += 1
            seen[CELLS] += 1
    yield pa.record_batch({"cell": pa.array(np.arange(CELLS + 1), pa.int32()), "texts": pa.array(seen)})


def learn_languages(docs: DataFrame, sample: int = SAMPLE) -> LanguageModel:
    """Learn from docs with text and lang. Rarity counts all texts, weights a sample of each language."""
    send_package(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.col("lang").cast("string").alias("lang")).where("lang is not null")
    languages = sorted(row["lang"] for row in docs.select("lang").distinct().collect())
    seen = docs.select("text").mapInArrow(_presence, "cell int, texts long").groupBy("cell").agg(F.sum("texts").alias("texts")).collect()
    texts = np.zeros(CELLS + 1)
    for row in seen:
        texts[row["cell"]] = row["texts"]
    model = LanguageModel(languages, np.log((1 + texts[CELLS]) / (1 + texts[:CELLS])) + 1)
    if not languages:
        return model
    # Equal shares for all languages, drawn by hash. No language is ever gathered in one place.
    share = max(20, sample // len(languages))
    counts = docs.groupBy("lang").count().select("lang", (2 * F.lit(share) / F.col("count")).alias("part"))
    drawn = docs.select("doc_id", "lang").join(F.broadcast(counts), "lang")
    drawn = drawn.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < F.col("part") * 1_000_000).select("doc_id").limit(4 * sample)
    rows = docs.join(F.broadcast(drawn), "doc_id").select("lang", "text").mapInArrow(_gram_rows, "lang string, cells binary, counts binary")
    number = {language: k for k, language in enumerate(languages)}
    known = [(number[r["lang"]], np.frombuffer(r["cells"], np.int32), np.frombuffer(r["counts"], np.int32)) for r in rows.collect() if r["cells"]]
    order = np.random.default_rng(0).permutation(len(known))
    model.learn([known[k] for k in order])
    return model


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The likeliest language of every whole text: doc_id, lang_pred and score, its calibrated chance.

    docs has doc_id and text; other columns are ignored. Null and empty texts and texts without
    letters are und with score 0, and so is every text if there was no language to learn.
    """
    send_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        model = shared.value
        for part in text_runs(batches):
            found = []
            for text in part.column("text").to_pylist():
                cells, counts = gram_cells(text or "")
                if len(cells) and model.languages:
                    chances = model.chances(cells, model.features(cells, counts))
                    found.append((model.languages[int(chances.argmax())], float(chances.max())))
                else:
                    found.append((UNKNOWN, 0.0))
            yield pa.record_batch({"doc_id": part.column("doc_id"), "lang_pred": [f[0] for f in found], "score": [f[1] for f in found]})

    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return docs.mapInArrow(run, "doc_id long, lang_pred string, score double")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Languages of the documents, learned from four fifths of them."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    model = learn_languages(docs.where(fold(5) != 0))
    return identify_languages(docs, model).select("doc_id", (fold(5) == 0).alias("held_out"), "lang_pred", "score")
