"""Bounded samples of labelled documents to learn from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(folds: int) -> Column:
    """A document's fold, from its doc_id alone."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(folds))


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, rows: int) -> DataFrame:
    """At most rows documents with a label of 0 or 1: doc_id, text and label, the same on every run.

    labels has doc_id and the named column. Only its few columns are sorted; the sample is small
    enough to be sent to every executor, where it picks its texts.
    """
    chosen = (
        labels.select(F.col("doc_id").cast("long").alias("doc_id"), F.col(label).cast("int").alias("label"))
        .where("doc_id is not null and label in (0, 1)")
        .orderBy(F.xxhash64("doc_id"), "doc_id", "label")
        .limit(rows)
    )
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return docs.join(F.broadcast(chosen), "doc_id")
