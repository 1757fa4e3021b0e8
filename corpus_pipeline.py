"""Prepare documents for training: choose, deduplicate, decontaminate, redact and encode them.

STAGES names the steps in order. Each takes the session, the documents that the step before kept,
and the folder with the tables labels and benchmark. All but the last return documents with the
columns they came with; the last returns them as piece ids.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentflow.llm.decontamination import without_items
from rentflow.llm.ngram_join import without_near_duplicates
from rentflow.llm.piece_codec import encode_pieces
from rentflow.llm.quality import good_documents, learn_quality
from rentflow.llm.secret_scan import redact_secrets
from rentflow.llm.storage import stored


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    return good_documents(docs, learn_quality(docs, spark.read.parquet(f"{folder}/labels.parquet")))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of documents that share most of their five-word shingles, keep the first."""
    return without_near_duplicates(docs)


def drop_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that contain benchmark items."""
    return without_items(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def redact(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace credentials in texts by a mark."""
    return redact_secrets(docs)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Turn texts into piece ids: doc_id, n_pieces, restored and pieces."""
    encoded = encode_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return encoded.select("doc_id", F.size("pieces").cast("long").alias("n_pieces"), "restored", "pieces")


STAGES = [
    ("quality", keep_good),
    ("near_duplicates", keep_one_of_each),
    ("decontamination", drop_leaks),
    ("secrets", redact),
    ("pieces", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Take the folder's documents through all stages, each written before the next one reads it."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stage(spark, docs, folder)
        if name != STAGES[-1][0]:
            docs = stored(docs)
    return docs
