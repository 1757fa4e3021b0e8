"""Token counts of texts, as the tokenizer libraries give them."""

from __future__ import annotations

import os
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentflow.llm.text_batches import text_runs
from rentflow.llm.token_ids import TokenIds
from rentflow.llm.workers import send_package


#: Texts are counted in runs of this many bytes; the larger, the more of their words are encoded once.
RUN_BYTES = 4 << 20


class TokenCounter:
    """Counts tokens without the begin, end and other special tokens that a model adds.

    With a plain byte-level vocabulary, texts are split at spaces, which is safe there, and each
    distinct word of a batch is encoded once. Other texts are encoded whole by their library.
    """

    def __init__(self, vocabulary: str):
        self.words = None
        if vocabulary.endswith(".model"):
            from sentencepiece import SentencePieceProcessor

            model = SentencePieceProcessor(model_file=vocabulary)
            self.lengths = lambda texts: [len(ids) for ids in model.encode(texts, num_threads=1)]
            return
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(vocabulary)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self.lengths = lambda texts: [len(e) for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        try:
            self.words = TokenIds(vocabulary)
        except ValueError:
            pass  # no plain byte-level vocabulary

    def counts(self, texts: pa.Array) -> np.ndarray:
        """Tokens of each text; texts holds no nulls."""
        return np.diff(self.words.encode(texts)[1]) if self.words else np.array(self.lengths(texts.to_pylist()), np.int64)


@cache
def _counter(vocabulary: str) -> TokenCounter:
    return TokenCounter(vocabulary)


def count_tokens(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Tokens of every whole text: doc_id, n_bytes (UTF-8) and n_tokens.

    vocabulary is a tokenizer's .json file or a SentencePiece .model file that every executor can
    open. Special strings inside texts count as the library's default has it. docs has doc_id and
    text; other columns are ignored. One row per row of docs; null and empty texts have 0 tokens.
    Only lengths leave the batches, which are cut by bytes, not rows.
    """
    send_package(docs.sparkSession)

    def run(batches):
        counter = _counter(vocabulary)
        for part in text_runs(batches, run_bytes=RUN_BYTES):
            texts = pc.fill_null(part.column("text"), "")
            yield pa.record_batch({"doc_id": part.column("doc_id"), "n_bytes": pc.binary_length(texts).cast(pa.int64()), "n_tokens": pa.array(counter.counts(texts))})

    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return docs.mapInArrow(run, "doc_id long, n_bytes long, n_tokens long")


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it is too long for a context of 512 tokens."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    counted = count_tokens(spark.read.parquet(f"{folder}/documents.parquet"), vocabulary)
    return counted.withColumn("over_limit", F.col("n_tokens") > 512)
