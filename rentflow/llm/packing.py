"""Packing of documents into training sequences of one length by vector best-fit."""

from __future__ import annotations

import os
from bisect import bisect_left, insort

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rentflow.llm.storage import stored
from rentflow.llm.text_batches import text_runs
from rentflow.llm.token_ids import token_ids
from rentflow.llm.workers import send_package

#: Tokens of a sequence, and the id that ends each document.
WINDOW, END = 2048, 0

#: What one task packs: tokens and pieces. Each task leaves one or two sequences partly empty.
TASK_TOKENS, TASK_PIECES = 1 << 27, 1 << 20

#: Texts are encoded in runs of this many bytes; the larger, the more of their words are encoded once.
RUN_BYTES = 16 << 20

#: What the room left in a sequence counts for when sequences are compared: tokens, documents, attention cost.
WEIGHTS = (1.0, 0.001, 0.001)


def cut(ids: np.ndarray, bounds: np.ndarray, window: int, end: int) -> dict[str, np.ndarray | pa.Array]:
    """Pieces of documents whose ids lie in a row: document (its number), piece, start, length and ids.

    Each document gets the id end behind it. One that is longer than window is cut from its end, so
    that only its first piece may be shorter.
    """
    sizes = np.diff(bounds) + 1
    whole = np.full(len(ids) + len(sizes), end, np.uint32)
    whole[np.arange(len(ids)) + np.repeat(np.arange(len(sizes)), sizes - 1)] = ids
    many = -(-sizes // window)
    document = np.repeat(np.arange(len(sizes)), many)
    piece = np.arange(len(document)) - np.repeat(np.cumsum(many) - many, many)
    first = sizes - (many - 1) * window
    start = np.where(piece > 0, first[document] + (piece - 1) * window, 0)
    length = np.where(piece > 0, window, first[document])
    ends = 4 * np.concatenate([[0], np.cumsum(length)])
    packed = pa.Array.from_buffers(pa.large_binary(), len(length), [None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(whole)])
    return {"document": document, "piece": piece, "start": start, "length": length, "ids": packed}


def token_pieces(docs: DataFrame, vocabulary: str, window: int = WINDOW, end: int = END) -> DataFrame:
    """Documents as pieces of at most window tokens: doc_id, piece, start, length and ids.

    ids holds little-endian 32-bit ids, those of the whole text and then end. piece counts from 0,
    start is the number of ids before the piece. docs has doc_id and text; other columns are ignored.
    Null and empty texts are one piece that holds only end. Repeated rows each give their pieces.
    """
    send_package(docs.sparkSession)

    def run(batches):
        encoder = token_ids(vocabulary)
        for part in text_runs(batches, run_bytes=RUN_BYTES):
            pieces = cut(*encoder.encode(part.column("text")), window, end)
            doc_id = part.column("doc_id").take(pa.array(pieces.pop("document")))
            ids = pieces.pop("ids").cast(pa.binary())
            yield pa.record_batch({"doc_id": doc_id, **{name: pa.array(values, pa.int64()) for name, values in pieces.items()}, "ids": ids})

    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return docs.mapInArrow(run, "doc_id long, piece long, start long, length long, ids binary")


class Sequences:
    """Open sequences, found by the room that they have left.

    A sequence has room for window tokens, for so many documents, and for so much attention cost,
    which is the sum of the squared lengths. A piece goes where, of all sequences that can take it,
    the weighted norm of the room left after it is least.
    """

    def __init__(self, window: int, documents: int, attention: int):
        self.window, self.documents, self.attention = window, documents, attention
        # Sequences with equal room are alike: room in tokens -> other room -> their numbers.
        self.room: dict[int, dict[tuple[int, int], list[int]]] = {}
        self.tokens: list[int] = []  # the keys of room in order
        self.count = 0

    def place(self, length: int) -> tuple[int, int]:
        """The number of the sequence that takes a piece, and the piece's place in it."""
        cost, best, least = length * length, None, float("inf")
        by_tokens, by_documents, by_attention = (w / m**2 for w, m in zip(WEIGHTS, (self.window, self.documents, self.attention)))
        for k in range(bisect_left(self.tokens, length), len(self.tokens)):
            tokens = self.tokens[k]
            norm = by_tokens * (tokens - length) ** 2
            if norm >= least:
                break  # from here on the tokens left alone are worse
            for documents, attention in self.room[tokens]:
                if attention >= cost:
                    whole = norm + by_documents * (documents - 1) ** 2 + by_attention * (attention - cost) ** 2
                    if whole < least:
                        best, least = (tokens, documents, attention), whole
        if best is None:
            number, tokens, documents, attention = self.count, self.window, self.documents, self.attention
            self.count += 1
        else:
            tokens, documents, attention = best
            alike = self.room[tokens]
            number = alike[documents, attention].pop()
            if not alike[documents, attention]:
                del alike[documents, attention]
                if not alike:
                    del self.room[tokens]
                    del self.tokens[bisect_left(self.tokens, tokens)]
        left = tokens - length
        if left and documents > 1:
            if left not in self.room:
                self.room[left] = {}
                insort(self.tokens, left)
            self.room[left].setdefault((documents - 1, attention - cost), []).append(number)
        return number, self.window - tokens


def pack(pieces: DataFrame, window: int = WINDOW, documents: int | None = None, attention: int | None = None) -> DataFrame:
    """Put pieces into as few sequences as best-fit finds: the columns of pieces, sequence_id and offset.

    pieces has a column length, from 1 to window. A sequence takes at most window tokens, documents
    pieces and attention as the sum of squared lengths; None sets no further limit. A single piece
    may exceed attention; it then stands alone. offset is the piece's place in its sequence, without
    gaps from 0. Pieces are dealt out evenly, long ones are placed first.
    """
    taken = {name.lower() for name in pieces.columns} & {"sequence_id", "offset"}
    if taken:
        raise ValueError(f"pieces already has {sorted(taken)}")
    pieces = stored(pieces)
    total = pieces.agg(F.sum("length"), F.count("*")).first()
    tasks = 1 + max((total[0] or 0) // TASK_TOKENS, total[1] // TASK_PIECES)
    documents, attention = documents or window, attention or window**2
    schema = T.StructType([*pieces.schema.fields, T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())])

    def run(batches):
        batches = list(batches)
        if not batches:
            return
        table = pa.Table.from_batches(batches)
        lengths = table.column("length").to_numpy()
        order = np.argsort(-lengths, kind="stable")
        sequences = Sequences(window, documents, attention)
        number, offset = np.zeros((2, len(lengths)), np.int64)
        for k, length in zip(order.tolist(), lengths[order].tolist()):
            number[k], offset[k] = sequences.place(length)
        number += TaskContext.get().partitionId() << 32
        yield from table.append_column("sequence_id", pa.array(number)).append_column("offset", pa.array(offset)).to_batches()

    # Without a key no task gets more than its share, and Spark deals the stored rows alike when a task runs again.
    return pieces.repartition(tasks).mapInArrow(run, schema)


def sequence_ids(packed: DataFrame) -> DataFrame:
    """The packed sequences themselves: sequence_id and ids, those of its pieces in a row.

    packed is the result of pack with the column ids of token_pieces.
    """
    parts = packed.groupBy("sequence_id").agg(F.array_sort(F.collect_list(F.struct("offset", "ids"))).alias("parts"))
    return parts.select("sequence_id", F.aggregate("parts", F.lit(b""), lambda ids, part: F.concat(ids, part["ids"])).alias("ids"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every piece of every document with its place in a sequence of 2048 tokens, and a checksum of its ids."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces = token_pieces(spark.read.parquet(f"{folder}/documents.parquet"), vocabulary)
    return pack(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))
