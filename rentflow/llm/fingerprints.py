"""Fingerprints of texts from prefix hashes."""

from __future__ import annotations

import hashlib
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentflow.llm.storage import stored
from rentflow.llm.text_batches import scrambled, text_runs
from rentflow.llm.workers import send_package

#: Code points in a span, and the number of slots that the spans of a text compete for.
SPAN, SLOTS = 12, 128
#: Bytes of documents that lie next to each other in one partition, and the most partitions; beyond them, each holds more.
RANGE_BYTES, MOST_RANGES = 6 << 20, 100_000

_FIELDS = ((2147483647, 911382323), (2147483629, 972663749))  # two primes, each with a base
_PAIRS = np.frombuffer("".join([f"{value:02x}" for value in range(256)] + ["--"]).encode(), np.uint16)
_LOWEST = -(1 << 63)


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.int64)


@cache
def _powers(field: int, size: int, inverse: bool) -> np.ndarray:
    prime, base = _FIELDS[field]
    powers = np.ones(1, np.int64)
    step = pow(base, -1, prime) if inverse else base
    while len(powers) < size:
        powers = np.concatenate([powers, powers * step % prime])
        step = step * step % prime
    return powers


class PrefixHashes:
    """Sums over all beginnings of a text, from which the hash of any span follows at once."""

    def __init__(self, points: np.ndarray):
        self.points, self._sums = points, {}

    def sums(self, field: int) -> np.ndarray:
        if field not in self._sums:
            prime, size = _FIELDS[field][0], len(self.points)
            terms = (self.points + 1) * _powers(field, 1 << size.bit_length(), False)[:size] % prime
            self._sums[field] = np.concatenate([[0], np.cumsum(terms) % prime])
        return self._sums[field]

    def spans(self, starts: np.ndarray, length: int, field: int = 0) -> np.ndarray:
        """Hashes of the spans of one length that begin at starts."""
        prime, sums = _FIELDS[field][0], self.sums(field)
        back = _powers(field, 1 << len(self.points).bit_length(), True)
        return (sums[starts + length] - sums[starts]) % prime * back[starts] % prime

    def common(self, other: PrefixHashes, at: int = 0, other_at: int = 0) -> int:
        """How far this text from at and the other from other_at are the same, by binary search."""
        low, high = 0, min(len(self.points) - at, len(other.points) - other_at)
        while low < high:
            middle = (low + high + 1) // 2
            mine, theirs = np.array([at]), np.array([other_at])
            if all(self.spans(mine, middle, f)[0] == other.spans(theirs, middle, f)[0] for f in (0, 1)):
                low = middle
            else:
                high = middle - 1
        return low


def fingerprint(hashes: PrefixHashes) -> str:
    """Two characters per slot: of the spans that fall into it, the one with the least hash.

    Equal texts have equal fingerprints. A text shorter than a span counts as one span.
    """
    size = len(hashes.points)
    slots = np.full(SLOTS, 256, np.int64)
    if size:
        length = min(SPAN, size)
        mixed = scrambled(hashes.spans(np.arange(size - length + 1), length).astype(np.uint64) + np.uint64(1))
        least = np.full(SLOTS, np.iinfo(np.uint64).max)
        slot = (mixed >> np.uint64(57)).astype(np.int64)
        np.minimum.at(least, slot, mixed)
        slots[slot] = (least[slot] & np.uint64(255)).astype(np.int64)
    return _PAIRS[slots].tobytes().decode()


def likeness(one: str, other: str) -> float:
    """Share of the spans of two texts that they have in common, as their fingerprints tell it."""
    a, b = np.frombuffer(one.encode(), np.uint16), np.frombuffer(other.encode(), np.uint16)
    used = (a != _PAIRS[256]) | (b != _PAIRS[256])
    if not used.any():
        return 1.0
    same = float((a == b)[used].mean())
    return 2 * same / (1 + same)


def _first_ids(docs: DataFrame) -> np.ndarray:
    """The first doc_id of each range of about RANGE_BYTES, in order."""
    ids = docs.select(F.coalesce("doc_id", F.lit(_LOWEST)).alias("doc_id"))
    ranges = min(MOST_RANGES, 1 + (docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // RANGE_BYTES)
    ids = stored(ids.repartitionByRange(ranges, "doc_id").select("doc_id", F.spark_partition_id().alias("part")))
    return np.array(sorted(row[0] for row in ids.groupBy("part").agg(F.min("doc_id")).select("min(doc_id)").collect()), np.int64)


def fingerprint_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint every text and a version whose second half comes from the next document.

    The edited text has its last floor(n / 2) code points replaced by the first as many, or all, of
    the document with the next larger doc_id; after the last comes the first. docs has doc_id and
    text; other columns are ignored. Returns per row doc_id, n_chars, edited_sha256, fingerprint,
    edited_fingerprint, near_edited and near_next (likeness to the edited and the next text), and
    common_edited and common_next (code points that these begin with in common). Null texts count
    as empty; a null doc_id comes before all others; rows with equal doc_id follow each other.
    """
    send_package(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    firsts = _first_ids(docs)
    if not len(firsts):
        firsts = np.array([_LOWEST])
    shared = docs.sparkSession.sparkContext.broadcast(firsts)

    def placed(batches):
        """Each document in its range; the first one of a range also ends the range before."""
        for part in text_runs(batches):
            ids = part.column("doc_id").fill_null(_LOWEST).to_numpy()
            ranges = np.searchsorted(shared.value, ids, side="right") - 1
            opening = np.flatnonzero(shared.value[ranges] == ids)
            rows = np.concatenate([np.arange(len(ids)), opening])
            ranges = np.concatenate([ranges, (ranges[opening] - 1) % len(shared.value)])
            taken = part.select(["doc_id", "text"]).take(pa.array(rows))
            yield pa.record_batch(
                [pa.array(ranges, pa.int32()), pa.array(np.arange(len(rows)) >= len(ids)), *taken.columns], names=["part", "closing", "doc_id", "text"]
            )

    def compared(batches):
        before = None
        for batch in text_runs(batches):
            for part, closing, doc_id, text in zip(*(c.to_pylist() for c in batch.columns)):
                text = text or ""
                hashes = PrefixHashes(code_points(text))
                now = (part, closing, doc_id, text, hashes, fingerprint(hashes))
                if before and before[0] == part and not before[1]:
                    yield result(before, now)
                before = now

    def result(this, following):
        _, _, doc_id, text, hashes, own = this
        half = len(text) // 2
        edited = text[: len(text) - half] + following[3][:half]
        edited_hashes = PrefixHashes(code_points(edited))
        edited_own = fingerprint(edited_hashes)
        return {
            "doc_id": doc_id,
            "n_chars": len(text),
            "edited_sha256": hashlib.sha256(edited.encode()).hexdigest(),
            "fingerprint": own,
            "edited_fingerprint": edited_own,
            "near_edited": likeness(own, edited_own),
            "near_next": likeness(own, following[5]),
            "common_edited": hashes.common(edited_hashes),
            "common_next": hashes.common(following[4]),
        }

    schema = (
        "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
        "near_edited double, near_next double, common_edited long, common_next long"
    )

    def batched(batches):
        rows = []
        for row in compared(batches):
            rows.append(row)
            if len(rows) == 1000:
                yield pa.RecordBatch.from_pylist(rows)
                rows = []
        if rows:
            yield pa.RecordBatch.from_pylist(rows)

    ordered = docs.mapInArrow(placed, "part int, closing boolean, doc_id long, text string").repartitionById(len(firsts), "part")
    return ordered.sortWithinPartitions("part", "closing", "doc_id").mapInArrow(batched, schema)


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of the documents and of their edited versions."""
    return fingerprint_edits(spark.read.parquet(f"{folder}/documents.parquet"))
