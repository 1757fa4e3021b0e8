"""Texts of Arrow batches as byte arrays, and hashes of all their words at once."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Texts are handled in runs of rows that hold about this many bytes together.
RUN_BYTES = 1 << 20

WHITE_SPACE = b" \t\n\r\x0b\x0c"

_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_powers = np.ones(1, np.uint64)
_inverses = np.ones(1, np.uint64)


def text_runs(batches: Iterable[pa.RecordBatch], column: str = "text", run_bytes: int = RUN_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of rows with about run_bytes of text; a longer text stands alone."""
    for batch in batches:
        if not batch.num_rows:
            continue
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False))
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + run_bytes, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a text column in a row, and where each text begins (null: empty)."""
    column = pc.fill_null(column, "")
    _, offsets, data = column.buffers()
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    bounds = np.frombuffer(offsets, kind)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    if data is None or bounds[-1] == bounds[0]:
        return np.zeros(0, np.uint8), bounds - bounds[0]
    return np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def scrambled(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly; a one-to-one mapping."""
    values = values ^ (values >> np.uint64(33))
    values = values * np.uint64(0xFF51AFD7ED558CCD)
    values ^= values >> np.uint64(33)
    values *= np.uint64(0xC4CEB9FE1A85EC53)
    return values ^ (values >> np.uint64(33))


def byte_codes(between: bytes, *, fold: bool = True) -> np.ndarray:
    """A 64-bit code for each byte value; 0 for the bytes that stand between words. fold: A-Z as a-z."""
    codes = scrambled(np.arange(1, 257, dtype=np.uint64)) | np.uint64(1)
    if fold:
        codes[65:91] = codes[97:123]
    codes[np.frombuffer(between, np.uint8)] = 0
    return codes


def _grow(length: int) -> None:
    global _powers, _inverses
    if len(_powers) < length:
        length = 1 << length.bit_length()
        for name, base in (("_powers", _BASE), ("_inverses", pow(_BASE, -1, 1 << 64))):
            steps = np.full(length, base, np.uint64)
            steps[0] = 1
            globals()[name] = np.cumprod(steps)


def word_hashes(data: np.ndarray, bounds: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all words, the byte each begins at, and the number of words before each text.

    A word is a run of bytes with codes other than 0 within one text. Its hash is a difference of
    prefix sums of codes times powers of a base, so no word is ever built as an object.
    """
    coded = codes[data]
    within = coded != 0
    text_starts = bounds[:-1][bounds[:-1] < len(data)]
    opens = within.copy()
    opens[1:] &= ~within[:-1]
    opens[text_starts] = within[text_starts]
    closes = within.copy()
    closes[:-1] &= ~within[1:]
    last = text_starts[text_starts > 0] - 1
    closes[last] = within[last]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    _grow(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(coded * _powers[: len(data)], out=sums[1:])
    hashes = scrambled((sums[ends] - sums[starts]) * _inverses[starts])
    return hashes, starts, np.searchsorted(starts, bounds)


def word_runs(column: pa.Array, codes: np.ndarray, run_bytes: int = RUN_BYTES) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Hashes of all words in order, and the number of the text of each, for about run_bytes at a time.

    Memory depends on run_bytes and the longest word, not on the length of the texts.
    """
    data, bounds = utf8(column)
    low = 0
    while low < len(data):
        high = low + run_bytes
        # A run ends at a byte that is in no word, or where a text ends.
        while high < len(data) and codes[data[high]] and bounds[np.searchsorted(bounds, high)] != high:
            between = np.flatnonzero(codes[data[high : high + run_bytes]] == 0)
            high = min(high + (int(between[0]) if len(between) else run_bytes), int(bounds[np.searchsorted(bounds, high)]))
        high = min(high, len(data))
        hashes, starts, _ = word_hashes(data[low:high], np.clip(bounds - low, 0, high - low), codes)
        yield hashes, np.searchsorted(bounds, starts + low, side="right") - 1
        low = high
