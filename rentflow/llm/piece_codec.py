"""SentencePiece encoding and decoding of whole batches by matching all pieces at once."""

from __future__ import annotations

import os
import re
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentflow.llm.text_batches import scrambled, text_runs, utf8
from rentflow.llm.workers import send_package

MARK = "▁"  # stands for a space inside pieces
#: Bytes that remembered words and their pieces may take in a worker. When half of them are used, what did not
#: come up since the last time is forgotten.
KNOWN_BYTES = 64 << 20
#: Pairs of pieces that a worker remembers, as a power of two.
KNOWN_PAIRS = 21
#: Letters of new words that are indexed at once. The index takes a few hundred times as much memory.
INDEXED = 1 << 18
#: Bytes of text whose words are told apart at once.
RUN_BYTES = 4 << 20

_WORDS = re.compile(f"{MARK}*[^{MARK}]+|{MARK}+")
# Texts with marks in a row, or with one behind the last word, are not simply split at spaces.
_LOOSE = f"^ |  | $|{MARK}"
_UNKNOWN, _OPEN = -1, -2
_BETWEEN = 0x110000  # stands between words, above all characters


class PieceCodec:
    """Encodes as the byte-pair model does, and decodes.

    A batch's new words are indexed by a suffix array. Binary search gives the places of every
    piece there. These places are edges from a piece's start to its end; relaxed by position, they
    leave one last piece at each end. Pieces never reach over a word's start, so words are
    independent of each other.
    """

    def __init__(self, model_file: str):
        from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

        with open(model_file, "rb") as file:
            described = sentencepiece_model_pb2.ModelProto.FromString(file.read())
        rules = described.normalizer_spec
        if described.trainer_spec.model_type != 2 or rules.precompiled_charsmap or rules.remove_extra_whitespaces or not rules.add_dummy_prefix:
            raise ValueError(f"{model_file} is no byte-pair model that leaves texts as they are")
        model = SentencePieceProcessor(model_file=model_file)
        size = len(model)
        self.names = [model.id_to_piece(i) for i in range(size)]
        normal = [i for i in range(size) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
        if any(MARK in self.names[i].lstrip(MARK) for i in normal):
            raise ValueError(f"{model_file} has pieces that reach over a word's start")
        self.score = {self.names[i]: model.get_score(i) for i in normal}
        self.byte_ids = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.plain = [b"" if model.is_control(i) else self.names[i].replace(MARK, " ").encode() for i in range(size)]
        for byte, i in enumerate(self.byte_ids):
            self.plain[i] = bytes([byte])
        self.ids = np.array(normal)
        self.lengths = np.array([len(self.names[i]) for i in normal])
        self.width = int(self.lengths.max())
        self.first = np.zeros((len(normal), self.width + 1), np.uint32)
        for row, i in enumerate(normal):
            self.first[row, : self.lengths[row]] = [ord(c) for c in self.names[i]]
        self.beyond = self.first.copy()
        self.beyond[np.arange(len(normal)), self.lengths] = _BETWEEN + 1
        sizes = np.array(list(map(len, self.plain)))
        self.letters = pa.LargeBinaryArray.from_buffers(
            pa.large_binary(), size, [None, pa.py_buffer(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)), pa.py_buffer(b"".join(self.plain))]
        )
        # Ids of 4 bytes each, of words that came up lately and before.
        self.words: dict[str, bytes] = {}
        self.old_words: dict[str, bytes] = {}
        self.known_bytes = 0
        # Pairs of pieces, each at the place that its hash gives, and whether both stay whole next to each other.
        self.pairs, self.whole = np.full(1 << KNOWN_PAIRS, -1), np.zeros(1 << KNOWN_PAIRS, bool)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Piece ids of all texts in a row, and where each text's begin (null: empty)."""
        texts = pc.fill_null(texts, "")
        loose = pc.match_substring_regex(texts, _LOOSE)
        split = pc.split_pattern(pc.if_else(loose, "", texts), " ")
        bounds = split.offsets.to_numpy().astype(np.int64) - split.offsets[0].as_py()
        told = split.flatten().dictionary_encode()
        plain = [MARK + word if word else "" for word in told.dictionary.to_pylist()]
        rest = np.flatnonzero(loose.to_numpy(zero_copy_only=False))
        others = [_WORDS.findall(MARK + text.replace(" ", MARK)) for text in texts.take(pa.array(rest)).to_pylist()]
        values = self._known({*plain, *chain.from_iterable(others)} - {""})
        values[""] = b""
        # A text that is not split stands for its only word.
        pieces = [*map(values.__getitem__, plain), *(b"".join(map(values.__getitem__, words)) for words in others)]
        place = told.indices.to_numpy().astype(np.int64)
        place[bounds[rest]] = len(plain) + np.arange(len(rest))
        cuts = np.concatenate([[0], np.cumsum(np.fromiter(map(len, pieces), np.int64, len(pieces)) // 4)])
        pool = pa.LargeListArray.from_arrays(pa.array(cuts), pa.array(np.frombuffer(b"".join(pieces), np.int32)))
        starts = np.concatenate([[0], np.cumsum(np.diff(cuts)[place])])
        return pool.take(pa.array(place)).flatten().to_numpy(), starts[bounds]

    def decode(self, ids: list[int]) -> str:
        """The text of these pieces; bytes that are no UTF-8 become replacement characters."""
        return b"".join(map(self.plain.__getitem__, ids)).decode(errors="replace")[1:]

    def restores(self, texts: pa.Array, ids: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """For each text, whether its pieces spell it: what decode gives, compared as bytes."""
        _, cuts, letters = self.letters.take(pa.array(ids)).buffers()
        ends = np.frombuffer(cuts, np.int64)[bounds]
        spelled = np.frombuffer(letters or b"", np.uint8)
        data, starts = utf8(texts)
        same = []
        for low, high, start, end in zip(ends.tolist(), ends[1:].tolist(), starts.tolist(), starts[1:].tolist()):
            same.append(high - low - 1 == end - start and np.array_equal(spelled[low + 1 : high], data[start:end]) if high > low else start == end)
        return np.array(same, bool)

    def _known(self, words: set[str]) -> dict[str, bytes]:
        """The ids of these words; those that are not remembered are indexed and matched."""
        found = {word: self.words.get(word) for word in words}
        unseen = [word for word, ids in found.items() if ids is None]
        new = []
        for word in unseen:
            found[word] = self.old_words.get(word)
            if found[word] is None:
                new.append(word)
        new.sort()
        ends = np.cumsum(np.fromiter(map(len, new), np.int64, len(new)))
        start = 0
        while start < len(new):
            stop = max(start + 1, int(np.searchsorted(ends, (ends[start - 1] if start else 0) + INDEXED, side="right")))
            found.update(self._learned(new[start:stop]))
            start = stop
        for word in unseen:
            self.words[word] = found[word]
            self.known_bytes += 200 + len(word) + len(found[word])
        if self.known_bytes > KNOWN_BYTES // 2:
            self.words, self.old_words, self.known_bytes = {}, self.words, 0
        return found

    def _learned(self, words: list[str]) -> dict[str, bytes]:
        found = {}
        joined = " ".join(words)
        points = np.frombuffer(joined.encode("utf-32-le"), np.uint32).copy()
        sizes = np.array([len(word) for word in words])
        opens = np.cumsum(sizes + 1) - sizes - 1
        points[opens[1:] - 1] = _BETWEEN
        start, end, piece = self._places(points)
        known = points == _BETWEEN
        known[start[end == start + 1]] = True
        missing = np.flatnonzero(~known)
        start, end = np.concatenate([start, missing]), np.concatenate([end, missing + 1])
        piece = np.concatenate([piece, np.full(len(missing), _UNKNOWN)])
        # All words are relaxed side by side: first the edges that end at their first letters, then the second ones.
        depth = end - np.repeat(opens, sizes + 1)[start]
        order = np.argsort(depth, kind="stable")
        steps = np.searchsorted(depth[order], np.arange(1, sizes.max() + 2))
        last, back = np.zeros((2, len(points) + 1), np.int64)
        last[opens] = _OPEN
        for low, high in zip(steps.tolist(), steps[1:].tolist()):
            edges = order[low:high]
            edges = edges[self._fits(last[start[edges]], piece[edges])]
            last[end[edges]], back[end[edges]] = piece[edges], start[edges]
        marked, at = np.zeros(len(points) + 1, bool), opens + sizes
        while len(at):
            marked[at] = True
            at = back[at]
            at = at[last[at] != _OPEN]
        places = np.flatnonzero(marked)
        pieces, cuts = last[places], np.append(np.searchsorted(places, opens), len(places))
        spelled_words = np.unique(np.searchsorted(cuts, np.flatnonzero(pieces == _UNKNOWN), side="right") - 1).tolist()
        cuts = cuts.tolist()
        packed = pieces.astype(np.int32).tobytes()
        for word, low, high in zip(words, cuts, cuts[1:]):
            found[word] = packed[4 * low : 4 * high]
        for word in spelled_words:
            ends, ids = places[cuts[word] : cuts[word + 1]].tolist(), pieces[cuts[word] : cuts[word + 1]].tolist()
            spelled = [[i] if i != _UNKNOWN else [self.byte_ids[b] for b in joined[end - 1].encode()] for end, i in zip(ends, ids)]
            found[words[word]] = np.array(list(chain.from_iterable(spelled)), np.int32).tobytes()
        return found

    def _places(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, end and id of every piece at every place, from a suffix array of the points."""
        count, rank, step = len(points), np.unique(points, return_inverse=True)[1].astype(np.int64), 1
        while step < self.width:
            # As many neighbours' ranks as fit into one number are compared at once.
            bits = int(rank.max() + 2).bit_length()
            joined, reach = rank + 1, 1
            while reach * step < self.width and (reach + 1) * bits < 64:
                joined = joined << bits
                joined[: -reach * step] |= rank[reach * step :] + 1
                reach += 1
            step *= reach
            rank = joined if step >= self.width else np.unique(joined, return_inverse=True)[1]
        suffixes = np.argsort(rank, kind="stable")
        padded = np.concatenate([points, np.zeros(self.width + 1, np.uint32)])
        text = f"U{self.width + 1}"
        heads = np.ascontiguousarray(np.lib.stride_tricks.sliding_window_view(padded, self.width + 1)[suffixes]).view(text).reshape(-1)
        low = np.searchsorted(heads, self.first.view(text).reshape(-1))
        many = np.searchsorted(heads, self.beyond.view(text).reshape(-1)) - low
        places = np.repeat(low - (np.cumsum(many) - many), many) + np.arange(int(many.sum()))
        start = suffixes[places]
        return start, start + np.repeat(self.lengths, many), np.repeat(self.ids, many)

    def _fits(self, before: np.ndarray, piece: np.ndarray) -> np.ndarray:
        """Whether merging leaves each piece whole behind the piece before it."""
        base = len(self.names) + 3
        pairs = (before - _OPEN) * base + piece - _OPEN
        at = (scrambled(pairs.astype(np.uint64)) >> np.uint64(64 - KNOWN_PAIRS)).astype(np.int64)
        fits, unseen = self.whole[at], np.flatnonzero(self.pairs[at] != pairs)
        if len(unseen):
            new, first, back = np.unique(pairs[unseen], return_index=True, return_inverse=True)
            whole = np.fromiter((self._whole(pair // base + _OPEN, pair % base + _OPEN) for pair in new.tolist()), bool, len(new))
            fits[unseen] = whole[back]
            # Of pairs with one place the last is remembered.
            at = at[unseen[first]]
            self.pairs[at] = new
            self.whole[at] = whole
        return fits

    def _whole(self, before: int, piece: int) -> bool:
        if piece == _UNKNOWN:
            return True
        parts = [self.names[piece]] if before < 0 else [self.names[before], self.names[piece]]
        return self._merged("".join(parts)) == parts

    def _merged(self, text: str) -> list[str]:
        """The definition: join the best neighbours, the leftmost of equals, until none can be joined."""
        parts, score = list(text), self.score
        while len(parts) > 1:
            scores = [score.get(a + b, -np.inf) for a, b in zip(parts, parts[1:])]
            best = max(scores)
            if best == -np.inf:
                break
            at = scores.index(best)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts


@cache
def _codec(model_file: str) -> PieceCodec:
    return PieceCodec(model_file)


def encode_pieces(docs: DataFrame, model_file: str) -> DataFrame:
    """Encode every text: doc_id, pieces (array of ids) and restored, whether decoding gives the text back.

    docs has doc_id and text; other columns are ignored. One row per row of docs. Null and empty
    texts have no pieces. Decoding can't tell the mark for a space, U+2581, from a space.
    """

    send_package(docs.sparkSession)

    def run(batches):
        codec = _codec(model_file)
        for part in text_runs(batches, run_bytes=RUN_BYTES):
            ids, bounds = codec.encode(part.column("text"))
            restored = codec.restores(part.column("text"), ids, bounds)
            pieces = pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(ids))
            yield pa.record_batch({"doc_id": part.column("doc_id"), "pieces": pieces, "restored": pa.array(restored)})

    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return docs.mapInArrow(run, "doc_id long, pieces array<int>, restored boolean")


def decode_pieces(encoded: DataFrame, model_file: str) -> DataFrame:
    """Texts of the rows of encode_pieces: doc_id and text. Null pieces give an empty text."""

    send_package(encoded.sparkSession)

    def run(batches):
        codec = _codec(model_file)
        for batch in batches:
            texts = [codec.decode(ids or []) for ids in batch.column("pieces").to_pylist()]
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "text": pa.array(texts, pa.string())})

    return encoded.select("doc_id", "pieces").mapInArrow(run, "doc_id long, text string")


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Every document as piece ids, with their number."""
    model_file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    encoded = encode_pieces(spark.read.parquet(f"{folder}/documents.parquet"), model_file)
    return encoded.select("doc_id", F.size("pieces").cast("long").alias("n_pieces"), "restored", "pieces")
