"""Token ids of whole batches of texts, as a byte-level vocabulary file gives them."""

from __future__ import annotations

import json
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: The split pattern of byte-level vocabularies.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: A space that does not stand between two other characters; texts with one are not split at spaces.
_LOOSE_SPACE = r" [\p{Z}\t-\r\x{1c}-\x{1f}\x{85}]|[\p{Z}\t-\r\x{1c}-\x{1f}\x{85}] | $"


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in vocabulary files: itself if it prints, else one from U+0100 on."""
    prints = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [byte for byte in range(256) if byte not in prints]
    return {chr(byte): byte for byte in prints} | {chr(0x100 + n): byte for n, byte in enumerate(others)}


class TokenIds:
    """Ids without begin, end or other added tokens; special strings inside texts become their ids.

    In a text, a space between two characters that are no white space begins a new token. So a
    batch's words are told apart first, and each distinct one is encoded once.
    """

    def __init__(self, vocabulary: str):
        import tiktoken

        with open(vocabulary, encoding="utf-8") as file:
            described = json.load(file)
        model, before = described["model"], described["pre_tokenizer"] or {}
        letters, special = _byte_letters(), {t["content"]: t["id"] for t in described["added_tokens"]}
        merged = [pair if isinstance(pair, list) else pair.split(" ") for pair in model["merges"]]
        order = [model["vocab"]["".join(pair)] for pair in merged]
        if (
            model["type"] != "BPE"
            or described["normalizer"] is not None
            or before.get("type") != "ByteLevel"
            or not before.get("use_regex", True)
            or before["add_prefix_space"]
            or order != sorted(order)
            or any(t["lstrip"] or t["rstrip"] or t["single_word"] or t["normalized"] or " " in t["content"] for t in described["added_tokens"])
        ):
            raise ValueError(f"{vocabulary} is no plain byte-level vocabulary")
        ranks = {bytes(map(letters.__getitem__, token)): number for token, number in model["vocab"].items() if token not in special}
        self.encoding = tiktoken.Encoding("words", pat_str=WORDS, mergeable_ranks=ranks, special_tokens=special)
        self.sizes = np.zeros(max([*ranks.values(), *special.values()]) + 1, np.int64)
        for token, number in [*ranks.items(), *((name.encode(), number) for name, number in special.items())]:
            self.sizes[number] = len(token)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts in a row, and where each text's ids begin (null: empty)."""
        texts = pc.fill_null(texts, "")
        loose = pc.match_substring_regex(texts, _LOOSE_SPACE)
        split = pc.split_pattern(pc.if_else(loose, "", texts), " ")
        bounds = split.offsets.to_numpy().astype(np.int64) - split.offsets[0].as_py()
        words = split.flatten()
        told = words.dictionary_encode()
        # A text's first word has no space before it. A text that is not split stands for its first word.
        firsts = [self._ids(text) for text in pc.if_else(loose, texts, words.take(pa.array(bounds[:-1]))).to_pylist()]
        # The distinct words are encoded as one text, and its ids are cut where the words end.
        distinct = self._ids("".join([" " + word for word in told.dictionary.to_pylist()]))
        ends = np.cumsum(pc.binary_length(told.dictionary).to_numpy().astype(np.int64) + 1)
        cuts = np.searchsorted(np.cumsum(self.sizes[distinct]), ends) + 1
        cuts = np.concatenate([[0], cuts, len(distinct) + np.cumsum([len(ids) for ids in firsts], dtype=np.int64)])
        place = told.indices.to_numpy().astype(np.int64)
        place[bounds[:-1]] = len(ends) + np.arange(len(texts))
        pool = pa.LargeListArray.from_arrays(pa.array(cuts), pa.array(np.concatenate([distinct, *firsts])))
        starts = np.concatenate([[0], np.cumsum(np.diff(cuts)[place])])
        return pool.take(pa.array(place)).flatten().to_numpy(), starts[bounds]

    def _ids(self, text: str) -> np.ndarray:
        return self.encoding.encode_to_numpy(text, allowed_special="all")


@cache
def token_ids(vocabulary: str) -> TokenIds:
    """A worker's encoder for this vocabulary file."""
    return TokenIds(vocabulary)
