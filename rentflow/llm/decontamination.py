"""Find test items in texts, also when a few characters differ."""

from __future__ import annotations

import re
import unicodedata
import uuid
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from ahocorasick import Automaton
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentflow.llm.text_batches import text_runs

#: Edits allowed per character of a test item, and the length from which edits are allowed. Shorter
#: items must be there exactly and as whole words.
ERROR_RATE, LEAST_LENGTH = 0.06, 24
#: Bytes of test items that a task holds at once; more items are searched in several passes.
BLOCK_BYTES = 8 << 20

#: Thai to Khmer, kana and Han: scripts that don't part words, so that any place may be a word's end.
_UNPARTED = re.compile("[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff\U00020000-\U0003ffff]")


def lowered(text: str) -> str:
    """Lower case with every character at its place."""
    low = text.lower()
    return low if len(low) == len(text) else "".join(c if len(c.lower()) != 1 else c.lower() for c in text)


def _in_word(char: str) -> bool:
    return unicodedata.category(char)[0] in "LMN" and not _UNPARTED.match(char)


def stands_alone(text: str, start: int, end: int) -> bool:
    """Whether no word goes on across either end. Signs without any letter or digit need white space around them."""
    signs = not any(unicodedata.category(char)[0] in "LMN" for char in text[start:end])
    sides = [(text[start], text[start - 1 : start]), (text[end - 1], text[end : end + 1])]
    return all(not outer or outer.isspace() or not (signs or (_in_word(inner) and _in_word(outer))) for inner, outer in sides)


def closest(item: str, text: str) -> tuple[int, int]:
    """Least edit distance from item to any stretch of text, and the first end of such a stretch.

    Columns of the distance table are kept as bits of one integer each for steps up and down.
    """
    size, where = len(item), defaultdict(int)
    for at, char in enumerate(item):
        where[char] |= 1 << at
    full, top = (1 << size) - 1, 1 << size - 1
    up, down, distance, best, end = full, 0, size, size, 0
    for at, char in enumerate(text, 1):
        same = where.get(char, 0)
        diagonal = same | down
        across = (((same & up) + up) ^ up) | same
        right_up = down | (full & ~(across | up))
        right_down = up & across
        if right_up & top:
            distance += 1
        elif right_down & top:
            distance -= 1
            if distance < best:
                best, end = distance, at
        right_up, right_down = right_up << 1 & full, right_down << 1 & full
        up, down = right_down | (full & ~(diagonal | right_up)), right_up & diagonal
    return best, end


class ItemFinder:
    """Searches texts for all items of one block.

    An item with room for e edits is cut into e + 1 pieces. However the edits fall, one piece stays
    whole, so exact hits of pieces lead to every place worth measuring. Short items have no room
    for edits.
    """

    def __init__(self, items: list[tuple[int, str]], error_rate: float):
        ids = defaultdict(list)
        for item_id, text in items:
            ids[lowered(text)].append(item_id)
        self.items = [(text, int(error_rate * len(text)) if len(text) >= LEAST_LENGTH else 0, sorted(found)) for text, found in ids.items()]
        pieces = defaultdict(list)
        for number, (text, edits, _) in enumerate(self.items):
            cuts = [len(text) * k // (edits + 1) for k in range(edits + 2)]
            for start, end in zip(cuts, cuts[1:]):
                pieces[text[start:end]].append((number, start))
        self.pieces = Automaton()
        for piece, places in pieces.items():
            self.pieces.add_word(piece, (len(piece), places))
        self.pieces.make_automaton()

    def find(self, text: str) -> list[tuple[int, int, int, int]]:
        """(item id, edits, start, end) of the closest place of each item that is in the text."""
        text, tried, found = lowered(text), set(), {}
        for last, (length, places) in self.pieces.iter(text):
            for number, offset in places:
                item, edits, _ = self.items[number]
                start = last + 1 - length - offset
                if len(item) < LEAST_LENGTH and not stands_alone(text, start, last + 1):
                    continue
                # Places one budget apart are covered by the same stretch of text.
                cell = start // (edits + 1)
                if (number, cell) in tried or found.get(number, (1,))[0] == 0:
                    continue
                tried.add((number, cell))
                low = max(0, cell * (edits + 1) - edits)
                stretch = text[low : (cell + 1) * (edits + 1) + len(item) + edits]
                distance, end = closest(item, stretch)
                if distance <= edits and (number not in found or distance < found[number][0]):
                    _, back = closest(item[::-1], stretch[:end][::-1])
                    found[number] = (distance, low + end - back, low + end)
        return [(item_id, *place) for number, place in sorted(found.items()) for item_id in self.items[number][2]]


class _Block:
    """Items shared with all executors, where each worker makes their finder once."""

    made: dict[str, ItemFinder] = {}

    def __init__(self, spark: SparkSession, items: list[tuple[int, str]], error_rate: float):
        self.name, self.error_rate = uuid.uuid4().hex, error_rate
        self.items = spark.sparkContext.broadcast(items)

    def finder(self) -> ItemFinder:
        if self.name not in self.made:
            self.made.clear()
            self.made[self.name] = ItemFinder(self.items.value, self.error_rate)
        return self.made[self.name]


def _blocks(items: DataFrame, error_rate: float) -> Iterator[_Block]:
    """The items in blocks of about BLOCK_BYTES, one after the other."""
    items = items.select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("string").alias("text"))
    items = items.where(F.col("text").rlike(r"\S")).distinct()
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = total // BLOCK_BYTES + 1 if total else 0
    for number in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == number).collect()
        yield _Block(items.sparkSession, [(row["item_id"], row["text"]) for row in rows], error_rate)


def find_items(docs: DataFrame, items: DataFrame, error_rate: float = ERROR_RATE) -> DataFrame:
    """Test items found in documents: doc_id, item_id, edits, start and end (code points, end exclusive).

    docs has doc_id and text, items has item_id and text; other columns are ignored. A row says that
    the item, letter case aside, is within error_rate edits per character of that place; of several
    places the closest is given. Items under LEAST_LENGTH characters could be there by chance,
    so they must be there without edits and not within longer words. Null, empty and blank texts and
    items contain nothing and are nowhere. Equal items each give their rows.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    schema = "doc_id long, item_id long, edits int, start long, end long"
    found = docs.sparkSession.createDataFrame([], schema)

    def search(block):
        def run(batches):
            finder = block.finder()
            for part in text_runs(batches):
                rows = [
                    (doc, *place)
                    for doc, text in zip(part.column("doc_id").to_pylist(), part.column("text").to_pylist())
                    for place in finder.find(text or "")
                ]
                if rows:
                    columns = zip(("doc_id", "item_id", "edits", "start", "end"), zip(*rows))
                    yield pa.record_batch({name: pa.array(values, pa.int32() if name == "edits" else pa.int64()) for name, values in columns})

        return run

    for block in _blocks(items, error_rate):
        found = found.unionByName(docs.mapInArrow(search(block), schema))
    return found


def without_items(docs: DataFrame, items: DataFrame, error_rate: float = ERROR_RATE) -> DataFrame:
    """The documents, with all their columns, in which find_items finds nothing."""

    def search(block):
        def run(batches):
            finder = block.finder()
            for part in text_runs(batches):
                yield part.filter(pa.array([not finder.find(text or "") for text in part.column("text").to_pylist()], pa.bool_()))

        return run

    for block in _blocks(items, error_rate):
        docs = docs.mapInArrow(search(block), docs.schema)
    return docs


def leaked_items(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items that occur in documents."""
    return find_items(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
