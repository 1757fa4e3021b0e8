"""Find credentials in texts with one automaton for all rules."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rentflow.llm.automaton import compiled
from rentflow.llm.text_batches import text_runs
from rentflow.llm.workers import send_package


@dataclass(frozen=True)
class Rule:
    """A secret is value behind head, and tail if it follows. Matches shorter than asked for are passed over as a whole."""

    kind: str
    head: str
    value: str
    least_value: int = 1
    least_length: int = 1
    tail: str = ""


#: Between the lines of a key: white space, also as escapes, and the signs around quoted or commented lines.
_BREAK = r"""([\x20\t\r\n"'>,|#*]|\\[nrt])"""
_KEY_NAME = "([A-Z0-9]+ )*PRIVATE KEY( BLOCK)?-----"
#: All up to the END line. Without one, header lines, long base64 lines, a last short one and a checksum.
_KEY_BODY = (
    rf"(-{{0,4}}[\x00-\x2c\x2e-\xff])*-----END {_KEY_NAME}"
    rf"|({_BREAK}*[A-Za-z\x2d]+: [\x20-\x5b\x5d-\xff]*)*({_BREAK}+[A-Za-z0-9+/=]{{16,}})+({_BREAK}+[A-Za-z0-9+/=]+)?({_BREAK}+=[A-Za-z0-9+/]{{4}})?"
)

#: The first three kinds are the plain ones; the others have formats of their own.
RULES = (
    Rule("assign", r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?""", r"[A-Za-z0-9+/_.=\x2d]+", least_value=12),
    Rule("access", "AKIA", "[A-Z0-9]+", least_length=18),
    Rule("hex", "", "[0-9a-f]{16,}"),
    Rule("private_key", "-----BEGIN ", _KEY_NAME, tail=_KEY_BODY),
    Rule("web_token", "eyJ", r"[A-Za-z0-9_\x2d]+\.eyJ[A-Za-z0-9_\x2d]+\.[A-Za-z0-9_\x2d]+"),
    Rule("repository", "gh[pousr]_", "[A-Za-z0-9]+", least_value=36),
    Rule("chat", "xox[abprs]-", r"[A-Za-z0-9\x2d]+", least_value=10),
)
PLAIN_KINDS = ("assign", "access", "hex")


class Scanner:
    """Leftmost longest matches of each rule that don't overlap others of that rule."""

    def __init__(self, rules: Iterable[Rule]):
        self.rules = tuple(rules)
        self.begins = compiled([r.head + r.value for r in self.rules], search=True, backwards=True)
        self.heads = [compiled([r.head]) if r.head else None for r in self.rules]
        self.wholes = [compiled([f"{r.head}{r.value}({r.tail})?" if r.tail else r.head + r.value]) for r in self.rules]

    def spans(self, text: str) -> list[tuple[str, int, int]]:
        """(kind, start, end) in code points, by start, then in the order of the rules.

        The one pass over all bytes runs from the end of the text. There, a state knows each rule
        of which a match begins at the byte just read. Only from those bytes are ends looked up.
        """
        data = text.encode()
        table, state, first_match, found = self.begins.table, self.begins.start, self.begins.first_match, []
        for at, byte in enumerate(data[::-1], 1):
            state = table[state + byte]
            if state >= first_match:
                found.append((len(data) - at, state))
        free, spans = [0] * len(self.rules), []
        for start, state in reversed(found):
            for k in self.begins.matches[state]:
                if start >= free[k]:
                    rule, end = self.rules[k], self.wholes[k].longest(data, start)
                    value = self.heads[k].longest(data, start) if self.heads[k] else start
                    free[k] = end
                    if end - value >= rule.least_value and end - start >= rule.least_length:
                        spans.append((start, k, end))
        if spans and not data.isascii():
            points = np.concatenate([[0], np.cumsum((np.frombuffer(data, np.uint8) & 0xC0) != 0x80)]).tolist()
            spans = [(points[start], k, points[end]) for start, k, end in spans]
        return [(self.rules[k].kind, start, end) for start, k, end in sorted(spans)]


@cache
def _scanner(rules: tuple[Rule, ...]) -> Scanner:
    return Scanner(rules)


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Every secret of every text: doc_id and spans, an array of (kind, start, end) in code points.

    docs has doc_id and text; other columns are ignored. One row per row of docs, repeated rows
    included. Null and empty texts have no spans. Rules are over ASCII characters.
    """
    send_package(docs.sparkSession)
    kind = pa.list_(pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()}))

    def run(batches):
        scanner = _scanner(rules)
        for part in text_runs(batches):
            spans = [
                [{"kind": k, "start": a, "end": b} for k, a, b in scanner.spans(text or "")] for text in part.column("text").to_pylist()
            ]
            yield pa.record_batch({"doc_id": part.column("doc_id"), "spans": pa.array(spans, kind)})

    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return docs.mapInArrow(run, "doc_id long, spans array<struct<kind: string, start: long, end: long>>")


def redact_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES, mark: str = "[SECRET]") -> DataFrame:
    """The documents with each secret in text replaced by mark; touching or nested secrets by one.

    All columns stay, n_chars follows the new text where there is such a column. Null texts stay null.
    """
    send_package(docs.sparkSession)
    schema = docs.schema

    def run(batches):
        scanner = _scanner(rules)
        for part in text_runs(batches):
            texts = part.column("text").to_pylist()
            for i, text in enumerate(texts):
                spans = scanner.spans(text or "")
                if spans:
                    pieces, done = [], 0
                    for _, start, end in spans:
                        if start > done or not pieces:
                            pieces += [text[done:start], mark]
                        done = max(done, end)
                    texts[i] = "".join([*pieces, text[done:]])
            at = part.schema.get_field_index("text")
            yield part.set_column(at, part.schema.field(at), pa.array(texts, part.schema.field(at).type))

    cleaned = docs.mapInArrow(run, schema)
    return cleaned.withColumn("n_chars", F.length("text").cast(schema["n_chars"].dataType)) if "n_chars" in docs.columns else cleaned


def _count(kind: str) -> Column:
    return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Number of plain secrets per kind, a checksum of their places, and the places of all secrets."""
    found = find_secrets(spark.read.parquet(f"{folder}/documents.parquet"))
    counts = [_count(kind).alias(f"n_{kind}") for kind in PLAIN_KINDS]
    plain = F.filter("spans", lambda s: s["kind"].isin(*PLAIN_KINDS))
    return found.select("doc_id", *counts, F.sha2(_joined(plain), 256).alias("base_sha256"), _joined(F.col("spans")).alias("spans"))
