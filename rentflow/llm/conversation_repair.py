"""Repair of conversations whose turns do not follow each other as they should.

A sound conversation is empty, or one system turn at most and then pairs of a user's and an
assistant's turn. The cheapest edits that make it so are found by interval parsing. The grammar's
symbols are pairs of states, (p, q) standing for turns that lead from p to q. Its rules are in
Chomsky normal form: (p, q) -> (p, r) (r, q), and (p, q) -> one edited turn. Every place where a span
is divided gives the same symbols, so spans are combined from the bottom up, two of about equal
length at a time. That also lets the parts of a long conversation be parsed apart from each other.
"""

from __future__ import annotations

from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentflow.llm.storage import stored

#: Turns are parsed in parts that cover so many turn numbers.
PART_TURNS = 4096

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
#: What an edit costs, and what is added for a truncated turn that stays.
COSTS = {KEEP: 0, REROLE: 3, DELETE: 4, INSERT: 3}
TRUNCATED = 3

# States: nothing yet, after the system's turn, after a user's, after an assistant's. By a turn's first letter:
_NEXT = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 3, (3, "u"): 2}
_START, _ENDS = 0, (0, 3)
_STATES = range(4)
# The role that an inserted or renamed turn gets in each state.
_WANTED = {0: "user", 1: "user", 2: "assistant", 3: "user"}

_WHITE_SPACE = r"\x20\x09-\x0D"

Cell = dict[tuple[int, int], tuple[int, str]]


def joined(left: Cell, right: Cell) -> Cell:
    """The cheapest edits of two neighbouring spans together: cost and initials, the least in ASCII order of equals."""
    cell: Cell = {}
    for (p, r), (cost, audit) in left.items():
        for q in _STATES:
            if (r, q) in right:
                more, rest = right[r, q]
                found = (cost + more, audit + rest)
                if (p, q) not in cell or found < cell[p, q]:
                    cell[p, q] = found
    return cell


def _insertions() -> Cell:
    """No turns at all, after any number of insertions that pay: none leads back to where it began."""
    cell = {(p, p): (0, "") for p in _STATES}
    step = cell | {(p, _NEXT[p, role[0]]): (COSTS[INSERT], INSERT) for p, role in _WANTED.items()}
    for _ in _STATES:
        cell = joined(cell, step)
    return cell


_NOTHING = _insertions()


def _turn_cell(initial: str, must_go: bool, truncated: bool) -> Cell:
    """One turn with every edit that it allows, and insertions before and after it."""
    cell: Cell = {(p, p): (COSTS[DELETE], DELETE) for p in _STATES}
    if not must_go:
        extra = TRUNCATED if truncated else 0
        for p in _STATES:
            edits = [(COSTS[REROLE] + extra, REROLE, _WANTED[p][0]), (COSTS[KEEP] + extra, KEEP, initial)]
            for cost, edit, role in edits:
                if (p, role) in _NEXT:
                    cell[p, _NEXT[p, role]] = min((cost, edit), cell.get((p, _NEXT[p, role]), (cost, edit)))
    return joined(joined(_NOTHING, cell), _NOTHING)


class Span:
    """The cell of a growing run of turns. Spans of equal length are combined at once, so few are open."""

    def __init__(self):
        self.open: list[tuple[int, Cell]] = []

    def add(self, cell: Cell) -> None:
        length = 1
        while self.open and self.open[-1][0] == length:
            cell = joined(self.open.pop()[1], cell)
            length *= 2
        self.open.append((length, cell))

    def cell(self) -> Cell:
        whole = _NOTHING
        for _, cell in reversed(self.open):
            whole = joined(cell, whole)
        return whole


_known_cells: dict[tuple, Cell] = {}


def _known_cell(*turn) -> Cell:
    if turn not in _known_cells:
        _known_cells[turn] = _turn_cell(*turn)
    return _known_cells[turn]


def _rows(batches, *names):
    for batch in batches:
        yield from zip(*(batch.column(name).to_pylist() for name in names))


def _parse(batches):
    """One row for each part of a conversation: its cell, faults and the roles at its ends."""
    rows = _rows(batches, "conv_id", "part", "same", "initial", "blank", "later", "truncated")
    out = []
    for (conv_id, part), turns in groupby(rows, key=lambda row: row[:2]):
        span, counts, first, last, before = Span(), [0, 0, 0, 0], None, None, None
        for _, _, same, initial, blank, later, truncated in turns:
            # Copies of a turn are neighbours.
            duplicate = not blank and (later or same == before)
            truncated = truncated and not blank and not duplicate
            span.add(_known_cell(initial if initial in ("s", "u", "a") else "", blank or duplicate, truncated))
            illegal = last is not None and last + initial not in ("su", "ua", "au")
            counts = [a + b for a, b in zip(counts, (blank, duplicate, truncated, illegal))]
            first, last, before = initial if first is None else first, initial, same
        pairs, found = zip(*sorted(span.cell().items()))
        out.append((conv_id, part, [4 * p + q for p, q in pairs], [cost for cost, _ in found], [audit for _, audit in found], first, last, *counts))
        if len(out) == 1000:
            yield _record(out, _PARSED)
            out = []
    if out:
        yield _record(out, _PARSED)


def _choose(batches):
    """The cheapest way through all parts of each conversation, in order."""
    names = ("conv_id", "part", "pairs", "costs", "audits", "first", "last", "blank", "duplicate", "truncated", "illegal")
    out = []
    for _, parts in groupby(_rows(batches, *names), key=lambda row: row[0]):
        parts = list(parts)  # one row for each part, not for each turn
        cells = [{divmod(pair, 4): found for pair, *found in zip(*part[2:5])} for part in parts]
        reached, back = {_START: (0, "")}, []
        for cell in cells:
            ways = [(reached[p][0] + cost, reached[p][1] + audit, p, q) for (p, q), (cost, audit) in cell.items() if p in reached]
            best = {}
            for cost, audit, p, q in sorted(ways, reverse=True):
                best[q] = (cost, audit, p)
            back.append({q: p for q, (_, _, p) in best.items()})
            reached = {q: (cost, audit) for q, (cost, audit, _) in best.items()}
        states = [min((state for state in _ENDS if state in reached), key=reached.get)]
        for step in reversed(back):
            states.append(step[states[-1]])
        states.reverse()
        place, last = 0, None
        for part, cell, p, q in zip(parts, cells, states, states[1:]):
            cost, audit = cell[p, q]
            illegal = part[10] + (last is not None and last + part[5] not in ("su", "ua", "au"))
            out.append((*part[:2], p, place, audit, cost, *part[7:10], illegal))
            place, last = place + len(audit) - audit.count(DELETE), part[6]
        if len(out) >= 1000:
            yield _record(out, _CHOSEN)
            out = []
    if out:
        yield _record(out, _CHOSEN)


def _apply(batches):
    """The turns that stay, are renamed or inserted. Each part's edits come before its turns."""
    out, audit, at, state, place, conv_id = [], "", 0, 0, 0, None

    def put(edit, role, text):
        nonlocal place, state
        out.append((conv_id, place, edit, role, text))
        place, state = place + 1, _NEXT[state, role[0]]

    def insert():
        nonlocal at
        while audit[at : at + 1] == INSERT:
            put(INSERT, _WANTED[state], "")
            at += 1

    for conv, edits, begins, first, role, text in _rows(batches, "conv_id", "audit", "state", "place", "role", "text"):
        if edits is not None:
            conv_id, audit, at, state, place = conv, edits, 0, begins, first
            insert()
            continue
        edit, at = audit[at], at + 1
        if edit != DELETE:
            put(edit, role if edit == KEEP else _WANTED[state], text)
        insert()
        if len(out) >= 1000:
            yield _record(out, _REPAIRED)
            out.clear()
    if out:
        yield _record(out, _REPAIRED)


_PARSED = (
    "conv_id long, part long, pairs array<int>, costs array<long>, audits array<string>, first string, last string, "
    "blank long, duplicate long, truncated long, illegal long"
)
_CHOSEN = "conv_id long, part long, state int, place long, audit string, cost long, blank long, duplicate long, truncated long, illegal long"
_REPAIRED = "conv_id long, place long, edit string, role string, text string"
_KINDS = {"long": pa.int64(), "int": pa.int32(), "string": pa.string()}
_KINDS |= {f"array<{name}>": pa.list_(kind) for name, kind in _KINDS.items()}


def _record(rows: list[tuple], schema: str) -> pa.RecordBatch:
    fields = [field.split(" ") for field in schema.split(", ")]
    return pa.record_batch({name: pa.array(values, _KINDS[kind]) for (name, kind), values in zip(fields, zip(*rows))})


def _turns(turns: DataFrame) -> DataFrame:
    """The columns read, nulls in role and text as one space, and the part of its conversation that a turn is in."""
    turn = F.col("turn").cast("long")
    role, text = (F.coalesce(F.col(name).cast("string"), F.lit(" ")) for name in ("role", "text"))
    part = F.floor(turn / F.lit(PART_TURNS)).cast("long")
    return turns.select(F.col("conv_id").cast("long").alias("conv_id"), part.alias("part"), turn.alias("turn"), role.alias("role"), text.alias("text"))


def _same() -> Column:
    """Equal for turns of one conversation with equal role and text."""
    return F.md5(F.to_json(F.struct("conv_id", "role", "text")))


def _head() -> Column:
    """Turns with equal numbers go by role and text. Its beginning and _same stand for the text where it is not at hand."""
    return F.left(F.col("text"), F.lit(64))


def plan_repairs(turns: DataFrame) -> DataFrame:
    """The cheapest edits of every conversation, in parts: conv_id, part, state, place, audit, cost, and faults.

    turns has conv_id, turn, role and text; other columns are ignored. Turns go by turn, nulls first,
    then by role and text. Null roles and texts are one space. A turn is blank without any character
    but white space; else duplicate if an earlier one has its role and text; else truncated if its
    text does not end in . ! or ?. Blank and duplicate turns are deleted. audit has the initial of
    every edit in order: Keep, Rerole, Delete, Insert. blank, duplicate, truncated and illegal count
    the faults of the turns and neighbours with roles that can't follow each other. state and place
    say where in the grammar and among the repaired turns a part begins. A table without rows gives none.
    """
    rows = _turns(turns)
    small = rows.select(
        "conv_id",
        "part",
        "turn",
        "role",
        _head().alias("head"),
        _same().alias("same"),
        F.left("role", F.lit(1)).alias("initial"),
        (~F.col("text").rlike(f"[^{_WHITE_SPACE}]")).alias("blank"),
        (~F.col("text").rlike(rf"[.!?][{_WHITE_SPACE}]*\z")).alias("truncated"),
    )
    when = F.struct(F.col("turn").isNotNull(), F.col("turn"))
    # A text that comes again and again is one row here, and the join may divide its turns among tasks.
    firsts = small.groupBy("same").agg(F.min(when).alias("first"))
    small = small.join(firsts, "same").withColumn("later", when > F.col("first"))
    order = [F.col("conv_id"), F.col("part"), F.col("turn"), F.col("role"), F.col("head"), F.col("same")]
    parsed = small.repartition("conv_id", "part").sortWithinPartitions(*order).mapInArrow(_parse, _PARSED)
    chosen = parsed.repartition("conv_id").sortWithinPartitions("conv_id", "part").mapInArrow(_choose, _CHOSEN)
    return stored(chosen)


def repaired_turns(turns: DataFrame, plan: DataFrame) -> DataFrame:
    """The turns after the edits of plan_repairs(turns): conv_id, place, edit, role and text.

    place counts a conversation's turns from 0. Inserted turns have an empty text. Conversations of
    which nothing stays have no rows.
    """
    none = [F.lit(None).cast(kind).alias(name) for name, kind in (("audit", "string"), ("state", "int"), ("place", "long"))]
    edits = plan.select("conv_id", "part", F.lit(0).alias("kind"), F.lit(None).cast("long").alias("turn"), F.lit("").alias("role"), F.lit("").alias("text"), "audit", "state", "place")
    rows = _turns(turns).select("conv_id", "part", F.lit(1).alias("kind"), "turn", "role", "text", *none)
    both = edits.unionByName(rows).repartition("conv_id", "part")
    return both.sortWithinPartitions("conv_id", "part", "kind", "turn", "role", _head(), _same()).mapInArrow(_apply, _REPAIRED)


def summarize_repairs(plan: DataFrame) -> DataFrame:
    """One row for each conversation of plan_repairs: conv_id, faults, cost and the whole audit."""
    totals = [F.sum(name).alias(name) for name in ("blank", "duplicate", "truncated", "illegal", "cost")]
    parts = F.array_sort(F.collect_list(F.struct(F.col("part").isNotNull(), "part", "audit")))
    return plan.groupBy("conv_id").agg(*totals, F.array_join(F.transform(parts, lambda part: part["audit"]), "").alias("audit"))
