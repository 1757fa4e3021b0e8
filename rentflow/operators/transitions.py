"""The reservation state machine over joined commands.

Per car, commands are folded in ``seq`` order from an all-null state. A car
is free when its flag is null or false; only the exact action ``RESERVE``
reserves, anything else cancels; users compare exactly and null-safely.

Whether a command is accepted depends on which earlier ones were, so this
fold is sequential and cannot be written with window functions. It runs
as a small Python kernel over Arrow batches of rows sorted by
``(key, segment, seq)``: one pass per partition, state carried across
batches, no per-group Python call.

Hot keys are split like the other scans. For each ``(key, segment)`` a first
pass computes the segment's *transfer table* in one forward pass: the exit
state for each entry state that can make a difference (free, or held by a
user who cancels in the segment; any other holder passes through unchanged).
A per-key pass over those small tables in segment order gives every segment
its entry state, and a final pass decides each command. No pass holds more
than one segment's table, one row per entry state, in memory.
"""

from __future__ import annotations

from collections.abc import Iterator
from datetime import datetime

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rentflow.operators import scan

RESERVE = "RESERVE"

RESERVED = "RESERVED"
NOT_RESERVED = "NOT_RESERVED"
ALREADY_YOURS = "ALREADY_YOURS"
HELD_BY_OTHER = "HELD_BY_OTHER"
RELEASED = "RELEASED"
NOT_YOURS = "NOT_YOURS"
ACCEPTED = (RESERVED, RELEASED)
REJECTED = (NOT_RESERVED, ALREADY_YOURS, HELD_BY_OTHER, NOT_YOURS)

_EPOCH = datetime(1970, 1, 1)


def micros_of(text: str) -> int:
    """Microseconds since 1970-01-01T00:00:00 of zone-less ``yyyy-MM-ddTHH:mm:ss`` text."""
    delta = datetime.fromisoformat(text) - _EPOCH
    return (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds


def decide(held: bool, holder: str | None, reserve: bool, user: str | None) -> str:
    """Outcome of one command against a car that is free (``held`` false) or held by ``holder``."""
    if not held:
        return RESERVED if reserve else NOT_RESERVED
    if reserve:
        return ALREADY_YOURS if user == holder else HELD_BY_OTHER
    return RELEASED if user == holder else NOT_YOURS


class CarState:
    """Reservation state of one car.

    ``flag`` is None (never decided), True or False; ``time`` is in micros;
    ``since`` is the seq of the grant that opened the current hold.
    """

    __slots__ = ("flag", "renter", "model", "time", "since")

    def __init__(self, flag=None, renter=None, model=None, time=None, since=None):
        self.flag, self.renter, self.model, self.time, self.since = flag, renter, model, time, since

    def step(self, seq: int, reserve: bool, user, model, time, now: int) -> tuple[str, object, object]:
        """Apply one command; returns the outcome, the holder before it and the seq of the hold it touched."""
        holder = self.renter
        hold = self.since
        outcome = decide(self.flag is True, holder, reserve, user)
        if outcome == RESERVED:
            self.flag, self.renter, self.model, self.time, self.since = True, user, model, time, seq
            hold = seq
        elif outcome == RELEASED:
            self.flag, self.renter, self.model, self.time, self.since = False, None, model, time, None
        elif self.time is None:
            self.time = now
        return outcome, holder, hold


# Columns the kernels read from a command row.
COMMAND_INPUT = ["key", scan.SEGMENT, "seq", "user_name", "car_model", "date_time", "required_action"]

# Command columns carried through the deciding pass unchanged.
PASS_THROUGH = [
    T.StructField("key", T.StringType()),
    T.StructField("seq", T.LongType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("cause", T.StringType()),
    T.StructField("request_seq", T.LongType()),
    T.StructField("user_name", T.StringType()),
    T.StructField("required_action", T.StringType()),
    T.StructField("car_model", T.StringType()),
    T.StructField("date_time", T.TimestampNTZType()),
]

_STATE_FIELDS = [
    T.StructField("state_reserved", T.BooleanType()),
    T.StructField("state_renter", T.StringType()),
    T.StructField("state_model", T.StringType()),
    T.StructField("state_time", T.TimestampNTZType()),
    T.StructField("state_since", T.LongType()),
]

DECISION_SCHEMA = T.StructType(
    [
        *PASS_THROUGH,
        T.StructField("outcome", T.StringType()),
        T.StructField("holder_before", T.StringType()),
        T.StructField("renter_name", T.StringType()),
        T.StructField("is_reserved", T.BooleanType()),
        T.StructField("state_car_model", T.StringType()),
        T.StructField("state_date_time", T.TimestampNTZType()),
        T.StructField("hold_seq", T.LongType()),
    ]
)

TRANSFER_SCHEMA = T.StructType(
    [
        T.StructField("key", T.StringType()),
        T.StructField(scan.SEGMENT, T.LongType()),
        T.StructField("entry_held", T.BooleanType()),
        T.StructField("entry_user", T.StringType()),
        T.StructField("exit_held", T.BooleanType()),
        T.StructField("exit_user", T.StringType()),
        T.StructField("accepted", T.BooleanType()),
        *_STATE_FIELDS,
    ]
)

ENTRY_SCHEMA = T.StructType(
    [
        T.StructField("key", T.StringType()),
        T.StructField(scan.SEGMENT, T.LongType()),
        *_STATE_FIELDS,
    ]
)


def _time_micros(arr: pa.Array) -> list:
    return arr.cast(pa.timestamp("us")).cast(pa.int64()).to_pylist()


def _ntz(values: list) -> pa.Array:
    return pa.array(values, pa.int64()).cast(pa.timestamp("us"))


def _is_reserve(arr: pa.Array) -> list:
    return [a == RESERVE for a in arr.to_pylist()]


def _decide_batches(now: int, with_entry: bool):
    """Kernel of the deciding pass. Rows are sorted by (key, segment, header first, seq)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrow = _arrow_schema(DECISION_SCHEMA)
        current = None
        state = CarState()
        for batch in batches:
            keys = batch.column("key").to_pylist()
            segs = batch.column(scan.SEGMENT).to_pylist()
            seqs = batch.column("seq").to_pylist()
            users = batch.column("user_name").to_pylist()
            models = batch.column("car_model").to_pylist()
            times = _time_micros(batch.column("date_time"))
            reserves = _is_reserve(batch.column("required_action"))
            if with_entry:
                hdr = batch.column("_hdr").to_pylist()
                e_flag = batch.column("state_reserved").to_pylist()
                e_renter = batch.column("state_renter").to_pylist()
                e_model = batch.column("state_model").to_pylist()
                e_time = _time_micros(batch.column("state_time"))
                e_since = batch.column("state_since").to_pylist()
            out_outcome, out_holder, out_hold = [], [], []
            out_flag, out_renter, out_model, out_time = [], [], [], []
            for i in range(len(keys)):
                group = (keys[i], segs[i])
                if group != current:
                    current = group
                    state = CarState()
                if with_entry and hdr[i] == 0:
                    state = CarState(e_flag[i], e_renter[i], e_model[i], e_time[i], e_since[i])
                    continue
                outcome, holder, hold = state.step(seqs[i], reserves[i], users[i], models[i], times[i], now)
                out_outcome.append(outcome)
                out_holder.append(holder)
                out_hold.append(hold)
                out_flag.append(state.flag)
                out_renter.append(state.renter)
                out_model.append(state.model)
                out_time.append(state.time)
            rows = batch.filter(pa.array([h == 1 for h in hdr], pa.bool_())) if with_entry else batch
            carried = [rows.column(f.name).cast(arrow.field(f.name).type) for f in PASS_THROUGH]
            yield pa.RecordBatch.from_arrays(
                [
                    *carried,
                    pa.array(out_outcome, pa.string()),
                    pa.array(out_holder, pa.string()),
                    pa.array(out_renter, pa.string()),
                    pa.array(out_flag, pa.bool_()),
                    pa.array(out_model, pa.string()),
                    _ntz(out_time),
                    pa.array(out_hold, pa.int64()),
                ],
                schema=arrow,
            )

    return run


def _arrow_schema(schema: T.StructType) -> pa.Schema:
    mapping = {
        T.StringType: pa.string(),
        T.LongType: pa.int64(),
        T.BooleanType: pa.bool_(),
        T.TimestampNTZType: pa.timestamp("us"),
        T.TimestampType: pa.timestamp("us", tz="UTC"),
    }
    return pa.schema([pa.field(f.name, mapping[type(f.dataType)]) for f in schema.fields])


_FREE = ("free",)
# Rows per Arrow batch a kernel emits.
_OUT_ROWS = 8192


class TransferBuilder:
    """The transfer table of one segment, built in a single forward pass.

    Every entry state that can matter (free, or held by a user who cancels
    in the segment) is followed at once. Entry states whose paths reach the
    same state by the same accepted command are merged (union-find), and a
    merge happens only at an accepted command, so the work is linear in the
    commands and the memory linear in the distinct users, not in the rows.
    An entry held by a user who never cancels passes through unchanged and
    is left out of the table.
    """

    def __init__(self):
        self.parent: list[int] = []
        self.info: list[list] = []
        self.at: dict = {}
        self.entries: dict = {}
        g = self._new(False, None, None)
        self.entries[_FREE] = g
        self.at[_FREE] = [g]

    def _new(self, held, holder, accepted) -> int:
        self.parent.append(len(self.parent))
        self.info.append([held, holder, accepted])
        return len(self.parent) - 1

    def _find(self, g: int) -> int:
        root = g
        while self.parent[root] != root:
            root = self.parent[root]
        while self.parent[g] != root:
            self.parent[g], g = root, self.parent[g]
        return root

    def _merge(self, groups: list[int], held, holder, accepted) -> int:
        root = groups[0]
        for g in groups[1:]:
            self.parent[g] = root
        self.info[root] = [held, holder, accepted]
        return root

    def add(self, reserve: bool, user, accepted: tuple) -> None:
        """Feed one command; ``accepted`` describes it in case a path accepts it."""
        if reserve:
            free = self.at.pop(_FREE, None)
            if free:
                self.at.setdefault(("held", user), []).append(self._merge(free, True, user, accepted))
            return
        key = ("held", user)
        held = self.at.pop(key, [])
        if key not in self.entries:
            # The first cancel by this user: the entry "held by user" joins in, still untouched.
            g = self._new(True, user, None)
            self.entries[key] = g
            held.append(g)
        if held:
            self.at.setdefault(_FREE, []).append(self._merge(held, False, None, accepted))

    def rows(self):
        """(entry_held, entry_user, exit_held, exit_user, accepted command or None) per entry state."""
        for entry, g in self.entries.items():
            held, holder, accepted = self.info[self._find(g)]
            if entry is _FREE:
                yield False, None, held, holder, accepted
            else:
                yield True, entry[1], held, holder, accepted


def segment_transfer(reserves: list, users: list, models: list, times: list, seqs: list | None = None) -> list[tuple]:
    """Transfer table of a list of commands (see :class:`TransferBuilder`)."""
    builder = TransferBuilder()
    for i, reserve in enumerate(reserves):
        builder.add(reserve, users[i], (reserve, users[i], models[i], times[i], seqs[i] if seqs else i))
    return list(builder.rows())


def _empty(schema: T.StructType) -> dict[str, list]:
    return {f.name: [] for f in schema.fields}


def _transfer_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Kernel of the summary pass: one transfer table per (key, segment), rows streamed through."""
    out = _empty(TRANSFER_SCHEMA)
    group = None
    builder = None

    def emit():
        for entry_held, entry_user, exit_held, exit_user, acc in builder.rows():
            out["key"].append(group[0])
            out[scan.SEGMENT].append(group[1])
            out["entry_held"].append(entry_held)
            out["entry_user"].append(entry_user)
            out["exit_held"].append(exit_held)
            out["exit_user"].append(exit_user)
            out["accepted"].append(acc is not None)
            if acc is not None:
                reserve, user, model, time, seq = acc
                out["state_reserved"].append(bool(reserve))
                out["state_renter"].append(user if reserve else None)
                out["state_model"].append(model)
                out["state_time"].append(time)
                out["state_since"].append(seq if reserve else None)
            else:
                for name in ("state_reserved", "state_renter", "state_model", "state_time", "state_since"):
                    out[name].append(None)

    for batch in batches:
        keys = batch.column("key").to_pylist()
        segs = batch.column(scan.SEGMENT).to_pylist()
        seqs = batch.column("seq").to_pylist()
        users = batch.column("user_name").to_pylist()
        models = batch.column("car_model").to_pylist()
        times = _time_micros(batch.column("date_time"))
        reserves = _is_reserve(batch.column("required_action"))
        for i in range(len(keys)):
            g = (keys[i], segs[i])
            if g != group:
                if builder is not None:
                    emit()
                group, builder = g, TransferBuilder()
            builder.add(reserves[i], users[i], (reserves[i], users[i], models[i], times[i], seqs[i]))
        if len(out["key"]) >= _OUT_ROWS:
            yield _batch_of(out, TRANSFER_SCHEMA)
            out = _empty(TRANSFER_SCHEMA)
    if builder is not None:
        emit()
    yield _batch_of(out, TRANSFER_SCHEMA)


def _batch_of(cols: dict[str, list], schema: T.StructType) -> pa.RecordBatch:
    arrow = _arrow_schema(schema)
    arrays = []
    for field in arrow:
        if pa.types.is_timestamp(field.type):
            arrays.append(_ntz(cols[field.name]))
        else:
            arrays.append(pa.array(cols[field.name], field.type))
    return pa.RecordBatch.from_arrays(arrays, schema=arrow)


def _entry_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Kernel of the per-key pass: walk transfer tables in segment order, emit each segment's entry state.

    Rows arrive sorted by (key, segment); only one segment's table is held at a time.
    """
    out = _empty(ENTRY_SCHEMA)
    key = seg = None
    state = CarState()
    table: dict = {}

    def close():
        nonlocal state
        out["key"].append(key)
        out[scan.SEGMENT].append(seg)
        out["state_reserved"].append(state.flag)
        out["state_renter"].append(state.renter)
        out["state_model"].append(state.model)
        out["state_time"].append(state.time)
        out["state_since"].append(state.since)
        entry = (True, state.renter) if state.flag is True else (False, None)
        r = table.get(entry)
        if r is not None and r[0]:
            state = CarState(*r[1:])

    names = ("key", scan.SEGMENT, "entry_held", "entry_user", "accepted", "state_reserved", "state_renter", "state_model")
    for batch in batches:
        cols = [batch.column(n).to_pylist() for n in names]
        times = _time_micros(batch.column("state_time"))
        since = batch.column("state_since").to_pylist()
        for i in range(batch.num_rows):
            k, sg = cols[0][i], cols[1][i]
            if k != key or sg != seg:
                if key is not None:
                    close()
                if k != key:
                    state = CarState()
                key, seg, table = k, sg, {}
            table[(cols[2][i], cols[3][i])] = (cols[4][i], cols[5][i], cols[6][i], cols[7][i], times[i], since[i])
        if len(out["key"]) >= _OUT_ROWS:
            yield _batch_of(out, ENTRY_SCHEMA)
            out = _empty(ENTRY_SCHEMA)
    if key is not None:
        close()
    yield _batch_of(out, ENTRY_SCHEMA)


def _entry_states(commands: DataFrame) -> DataFrame:
    """The car's state at the start of each of its segments (see :data:`ENTRY_SCHEMA`)."""
    transfers = (
        commands.where(F.col(scan.SEGMENT) != scan.WHOLE)
        .select(*COMMAND_INPUT)
        .repartition("key", scan.SEGMENT)
        .sortWithinPartitions("key", scan.SEGMENT, "seq")
        .mapInArrow(_transfer_batches, TRANSFER_SCHEMA)
    )
    return transfers.repartition("key").sortWithinPartitions("key", scan.SEGMENT).mapInArrow(_entry_batches, ENTRY_SCHEMA)


def _headed(commands: DataFrame, entries: DataFrame) -> DataFrame:
    """Commands sorted by (key, segment, seq), the segments of split cars led by their row of ``entries`` (``_hdr`` 0)."""
    rows = commands.withColumn("_hdr", F.lit(1)).unionByName(entries.withColumn("_hdr", F.lit(0)), allowMissingColumns=True)
    return rows.repartition("key", scan.SEGMENT).sortWithinPartitions("key", scan.SEGMENT, "_hdr", "seq")


def decide_commands(commands: DataFrame, segments: scan.Segments, now: str) -> DataFrame:
    """Decide every command; one row per command with the outcome and the state afterwards.

    ``commands`` carries the command columns of :data:`PASS_THROUGH` and the
    segment. Returns :data:`DECISION_SCHEMA` columns. A rejection keeps the
    previous state, except that a missing time becomes ``now`` and stays stored.
    """
    now_us = micros_of(now)
    carried = [f.name for f in PASS_THROUGH]
    cmd = commands.select(*carried, scan.SEGMENT)
    if not segments.split:
        ordered = cmd.repartition("key", scan.SEGMENT).sortWithinPartitions("key", scan.SEGMENT, "seq")
        return ordered.mapInArrow(_decide_batches(now_us, with_entry=False), DECISION_SCHEMA)
    return _headed(cmd, _entry_states(cmd)).mapInArrow(_decide_batches(now_us, with_entry=True), DECISION_SCHEMA)


COMPARISON_SCHEMA = T.StructType(
    [
        T.StructField("key", T.StringType()),
        T.StructField("seq", T.LongType()),
        *[T.StructField(n, T.StringType()) for n in ("user_name", "stored_action", "own_action", "outcome", "own_outcome")],
    ]
)


def _compare_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Kernel of the comparison: two states per car, one fed with each action; rows whose outcomes differ."""
    out = _empty(COMPARISON_SCHEMA)
    current = None
    names = ("key", scan.SEGMENT, "seq", "user_name", "required_action", "own_action")
    entry_names = ("state_reserved", "state_renter", "own_reserved", "own_renter")
    for batch in batches:
        headed = "_hdr" in batch.schema.names
        cols = [batch.column(n).to_pylist() for n in names]
        entries = zip(*[batch.column(n).to_pylist() for n in ("_hdr", *entry_names)]) if headed else ()
        for i, (key, seg, seq, user, stored_action, own_action) in enumerate(zip(*cols)):
            if (key, seg) != current:
                current = (key, seg)
                stored, own = CarState(), CarState()
            if headed:
                hdr, reserved, renter, own_reserved, own_renter = next(entries)
                if hdr == 0:
                    stored, own = CarState(reserved, renter), CarState(own_reserved, own_renter)
                    continue
            outcome = stored.step(seq, stored_action == RESERVE, user, None, 0, 0)[0]
            own_outcome = own.step(seq, own_action == RESERVE, user, None, 0, 0)[0]
            if outcome != own_outcome:
                for name, value in zip(COMPARISON_SCHEMA.names, (key, seq, user, stored_action, own_action, outcome, own_outcome)):
                    out[name].append(value)
        if len(out["key"]) >= _OUT_ROWS:
            yield _batch_of(out, COMPARISON_SCHEMA)
            out = _empty(COMPARISON_SCHEMA)
    yield _batch_of(out, COMPARISON_SCHEMA)


def compare_actions(commands: DataFrame, segments: scan.Segments) -> DataFrame:
    """Commands whose outcome would differ if all were decided by ``own_action`` instead of ``required_action``.

    Both state machines run over the commands in the same pass, each with its
    own car state. Cars that are split get an entry state per machine.
    """
    cmd = commands.select(*COMMAND_INPUT, "own_action")
    if not segments.split:
        ordered = cmd.repartition("key", scan.SEGMENT).sortWithinPartitions("key", scan.SEGMENT, "seq")
        return ordered.mapInArrow(_compare_batches, COMPARISON_SCHEMA)
    stored = _entry_states(cmd).select("key", scan.SEGMENT, "state_reserved", "state_renter")
    own = _entry_states(cmd.withColumn("required_action", F.col("own_action"))).select(
        "key", scan.SEGMENT, F.col("state_reserved").alias("own_reserved"), F.col("state_renter").alias("own_renter")
    )
    return _headed(cmd, stored.join(own, ["key", scan.SEGMENT])).mapInArrow(_compare_batches, COMPARISON_SCHEMA)
