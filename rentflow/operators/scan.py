"""Ordered per-key scans that do not put a hot key into one task.

Every fold in the reservation flow is an ordered scan per key. A plain
``Window.partitionBy(key)`` sends all rows of a key to one task, and one car
may carry a large share of all traffic. Here the arrival sequence of such hot
keys is cut into *segments* (ranges of ``seq``). Rows are shuffled on
``(key, segment)``, each segment is scanned locally, and a small per-key scan
over segment summaries supplies what came before each segment. The scanned aggregates
are associative (max of a struct, sum), so the result is exact.

Only the per-key pass over segment summaries sees a whole key, and it holds
one row per segment: the row count divided by ``rows_per_segment``, not the
row count.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SEGMENT = "_seg"
# Default scan segment size, in rows over all keys.
DEFAULT_ROWS_PER_SEGMENT = 1_000_000


# The segment of keys that are not split.
WHOLE = -1


@dataclass(frozen=True)
class Segments:
    """Equal-width ranges of ``seq``, numbered from 0, for the keys in ``hot``; all other keys stay whole."""

    origin: int
    width: int
    hot: tuple[str, ...]

    def of(self, key: Column, seq: Column) -> Column:
        if not self.split:
            return F.lit(WHOLE).cast("long")
        ranged = F.floor((seq - F.lit(self.origin)) / F.lit(self.width)).cast("long")
        return F.when(key.isin(*self.hot), ranged).otherwise(F.lit(WHOLE).cast("long"))

    @property
    def split(self) -> bool:
        return bool(self.hot)


def plan_segments(*raw: DataFrame, rows_per_segment: int = DEFAULT_ROWS_PER_SEGMENT) -> Segments:
    """Choose the keys to split, those with more than ``rows_per_segment`` rows in ``raw``, and their segments.

    Parquet answers the first question, how many rows there are, from its
    footers. Only if a key could be hot are the rows counted per key, combined
    map-side. The driver gets one row per hot key: at most the number of rows
    divided by ``rows_per_segment``.
    """
    keys = [df.select("key", "seq") for df in raw]
    if sum(df.count() for df in keys) <= rows_per_segment:
        return Segments(0, 1, ())
    counted = [df.where(F.col("key").isNotNull()).groupBy("key").agg(F.min("seq").alias("lo"), F.max("seq").alias("hi"), F.count("*").alias("n")) for df in keys]
    every = counted[0]
    for part in counted[1:]:
        every = every.unionByName(part)
    hot = every.groupBy("key").agg(F.min("lo").alias("lo"), F.max("hi").alias("hi"), F.sum("n").alias("n")).where(F.col("n") > rows_per_segment).collect()
    if not hot:
        return Segments(0, 1, ())
    lo, hi = min(row["lo"] for row in hot), max(row["hi"] for row in hot)
    count = math.ceil(max(row["n"] for row in hot) / rows_per_segment)
    return Segments(lo, math.ceil((hi - lo + 1) / count), tuple(sorted(row["key"] for row in hot)))


@dataclass(frozen=True)
class Prefix:
    """A running aggregate per key in ``seq`` order.

    ``expr`` is the row's contribution (null contributes nothing); ``op`` is
    ``max`` or ``min`` (structs compare field by field) or ``sum``;
    ``inclusive`` says whether the current row counts.
    """

    name: str
    expr: Column
    op: str = "max"
    inclusive: bool = True


_AGGREGATES = {"max": F.max, "min": F.min, "sum": F.sum}


def _agg(op: str, c: Column) -> Column:
    return _AGGREGATES[op](c)


def keyed_prefix(
    df: DataFrame,
    prefixes: list[Prefix],
    segments: Segments,
    key: str | tuple[str, ...] = "key",
    order: tuple[str, ...] = ("seq",),
    ahead: bool = False,
) -> DataFrame:
    """Add one column per prefix: the aggregate over the key's rows up to this one.

    ``df`` must carry the segment column (see :func:`with_segment`), computed
    from the first ``order`` column. Further ``order`` columns break ties.
    With ``ahead`` the scan runs backwards, so each row sees what follows it.
    ``key`` may name several columns; in those, nulls are equal.
    """
    keys = [key] if isinstance(key, str) else list(key)

    def turned(name: str) -> Column:
        return F.col(name).desc() if ahead else F.col(name).asc()

    w = Window.partitionBy(*keys, SEGMENT).orderBy(*map(turned, order))
    incl = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    excl = w.rowsBetween(Window.unboundedPreceding, -1)
    contrib = {p.name: p.expr for p in prefixes}
    base = df.select("*", *[c.alias(f"_c_{n}") for n, c in contrib.items()])
    local = base.select(
        *df.columns,
        *[_agg(p.op, F.col(f"_c_{p.name}")).over(incl if p.inclusive else excl).alias(f"_l_{p.name}") for p in prefixes],
    )
    if not segments.split:
        return local.select(
            *df.columns,
            *[
                (F.coalesce(F.col(f"_l_{p.name}"), F.lit(0)) if p.op == "sum" else F.col(f"_l_{p.name}")).alias(p.name)
                for p in prefixes
            ],
        )
    summary = base.where(F.col(SEGMENT) != WHOLE).groupBy(*keys, SEGMENT).agg(*[_agg(p.op, F.col(f"_c_{p.name}")).alias(f"_s_{p.name}") for p in prefixes])
    before = Window.partitionBy(*keys).orderBy(turned(SEGMENT)).rowsBetween(Window.unboundedPreceding, -1)
    carry = summary.select(
        *keys, SEGMENT, *[_agg(p.op, F.col(f"_s_{p.name}")).over(before).alias(f"_p_{p.name}") for p in prefixes]
    )
    if len(keys) == 1:
        joined = local.join(carry, [*keys, SEGMENT], "left")
    else:
        carry = carry.withColumnsRenamed({k: f"_k_{k}" for k in [*keys, SEGMENT]})
        joined = local.join(carry, [F.col(k).eqNullSafe(F.col(f"_k_{k}")) for k in [*keys, SEGMENT]], "left")
    out = []
    for p in prefixes:
        lc, pc = F.col(f"_l_{p.name}"), F.col(f"_p_{p.name}")
        if p.op == "sum":
            out.append((F.coalesce(pc, F.lit(0)) + F.coalesce(lc, F.lit(0))).alias(p.name))
        else:
            out.append((F.greatest if p.op == "max" else F.least)(pc, lc).alias(p.name))
    return joined.select(*df.columns, *out)


def with_segment(df: DataFrame, segments: Segments) -> DataFrame:
    return df.withColumn(SEGMENT, segments.of(F.col("key"), F.col("seq")))
