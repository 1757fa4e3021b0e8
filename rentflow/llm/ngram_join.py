"""Similarity join of texts by their sets of word n-grams, with prefix trees.

Every text becomes a set of hashed n-grams under one global order, rarest first. Two sets that
are similar enough must share a gram among their first few, so only those travel. Pairs that
still can be similar form small families; the sets of a family meet in one prefix tree, which is
walked once for all of them together.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from rentflow.llm.components import components
from rentflow.llm.storage import stored
from rentflow.llm.text_batches import WHITE_SPACE, byte_codes, scrambled, text_runs, utf8, word_hashes

#: Counters for how common n-grams are, and the pieces they travel in. Fixed, whatever the input.
COUNTERS, PIECES = 1 << 22, 64
#: Gram groups up to this size give their possible pairs; larger ones are chained to one member.
SMALL_GROUP = 64
#: Members and grams of the sets that meet in one prefix tree. Larger families are dealt out in blocks.
TREE_SETS, TREE_GRAMS = 1000, 2_000_000
#: Rows of a few numbers each up to which a table is sent to all executors.
SENT_ROWS = 1_000_000
#: Bytes of sets that are handed on at once.
PACKED_BYTES = 8 << 20

_CODES = byte_codes(WHITE_SPACE)
_SHIFT = np.uint64(64 - COUNTERS.bit_length() + 1)
_CHAINED = 1 << 40


def gram_sets(column: pa.Array, size: int) -> list[np.ndarray]:
    """Sorted distinct hashes of each text's word n-grams; a shorter text is one gram as a whole."""
    words, _, bounds = word_hashes(*utf8(column), _CODES)
    spans = max(len(words) - size + 1, 0)
    grams = np.zeros(spans, np.uint64)
    for k in range(size):
        grams = grams * np.uint64(0x9E3779B97F4A7C15) + words[k : k + spans]
    grams = scrambled(grams)
    sets = []
    for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        if end - start >= size:
            found = np.sort(grams[start : end - size + 1])
            found = found[np.concatenate([[True], found[1:] != found[:-1]])]
        elif end > start:
            found = np.full(1, end - start, np.uint64)
            for at in range(start, end):
                found = scrambled(found + words[at : at + 1])
        else:
            found = np.zeros(0, np.uint64)
        sets.append(found)
    return sets


def _digest(grams: np.ndarray) -> int:
    """The same for equal sets."""
    return int(scrambled(grams + np.uint64(len(grams))).sum(dtype=np.uint64).view(np.int64))


def _batch(schema: pa.Schema, *columns) -> pa.RecordBatch:
    return pa.record_batch([pa.array(c, kind) for c, kind in zip(columns, schema.types)], schema=schema)


def _described(size: int):
    """Per text its set's size and digest; per task, how many sets hold the grams of each counter."""
    schema = pa.schema({"doc_id": pa.int64(), "grams": pa.int64(), "digest": pa.int64(), "piece": pa.int32(), "counts": pa.binary()})

    def run(batches):
        counts = np.zeros(COUNTERS, np.uint32)
        for part in text_runs(batches):
            sets = gram_sets(part.column("text"), size)
            none = [None] * len(sets)
            yield _batch(schema, part.column("doc_id"), [len(s) for s in sets], [_digest(s) for s in sets], none, none)
            counts += np.bincount(np.concatenate(sets) >> _SHIFT, minlength=COUNTERS).astype(np.uint32)
        if counts.any():
            packed = [zlib.compress(piece.tobytes(), 1) for piece in np.split(counts, PIECES)]
            none = [None] * PIECES
            yield _batch(schema, none, none, none, range(PIECES), packed)

    return run


def _added_up(batches) -> Iterator[pa.RecordBatch]:
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        for piece, packed in zip(batch.column("piece").to_pylist(), batch.column("counts")):
            counts = np.frombuffer(zlib.decompress(packed.as_buffer()), np.uint32)
            sums[piece] = sums[piece] + counts if piece in sums else counts
    yield pa.record_batch({"piece": pa.array(sums, pa.int32()), "counts": pa.array([s.tobytes() for s in sums.values()], pa.binary())})


def _commonness(described: DataFrame) -> np.ndarray:
    """How common the grams of each counter are over all texts: 16 MB at any size of the input."""
    pieces = described.where("piece is not null").select("piece", "counts").repartition("piece")
    common = np.zeros((PIECES, COUNTERS // PIECES), np.uint32)
    for row in pieces.mapInArrow(_added_up, "piece int, counts binary").collect():
        common[row["piece"]] = np.frombuffer(row["counts"], np.uint32)
    return common.reshape(-1)


def _first_grams(size: int, percent: int, common):
    """The rarest grams of each distinct set: any similar set has one of them among its own."""
    schema = pa.schema({"gram": pa.int64(), "node": pa.int64(), "grams": pa.int64()})

    def run(batches):
        seen: set[int] = set()
        for part in text_runs(batches):
            rows: list[tuple] = []
            for grams in gram_sets(part.column("text"), size):
                if len(grams) and (node := _digest(grams)) not in seen:
                    seen.add(node)
                    first = len(grams) - -(-percent * len(grams) // 100) + 1
                    order = np.lexsort((grams, common.value[grams >> _SHIFT]))[:first]
                    rows.append((grams[order].view(np.int64), node, len(grams)))
            if rows:
                lengths = [len(r[0]) for r in rows]
                yield _batch(schema, np.concatenate([r[0] for r in rows]), np.repeat([r[1] for r in rows], lengths), np.repeat([r[2] for r in rows], lengths))

    return run


def _possible_pairs(percent: int):
    """Pairs of sets that share a gram, from rows sorted by gram; sizes must allow the similarity."""
    schema = pa.schema({"a": pa.int64(), "b": pa.int64(), "grams_a": pa.int64(), "grams_b": pa.int64(), "shared": pa.int64()})

    def distinct(gram, node, grams):
        new = np.concatenate([[True], (gram[1:] != gram[:-1]) | (node[1:] != node[:-1])])
        return gram[new], node[new], grams[new]

    def pairs(gram, node, grams):
        starts = np.flatnonzero(np.concatenate([[True], gram[1:] != gram[:-1]]))
        lengths = np.diff(np.append(starts, len(gram)))
        for length in np.unique(lengths[lengths > 1]).tolist():
            rows = starts[lengths == length][:, None]
            if length <= SMALL_GROUP:
                i, j = np.triu_indices(length, 1)
                a, b, shared = (rows + i).ravel(), (rows + j).ravel(), 1
            else:
                a, b, shared = np.repeat(rows, length - 1), (rows + np.arange(1, length)).ravel(), _CHAINED
            if shared == 1:
                fit = 100 * np.minimum(grams[a], grams[b]) >= percent * np.maximum(grams[a], grams[b])
                a, b = a[fit], b[fit]
            for at in range(0, len(a), 100_000):
                x, y = a[at : at + 100_000], b[at : at + 100_000]
                yield _batch(schema, node[x], node[y], grams[x], grams[y], np.full(len(x), shared))

    def run(batches):
        rest = [np.zeros(0, np.int64)] * 3
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = [np.concatenate([r, c.to_numpy()]) for r, c in zip(rest, batch.columns)]
            cut = int(np.searchsorted(rows[0], rows[0][-1]))
            if cut:
                yield from pairs(*distinct(*(r[:cut] for r in rows)))
            rest = [r[cut:] for r in rows]
            if len(rest[0]) > 20_000:
                rest = distinct(*rest)
            if len(rest[0]) > 20_000:  # a very common gram: chain what has come, go on with its first members
                yield from pairs(*rest)
                rest = [r[: SMALL_GROUP + 1] for r in rest]
        if len(rest[0]):
            yield from pairs(*distinct(*rest))

    return run


def _spans(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Indices of many ranges in a row."""
    before = np.cumsum(lengths) - lengths
    return np.repeat(starts - before, lengths) + np.arange(int(lengths.sum()))


def similar_groups(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the number of its group: sets connected by links of percent similarity or more.

    The sets are paths in a prefix tree, commonest grams first. One walk keeps the overlap of every
    set with the path so far, so sets that begin alike share that work. A subtree is left out when
    the grams that remain in it can't lift any set of another group to the required overlap.
    """
    count, sizes = len(sets), np.array([len(s) for s in sets])
    _, gram, uses = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    rank = np.empty(len(uses), np.int64)
    rank[np.argsort(-uses, kind="stable")] = np.arange(len(uses))
    gram, owner = rank[gram], np.repeat(np.arange(count), sizes)
    several = gram < int((uses > 1).sum())
    gram, owner = gram[several], owner[several]
    order = np.argsort(gram, kind="stable")
    holders, held = owner[order], np.searchsorted(gram[order], np.arange(gram.max(initial=-1) + 2))
    order = np.lexsort((gram, owner))
    paths = np.split(gram[order], np.searchsorted(owner[order], np.arange(1, count)))
    leaves = np.array(sorted(range(count), key=lambda i: paths[i].astype(">u4").tobytes()))
    paths = [paths[i] for i in leaves]
    lengths, leaf_sizes = np.array([len(p) for p in paths]), sizes[leaves]
    group = np.arange(count)
    todo = [(0, count, 0, np.zeros(count, np.int64))]
    while todo:
        low, high, depth, overlap = todo.pop()
        one, other = paths[low], paths[high - 1]
        shortest = min(len(one), len(other))
        differ = np.flatnonzero(one[depth:shortest] != other[depth:shortest])
        end = depth + int(differ[0]) if len(differ) else shortest
        if end > depth:
            step = one[depth:end]
            overlap = overlap + np.bincount(holders[_spans(held[step], held[step + 1] - held[step])], minlength=count)
        most = overlap + (lengths[low:high].max() - end)
        reach = group[most * (100 + percent) >= percent * (sizes + leaf_sizes[low:high].min())]
        here = group[leaves[low:high]]
        if (here == here[0]).all() and (reach == here[0]).all():
            continue
        while low < high and lengths[low] == end:
            leaf = leaves[low]
            linked = np.unique(group[overlap * (100 + percent) >= percent * (sizes + sizes[leaf])])
            linked = np.union1d(linked, group[leaf : leaf + 1])
            if len(linked) > 1:
                group[np.isin(group, linked)] = linked[0]
            low += 1
        if low < high:
            branch = np.array([p[end] for p in paths[low:high]])
            cuts = [low, *(np.flatnonzero(branch[1:] != branch[:-1]) + low + 1).tolist(), high]
            todo += [(a, b, end, overlap) for a, b in zip(cuts, cuts[1:])]
    return group


def _trees(percent: int):
    schema = pa.schema({"a": pa.int64(), "b": pa.int64()})

    def run(table: pa.Table) -> pa.Table:
        nodes = table.column("node").to_numpy()
        nodes, first = np.unique(nodes, return_index=True)
        packed = table.column("packed").take(pa.array(first))
        group = similar_groups([np.frombuffer(p.as_buffer(), np.uint64) for p in packed], percent)
        return pa.table({"a": nodes, "b": nodes[group]}, schema=schema)

    return run


def _tree_names(family: int, block: int, blocks: int) -> Iterator[str]:
    """The trees in which a set meets all others of its family, one for each block."""
    if blocks == 1:
        yield str(family)
    else:
        for other in range(blocks):
            yield f"{family}-{min(block, other)}-{max(block, other)}"


def _packed_sets(size: int):
    """Each set once for every tree that it belongs to."""
    schema = pa.schema({"tree": pa.string(), "node": pa.int64(), "packed": pa.binary()})

    def run(batches):
        rows, held = [], 0
        for part in text_runs(batches):
            places = zip(*(part.column(name).to_pylist() for name in ("node", "family", "block", "blocks")))
            for grams, (node, *place) in zip(gram_sets(part.column("text"), size), places):
                if _digest(grams) != node:
                    continue
                packed = grams.tobytes()
                for tree in _tree_names(*place):
                    rows.append((tree, node, packed))
                    held += len(tree) + 8 + len(packed)
                    if held >= PACKED_BYTES:
                        yield _batch(schema, *zip(*rows))
                        rows, held = [], 0
        if rows:
            yield _batch(schema, *zip(*rows))

    return run


def _sent(frame: DataFrame, rows: int) -> DataFrame:
    return F.broadcast(frame) if rows <= SENT_ROWS else frame


def _grouped(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Per row of docs: doc_id, grams and digest of its set, label of its group and least doc_id there; no group for a blank text."""
    spark: SparkSession = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    described = stored(docs.mapInArrow(_described(words), "doc_id long, grams long, digest long, piece int, counts binary"))
    common = spark.sparkContext.broadcast(_commonness(described))
    described = described.where("piece is null").select("doc_id", "grams", "digest")

    first = docs.mapInArrow(_first_grams(words, percent, common), "gram long, node long, grams long")
    pairs = first.repartition("gram").sortWithinPartitions("gram", "node").mapInArrow(
        _possible_pairs(percent), "a long, b long, grams_a long, grams_b long, shared long"
    )
    pairs = pairs.groupBy("a", "b", "grams_a", "grams_b").agg(F.sum("shared").alias("shared"))
    # Common grams up to the end of one set's first grams are counted in shared; the rest of that set is all that can follow.
    rest = f"greatest(({percent} * grams_a + 99) div 100, ({percent} * grams_b + 99) div 100) - 1"
    needed = f"({percent} * (grams_a + grams_b) + {99 + percent}) div {100 + percent}"
    families = components(pairs.where(f"shared + {rest} >= {needed}").select("a", "b"))

    one_each = described.where("doc_id is not null").groupBy("digest").agg(F.min("doc_id").alias("doc_id"), F.first("grams").alias("grams"))
    members = stored(
        families.join(one_each, families["node"] == one_each["digest"]).select("doc_id", "node", "grams", F.col("component").alias("family"))
    )
    blocks = members.groupBy("family").agg(F.count("*").alias("sets"), F.sum("grams").alias("total")).select(
        "family", "total", F.greatest(F.ceil(F.col("sets") / TREE_SETS), F.ceil(F.col("total") / TREE_GRAMS)).alias("blocks")
    )
    size = blocks.agg(F.sum(F.when(F.col("blocks") == 1, F.col("total"))).alias("total")).first()["total"] or 0
    shared_trees = size // (TREE_GRAMS // 4) + 1
    # Small families share trees, which are numbered; the trees of a large one are named where its texts are read.
    family = F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("family"), F.lit(shared_trees))).otherwise(F.col("family"))
    block = F.pmod(F.xxhash64("node"), F.col("blocks"))
    wanted = members.join(blocks.drop("total"), "family").select("doc_id", "node", family.alias("family"), block.alias("block"), "blocks")
    texts = docs.join(_sent(wanted, members.count()), "doc_id")
    links = (
        texts.mapInArrow(_packed_sets(words), "tree string, node long, packed binary")
        .groupBy("tree")
        .applyInArrow(_trees(percent), "a long, b long")
    )
    groups = components(links)

    labelled = described.join(groups, described["digest"] == groups["node"], "left").select(
        "doc_id", "grams", "digest", F.when(F.col("grams") > 0, F.coalesce("component", "digest")).alias("label")
    )
    least = labelled.where("label is not null").groupBy("label").agg(F.min("doc_id").alias("least"))
    return labelled.join(least, "label", "left").select("doc_id", "grams", "digest", "label", "least")


def near_duplicate_groups(docs: DataFrame, *, words: int = 5, percent: int = 80) -> DataFrame:
    """Group texts whose sets of word n-grams overlap by percent of their union or more.

    docs has doc_id and text; other columns are ignored. Words are split at ASCII white space and
    A-Z count as a-z. Returns one row per row of docs: doc_id, n_shingles (size of its set) and
    component_id, the smallest doc_id reachable over links, itself included. Null, empty and blank
    texts have no n-grams and stand alone, and so does a row without doc_id. Texts with fewer
    words than an n-gram are one gram as a whole. Repeated rows count as copies.

    The result is exact but for collisions of 64-bit hashes. How common a gram is only settles the
    order of the grams, never which pairs are found.
    """
    return _grouped(docs, words, percent).select(
        "doc_id",
        F.col("grams").alias("n_shingles"),
        F.when(F.col("doc_id").isNotNull(), F.coalesce("least", "doc_id")).alias("component_id"),
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return near_duplicate_groups(spark.read.parquet(f"{folder}/documents.parquet"), words=3, percent=90)


def _with_digests(size: int):
    """The rows with the digest of their text's set, null for a blank text."""

    def run(batches):
        for part in text_runs(batches):
            digests = [_digest(grams) if len(grams) else None for grams in gram_sets(part.column("text"), size)]
            yield part.append_column("set_digest", pa.array(digests, pa.int64()))

    return run


def without_near_duplicates(docs: DataFrame, *, words: int = 5, percent: int = 80) -> DataFrame:
    """The documents, with all their columns, less those with a near duplicate of smaller doc_id.

    Of each group of near_duplicate_groups the document with the smallest doc_id stays. If several
    rows of a group share that doc_id, one of them stays; rows of other groups are not touched by it.
    """
    groups = _grouped(docs, words, percent).where("doc_id is not null")
    groups = stored(groups.groupBy("doc_id", "digest", "label", "least").agg(F.count("*").alias("rows")))
    ids = groups.groupBy("doc_id").agg(F.sum("rows").alias("rows"), F.max(F.col("least") < F.col("doc_id")).alias("copy"))
    apart = stored(ids.where("copy or rows > 1").select("doc_id", "rows"))
    left = docs.join(_sent(apart.select("doc_id"), apart.count()), "doc_id", "left_anti").select(docs.columns)
    repeated = apart.where("rows > 1").select("doc_id")
    if repeated.isEmpty():
        return left
    # A repeated doc_id does not tell its rows apart, so these are chosen by their sets as well.
    again = docs.join(repeated, "doc_id", "left_semi").select(docs.columns)
    again = again.mapInArrow(_with_digests(words), StructType([*docs.schema.fields, StructField("set_digest", LongType())]))
    firsts = groups.join(repeated, "doc_id", "left_semi").where("least = doc_id").groupBy("label", "doc_id").agg(F.min("digest").alias("set_digest"))
    chosen = again.join(firsts, ["doc_id", "set_digest"], "left_semi").dropDuplicates(["doc_id", "set_digest"])
    return left.unionByName(chosen.select(docs.columns)).unionByName(again.where("set_digest is null").select(docs.columns))
