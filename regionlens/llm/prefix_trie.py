"""The trie of conversations by their first turns, with figures for every node.

Conversations that begin alike share a node for each turn they have in common.
Turns become ids of 127 bits, and conversations are dealt out by range of their
ids, so that each shard holds neighbours.  Within a shard, a matrix with a row
of turn ids for each conversation, padded to equal length, is sorted.  A row
starts a new node at each column from the first that differs from the row above;
sums over the rows from one start to the next give the node's figures.

A node whose conversations lie in several shards is on the edge of each.  Every
shard knows how many turns its first and last conversations share with those
beside them, counts only what begins or ends in it, and the parts add up.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from regionlens.llm.components import saved

TURNS_PER_SHARD = 200_000
# Columns of the matrix held at a time: long conversations don't widen it for all.
COLUMNS = 16
# Ids of ended conversations in one row, while they travel to be hashed together.
IDS_TOGETHER = 256

_WORD = r"[^\x20\x09-\x0D]+"
_NO_ENDS = hashlib.sha256(b"").hexdigest()
_NODES = ("shard int, key binary, parent_key binary, depth long, conv_id long, parent_conv_id long, n_convs long, "
          "n_children long, n_leaves long, saved_tokens long, ends_sha256 string, part int, ends string")
_SUMS = ("n_convs", "n_children", "n_leaves", "saved_tokens")


def turn_sequences(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """``(conv_id, turns, words)``: each conversation's turn ids and word counts
    in order of ``turn``, null first.  Turns of equal number follow in the order
    of their ids.  ``conversations`` names further ids, which may have no turn."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    # Non-negative, so that -1 is free for padding.
    first, second = F.shiftrightunsigned(F.xxhash64(role, text), 1), F.xxhash64(F.lit(1), role, text)
    turn = F.struct("turn", first.alias("a"), second.alias("b"), F.regexp_count(text, F.lit(_WORD)).alias("words"))
    rows = turns.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id"), turn.alias("row"))
    if conversations is not None:
        rows = rows.unionByName(conversations.where("conv_id is not null").select(
            F.col("conv_id").cast("long").alias("conv_id"), F.lit(None).cast(rows.schema["row"].dataType).alias("row")))
    ordered = F.sort_array(F.collect_list("row"))
    return rows.groupBy("conv_id").agg(ordered.alias("rows")).select(
        "conv_id", F.transform("rows", lambda r: F.struct(r["a"].alias("a"), r["b"].alias("b"))).alias("turns"),
        F.col("rows.words").alias("words"))


def _shared_turns(one: str, other: str):
    """How many turns two sequences have in common from the start; -1 without a second one."""
    same = F.zip_with(one, other, lambda x, y: x.eqNullSafe(y))
    differs = F.array_position(same, F.lit(False))
    return F.when(F.col(other).isNull(), -1).when(differs == 0, F.size(one)).otherwise(differs - 1).cast("int")


def _edges(rows: DataFrame) -> DataFrame:
    """``(shard, before, after)``: turns that a shard's first and last
    conversations share with their neighbours in other shards."""
    ends = rows.groupBy("shard").agg(F.min("turns").alias("first"), F.max("turns").alias("last"))
    # One row for each shard.
    by_shard = Window.orderBy("shard")
    beside = ends.withColumns({"previous": F.lag("last").over(by_shard), "next": F.lead("first").over(by_shard)})
    return beside.select("shard", _shared_turns("first", "previous").alias("before"),
                         _shared_turns("last", "next").alias("after"))


class _Level:
    """All nodes of one depth in a shard, in sorted order."""

    def __init__(self, parent: np.ndarray, n_convs: np.ndarray, conv_id: np.ndarray, words: np.ndarray):
        self.parent, self.n_convs, self.conv_id, self.words = parent, n_convs, conv_id, words


def _levels(conv_ids: np.ndarray, starts: np.ndarray, lengths: np.ndarray, turns: np.ndarray, words: np.ndarray
            ) -> tuple[list[_Level], np.ndarray, np.ndarray]:
    """The nodes by depth, the order of the conversations, and the number of
    the node, in its level, at which each conversation ends.  ``conv_ids``
    ascend; conversation ``i`` has ``lengths[i]`` turns from ``starts[i]``."""
    order = np.arange(len(conv_ids))
    last_node = np.zeros(len(conv_ids), np.int64)
    levels = [_Level(np.zeros(1, np.int64), np.array([len(conv_ids)]), conv_ids[:1], np.zeros(1, np.int64))]
    places = np.flatnonzero(lengths > 0)
    node = np.zeros(len(places), np.int64)
    done = 0
    # Ended conversations stay in front of those that go on from the same node.
    order = np.r_[order[lengths == 0], order[places]]
    places = np.arange(len(order) - len(places), len(order))
    while len(places):
        rows = order[places]
        column = done + np.arange(COLUMNS)
        open_ = column < lengths[rows, None]
        at = np.where(open_, starts[rows, None] + column, 0)
        matrix = np.where(open_[..., None], turns[at], -1)
        sort = np.lexsort((*matrix.reshape(len(rows), -1).T[::-1], node))
        rows, matrix, open_, at, node = rows[sort], matrix[sort], open_[sort], at[sort], node[sort]
        order[places] = rows
        changes = np.ones(open_.shape, bool)
        changes[1:] = (matrix[1:] != matrix[:-1]).any(axis=2)
        changes[1:, 0] |= node[1:] != node[:-1]
        begins = np.logical_or.accumulate(changes, axis=1)
        for j in range(COLUMNS):
            inside = np.flatnonzero(open_[:, j])
            if not len(inside):
                break
            heads = np.flatnonzero(begins[inside, j])
            levels.append(_Level(node[inside[heads]], np.diff(heads, append=len(inside)),
                                 np.minimum.reduceat(conv_ids[rows[inside]], heads), words[at[inside[heads], j]]))
            node[inside] = np.repeat(np.arange(len(heads)), levels[-1].n_convs)
        last_node[rows] = node
        # A row that ended here has no place in the next columns.
        done += COLUMNS
        goes_on = lengths[rows] > done
        places, node = places[goes_on], node[goes_on]
    return levels, order, last_node


def _keys(turns: np.ndarray) -> list[bytes]:
    """A digest for every number of first turns, none included."""
    digest = hashlib.blake2b(digest_size=16)
    keys = [digest.digest()]
    for turn in turns:
        digest.update(turn.tobytes())
        keys.append(digest.digest())
    return keys


def _shard_nodes(table: pa.Table) -> pa.Table:
    """The nodes of one shard.  Those it shares with others have a ``key``, and
    their ended conversations follow in ``ends`` for hashing."""
    table = table.combine_chunks().sort_by("conv_id")
    column = {name: table.column(name).combine_chunks() for name in ("conv_id", "turns", "words")}
    conv_ids = column["conv_id"].to_numpy()
    lengths = np.diff(column["turns"].offsets.to_numpy())
    flat = column["turns"].flatten()
    turns = np.stack([flat.field(i).to_numpy(zero_copy_only=False) for i in (0, 1)], axis=1).reshape(-1, 2)
    words = column["words"].flatten().to_numpy(zero_copy_only=False).astype(np.int64)
    starts = np.cumsum(lengths) - lengths
    levels, order, last_node = _levels(conv_ids, starts, lengths, turns, words)
    shard, before, after = (table.column(c)[0].as_py() for c in ("shard", "before", "after"))
    first, last = order[0], order[-1]
    first_keys = _keys(turns[starts[first]:starts[first] + max(before, 0)]) if before >= 0 else []
    last_keys = _keys(turns[starts[last]:starts[last] + max(after, 0)]) if after >= 0 else []

    ends: dict[tuple[int, int], list[int]] = {}
    for row in order:
        ends.setdefault((int(lengths[row]), int(last_node[row])), []).append(int(conv_ids[row]))

    out = []
    children = leaves = tokens = np.zeros(0, np.int64)
    for depth in range(len(levels) - 1, -1, -1):
        level = levels[depth]
        size = len(level.n_convs)
        begun, ended = np.ones(size, np.int64), np.ones(size, bool)
        keys: list[bytes | None] = [None] * size
        if depth < len(first_keys):
            begun[0], keys[0] = 0, first_keys[depth]
        if depth < len(last_keys):
            ended[-1], keys[-1] = False, last_keys[depth]
        # What the level below handed up: nodes that begin here, and their subtrees.
        counted = np.zeros((4, size), np.int64)
        if depth + 1 < len(levels):
            parent = levels[depth + 1].parent
            for total, own in zip(counted, (np.ones(len(parent), np.int64), children, leaves, tokens)):
                np.add.at(total, parent, own)
        followed, n_children, leaves, tokens = counted
        leaves = leaves + ((followed == 0) & ended)
        tokens = tokens + (level.n_convs - begun) * level.words
        children = begun
        if depth:
            above = levels[depth - 1].conv_id[level.parent]
            upper = len(levels[depth - 1].n_convs) - 1
            parent_keys = [
                first_keys[depth - 1] if p == 0 and depth <= len(first_keys)
                else last_keys[depth - 1] if p == upper and depth <= len(last_keys) else None
                for p in level.parent.tolist()]
        else:
            above, parent_keys = None, [None] * size
        own_ends = [ends.get((depth, n), ()) for n in range(size)]
        out.append(pa.table({
            "shard": pa.array([shard] * size, pa.int32()), "key": pa.array(keys, pa.binary()),
            "parent_key": pa.array(parent_keys, pa.binary()), "depth": pa.array([depth] * size, pa.int64()),
            "conv_id": level.conv_id, "parent_conv_id": pa.array([None] if above is None else above, pa.int64()),
            "n_convs": level.n_convs, "n_children": n_children, "n_leaves": leaves, "saved_tokens": tokens,
            "ends_sha256": pa.array(
                [None if key else hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest() if ids else _NO_ENDS
                 for key, ids in zip(keys, own_ends)], pa.string()),
            "part": pa.array([0] * size, pa.int32()), "ends": pa.array([None] * size, pa.string())}))
        for n in {0, size - 1}:
            if keys[n] and own_ends[n]:
                ids = own_ends[n]
                texts = [",".join(map(str, ids[i:i + IDS_TOGETHER])) for i in range(0, len(ids), IDS_TOGETHER)]
                out.append(pa.table({
                    "shard": pa.array([shard] * len(texts), pa.int32()), "key": pa.array([keys[n]] * len(texts)),
                    "part": pa.array(range(1, len(texts) + 1), pa.int32()), "ends": texts}))
    return pa.concat_tables(out, promote_options="default").select([c.split()[0] for c in _NODES.split(", ")])


def _hash_in_order(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One digest for each key, over its rows in the order in which they come."""
    key, digest = None, None

    def done() -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({"key": pa.array([key], pa.binary()), "ends_sha256": [digest.hexdigest()]})

    for batch in batches:
        for own, text in zip(batch.column("key").to_pylist(), batch.column("ends").to_pylist()):
            if own == key:
                digest.update(b",")
            else:
                if digest:
                    yield done()
                key, digest = own, hashlib.sha256()
            digest.update(text.encode())
    if digest:
        yield done()


def prefix_trie(spark: SparkSession, turns: DataFrame, conversations: DataFrame | None = None,
                turns_per_shard: int = TURNS_PER_SHARD) -> DataFrame:
    """A row for every distinct beginning of the conversations in ``turns``
    (``conv_id``, ``turn``, ``role``, ``text``), the empty one included:

    - ``conv_id``: the smallest id among its conversations, and ``depth``, its
      turns, together name a node; ``parent_conv_id`` is null for the root;
    - ``n_convs``, ``n_children`` and ``n_leaves``: conversations that begin
      so, next nodes, and nodes at or below it that nothing follows;
    - ``saved_tokens``: words that need not be stored again when every node at
      or below it keeps its last text once;
    - ``ends_sha256``: SHA-256 of the ids of the conversations that end there,
      ascending and joined by commas.

    Turns follow the order of ``turn``, null first; a null role or text is
    empty; a repeated row is a repeated turn.  Rows without a ``conv_id`` are
    left out.  ``conversations`` may name ids that have no turn.  Without any
    conversation there is no node.  The ids of one conversation's turns are
    held together in a row."""
    sequences = saved(spark, turn_sequences(turns, conversations), "turn-sequences")
    n_turns = sequences.agg(F.sum(F.size("turns") + 1)).first()[0] or 0
    rows = saved(spark, sequences.repartitionByRange(max(1, -(-n_turns // turns_per_shard)), "turns", "conv_id")
                 .withColumn("shard", F.spark_partition_id()), "turn-shards")
    nodes = saved(spark, rows.join(_edges(rows), "shard").groupBy("shard").applyInArrow(_shard_nodes, _NODES), "trie-nodes")

    result = ["conv_id", "depth", "parent_conv_id", *_SUMS, "ends_sha256"]
    shared = nodes.where("key is not null")
    parts = shared.where("part = 0")
    ends = (shared.where("part > 0").select("key", "shard", "part", "ends").repartition("key")
            .sortWithinPartitions("key", "shard", "part").mapInArrow(_hash_in_order, "key binary, ends_sha256 string"))
    whole = parts.groupBy("key").agg(
        F.max("parent_key").alias("parent_key"), F.max("depth").alias("depth"), F.min("conv_id").alias("conv_id"),
        *[F.sum(c).alias(c) for c in _SUMS])
    whole = saved(spark, whole.join(ends, "key", "left").withColumn(
        "ends_sha256", F.coalesce("ends_sha256", F.lit(_NO_ENDS))), "trie-edges")
    parents = whole.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("parent_conv_id"))
    # By shard, so that the children of a common beginning are not gathered.
    parents_by_shard = parts.select("shard", F.col("key").alias("parent_key")).join(parents, "parent_key")
    inner = nodes.where("key is null")
    below = inner.where("parent_key is not null").drop("parent_conv_id").join(parents_by_shard, ["shard", "parent_key"])
    return (inner.where("parent_key is null").select(result)
            .unionByName(below.select(result))
            .unionByName(whole.join(parents, "parent_key", "left").select(result)))
