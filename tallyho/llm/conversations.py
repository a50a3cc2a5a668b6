"""The prefix tree of conversations: what they share from their first turn on.

Every distinct sequence of first turns is a node. A node tells how many conversations start that way
and how much text a cache of shared beginnings would save below it.

A turn is reduced to a digest, a conversation to the string of its turns' digests. Conversations are
range-partitioned and sorted by that string, so every task sees whole stretches of the tree, in
depth-first order, and cuts them into shards of bounded size. A shard is one string of balanced
parentheses: a node's subtree ends at its closing parenthesis, found by way of blocks that know
their least excess; leaves are counted by rank, members and savings by running sums. Only nodes on
the path to a shard's first or last conversation can lie in other shards too. These few are merged
and form a small tree of their own, treated in the same way.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b, sha256

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyho.llm.common import stored

DIGEST_BYTES = 16
# Turns after which a task starts a new shard.
SHARD_TURNS = 1 << 19
BLOCK = 32
_QUERIES = 1 << 14
_NONE = np.iinfo(np.int64).max
_NODE = (
    "node binary, parent_node binary, place long, size long, ids binary, conv_id long, depth long, "
    "parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string"
)
_RESULT = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


class Subtrees:
    """A tree as balanced parentheses, built from its nodes' depths in depth-first order.

    The first node is the root, at depth 0.
    """

    def __init__(self, depths: np.ndarray):
        n = len(depths)
        self.depths = depths
        self.opens = 2 * np.arange(n) - depths  # before a node, all nodes so far open and all but its ancestors close
        steps = np.full(2 * n, -1, np.int32)
        steps[self.opens] = 1
        self.leaf = steps[self.opens + 1] < 0
        # Excess after each parenthesis, then the least of every BLOCK values, again and again.
        self.levels = [np.cumsum(steps, dtype=np.int32)]
        while len(self.levels[-1]) > BLOCK:
            below = self.levels[-1]
            self.levels[-1] = below = np.pad(below, (0, -len(below) % BLOCK), constant_values=np.iinfo(np.int32).max)
            self.levels.append(below.reshape(-1, BLOCK).min(1))
        closes = np.concatenate([self.find_close(self.opens[i : i + _QUERIES]) for i in range(0, n, _QUERIES)])
        self.ends = np.arange(n) + (closes - self.opens + 1) // 2

    def find_close(self, opens: np.ndarray) -> np.ndarray:
        """The closing parenthesis of each opening one: the next place with less excess."""
        limit = self.levels[0][opens] - 1
        at, level, out = opens.copy(), 0, np.empty_like(opens)
        waiting = np.arange(len(opens))
        while len(waiting):
            inside, first = self._next(level, at[waiting] // BLOCK, at[waiting] % BLOCK, limit[waiting])
            found = waiting[inside]
            place = at[found] // BLOCK * BLOCK + first[inside]
            for lower in range(level - 1, -1, -1):
                place = place * BLOCK + self._next(lower, place, np.full(len(place), -1), limit[found])[1]
            out[found] = place
            waiting = waiting[~inside]
            at[waiting] //= BLOCK
            level += 1
        return out

    def _next(self, level: int, block: np.ndarray, after: np.ndarray, limit: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Whether a block has a value of at most ``limit`` behind place ``after``, and the first."""
        values = self.levels[level]
        values = values.reshape(-1, BLOCK) if len(values) % BLOCK == 0 else values[None, :]
        fits = (values[block] <= limit[:, None]) & (np.arange(values.shape[1]) > after[:, None])
        return fits.any(1), fits.argmax(1)

    def sums(self, values: np.ndarray) -> np.ndarray:
        """For each node, the sum of ``values`` over its subtree."""
        running = np.concatenate(([0], np.cumsum(values)))
        return running[self.ends] - running[:-1]

    def path(self, node: int) -> np.ndarray:
        """Whether each node is ``node`` or above it."""
        return (np.arange(len(self.ends)) <= node) & (self.ends > node)

    def parents(self) -> np.ndarray:
        """Each node's parent; the root is its own."""
        n = len(self.depths)
        places = np.sort(self.depths * n + np.arange(n))
        above = places[np.searchsorted(places, (self.depths - 1) * n + np.arange(n)) - 1] % n
        above[0] = 0
        return above

    def least(self, values: np.ndarray, parents: np.ndarray) -> np.ndarray:
        """For each node, the least of ``values`` over its subtree."""
        values, order = values.copy(), np.argsort(self.depths, kind="stable")
        starts = np.searchsorted(self.depths[order], np.arange(self.depths.max() + 2))
        for i, j in zip(starts[-2:0:-1], starts[:0:-1]):
            np.minimum.at(values, parents[order[i:j]], values[order[i:j]])
        return values


def _binary(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a column, end to end, and the length of each value."""
    raw = b"".join(x.as_buffer() for x in column)
    return np.frombuffer(raw, np.uint8), np.array([len(x.as_buffer()) for x in column], np.int64)


def _shard(rows: pa.Table, first_place: int) -> tuple[pa.Table, int]:
    """The nodes of a shard in the form of ``_NODE``, and the next free place.

    Nodes that may lie in other shards have a ``node``; their numbers leave out all such nodes below.
    """
    raw, lengths = _binary(rows["path"])
    keys, turns = raw.view(np.uint64).reshape(-1, DIGEST_BYTES // 8), lengths // DIGEST_BYTES
    sizes = rows["sizes"].combine_chunks().flatten().to_numpy()
    ids = rows["conv_id"].to_numpy()
    starts = np.cumsum(turns) - turns
    row = np.repeat(np.arange(len(turns)), turns)
    depth = np.arange(len(row)) - starts[row]
    # A turn opens a node from the first place on where its conversation leaves the one before.
    same = (row > 0) & (depth < turns[row - 1])
    same[same] = (keys[same] == keys[(starts[row - 1] + depth)[same]]).all(1)
    common = turns.copy()
    np.minimum.at(common, row[~same], depth[~same])
    opened = depth >= common[row]

    tree = Subtrees(np.concatenate(([0], depth[opened] + 1)))
    size = np.concatenate(([0], sizes[opened]))
    last = np.cumsum(np.bincount(row[opened], minlength=len(turns)))  # where each conversation ends
    n, parents = len(size), tree.parents()
    shared = tree.path(last[0]) | tree.path(last[-1])
    members = tree.sums(np.bincount(last, minlength=n))
    lowest = np.full(n, _NONE)
    np.minimum.at(lowest, last, ids)
    lowest = tree.least(lowest, parents)

    nodes = np.full(n, None, object)
    for end, i in ((last[0], 0), (last[-1], len(turns) - 1)):
        digest, path = blake2b(digest_size=DIGEST_BYTES), rows["path"][i].as_py()
        for at in np.flatnonzero(tree.path(end)):
            nodes[at] = digest.digest()
            digest.update(path[tree.depths[at] * DIGEST_BYTES :][:DIGEST_BYTES])
    texts, hashes = np.full(n, None, object), np.full(n, None, object)
    cuts = np.flatnonzero(np.diff(last, prepend=-1, append=-1))
    for i, j in zip(cuts[:-1], cuts[1:]):
        text = ",".join(map(str, ids[i:j].tolist())).encode()
        if shared[last[i]]:
            texts[last[i]] = text
        else:
            hashes[last[i]] = sha256(text).hexdigest()
    own = ~shared
    up = own[parents]
    columns = {
        "node": pa.array(nodes, pa.binary()),
        "parent_node": pa.array(np.where(np.arange(n) > 0, nodes[parents], None), pa.binary()),
        "place": first_place + np.arange(n),
        "size": size,
        "ids": pa.array(texts, pa.binary()),
        "conv_id": lowest,
        "depth": tree.depths,
        "parent_conv_id": pa.array(lowest[parents], mask=~up),
        "n_convs": members,
        "n_children": np.bincount(parents[1:][own[1:]], minlength=n),
        "n_leaves": tree.sums(tree.leaf & own),
        "saved_tokens": tree.sums(np.where(own, (members - 1) * size, 0)),
        "ends_sha256": pa.array(hashes, pa.string()),
    }
    return pa.table(columns), first_place + n


def _shards(batches: Iterator[pa.RecordBatch], shard_turns: int) -> Iterator[pa.RecordBatch]:
    held, turns, place = [], 0, TaskContext.get().partitionId() << 40
    for batch in batches:
        held.append(batch)
        turns += len(batch.column("sizes").flatten())
        if turns >= shard_turns:
            nodes, place = _shard(pa.Table.from_batches(held), place)
            yield from nodes.to_batches(max_chunksize=10_000)
            held, turns = [], 0
    if sum(map(len, held)):
        yield from _shard(pa.Table.from_batches(held), place)[0].to_batches(max_chunksize=10_000)


def _spines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Complete the merged nodes, which come in depth-first order."""
    held = [b for b in batches if len(b)]
    if not held:
        return
    rows = pa.Table.from_batches(held)
    column = {name: rows[name].to_numpy() for name in ("depth", "size", "conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens")}
    tree = Subtrees(column["depth"])
    parents = tree.parents()
    children = column["n_children"] + np.bincount(parents[1:], minlength=len(parents))
    out = {
        "node": rows["node"],
        "conv_id": column["conv_id"],
        "depth": column["depth"],
        "parent_conv_id": pa.array(column["conv_id"][parents], mask=column["depth"] == 0),
        "n_convs": column["n_convs"],
        "n_children": children,
        "n_leaves": column["n_leaves"] + tree.sums(children == 0),
        "saved_tokens": column["saved_tokens"] + tree.sums((column["n_convs"] - 1) * column["size"]),
    }
    yield from pa.table(out).to_batches(max_chunksize=10_000)


def _joined_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One hash for the ids of each node, whose parts follow each other in order."""
    node = digest = None
    for batch in batches:
        done = []
        for at, part in zip(batch.column("node").to_pylist(), batch.column("ids").to_pylist()):
            if at == node:
                digest.update(b"," + part)
            else:
                if node is not None:
                    done.append((node, digest.hexdigest()))
                node, digest = at, sha256(part)
        yield _hashed(done)
    if node is not None:
        yield _hashed([(node, digest.hexdigest())])


def _hashed(rows: list[tuple[bytes, str]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.binary()), pa.array([r[1] for r in rows], pa.string())], ["node", "ends_sha256"])


def paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """``conv_id, path, sizes``: each conversation's turn digests, end to end, and text sizes.

    Arguments are those of :func:`prefix_tree`.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    digest = F.substring(F.sha2(F.concat_ws(":", F.length(role).cast("string"), role, text), 256), 1, 2 * DIGEST_BYTES)
    found = turns.select("conv_id", F.struct("turn", digest.alias("digest"), F.octet_length(text).cast("long").alias("size")).alias("t"))
    if conversations is not None:
        found = found.unionByName(conversations.select("conv_id", F.lit(None).cast(found.schema["t"].dataType).alias("t")))
    listed = found.filter("conv_id IS NOT NULL").groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("t"))
    return listed.select("conv_id", F.unhex(F.array_join("t.digest", "")).alias("path"), F.col("t.size").alias("sizes"))


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None, shard_turns: int = SHARD_TURNS) -> DataFrame:
    """One row for each distinct sequence of first turns, the empty one included.

    ``turns`` has ``conv_id`` (long), ``turn`` (the order, null first), ``role`` and ``text``, of
    which null counts as empty; ``conversations (conv_id)`` adds conversations that may have no
    turns. Other columns are not looked at, rows without a ``conv_id`` are left out, and repeated
    rows are repeated turns; turns that share a number are put in a fixed order. No conversations
    give no rows. The digests of one conversation, 16 bytes a turn, must fit in memory.

    ``conv_id``: smallest conversation that starts with the sequence; ``depth``: its turns;
    ``parent_conv_id``: that of the sequence one turn shorter; ``n_convs``: conversations that
    start with it; ``n_children``: sequences one turn longer; ``n_leaves``: sequences from here on
    that no conversation continues; ``saved_tokens``: UTF-8 bytes of last turns that need not be
    stored again, from here on; ``ends_sha256``: hash of the comma-joined ids, ascending, of
    the conversations that end here.
    """
    rows = paths(turns, conversations)
    order = ["path", "conv_id"]
    cut = lambda batches: _shards(batches, shard_turns)
    nodes = stored(rows.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(cut, _NODE), "tree-shards")
    parts = nodes.filter("node IS NOT NULL")
    total = lambda *names: (F.sum(c).alias(c) for c in names)
    merged = parts.groupBy("node").agg(
        F.min("place").alias("place"),
        *(F.min(c).alias(c) for c in ("depth", "size", "conv_id")),
        *total("n_convs", "n_children", "n_leaves", "saved_tokens"),
    )
    # Two paths of each shard: one task takes them all.
    whole = merged.repartition(1).sortWithinPartitions("place").mapInArrow(
        _spines, "node binary, conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long"
    )
    whole = stored(whole, "tree-spines")
    ids = parts.filter("ids IS NOT NULL").select("node", "place", "ids").repartition("node").sortWithinPartitions("node", "place")
    spines = whole.join(ids.select("node", "ids").mapInArrow(_joined_ids, "node binary, ends_sha256 string"), "node", "left")
    own = nodes.filter("node IS NULL")
    inner = own.filter("parent_node IS NULL").select(*_RESULT)
    above = whole.select(F.col("node").alias("parent_node"), F.col("conv_id").alias("above"))
    outer = own.filter("parent_node IS NOT NULL").join(above, "parent_node").withColumn("parent_conv_id", F.col("above")).select(*_RESULT)
    out = spines.select(*_RESULT).unionByName(inner).unionByName(outer)
    return out.withColumn("ends_sha256", F.coalesce("ends_sha256", F.lit(sha256().hexdigest())))
