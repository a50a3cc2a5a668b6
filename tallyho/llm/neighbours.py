"""Nearest neighbours by inner product over neighbour graphs.

The vectors are dealt to shards, and NN-descent links each shard's vectors into a graph: every
vector starts with the best of a few random groups, and in each round the neighbours of a vector
meet and keep the nearest. A search walks the graph of every shard greedily towards the nearest
vectors. A check against all vectors then adds those nearer than the last one found, which a walk
can miss, so the result is exact.

Equal vectors share a node, so copies cost nothing and ties among them are exact. Shards and the
blocks of queries that meet them have a bounded share of the rows. Every returned score is computed
from the original vectors in double precision.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyho.llm.common import discard, stored
from tallyho.sources.tables import read_table

NEAREST = 20
# Neighbours that a node keeps, and how many of them, and of the nodes that link to it, it makes
# known to each other in each round.
LINKS = 32
MEET = 16
DESCENTS = 3
# The first links come from this many divisions into groups of at most GROUP vectors.
GROUPINGS = 8
GROUP = 1500
# A shard holds about this many times the square root of the number of vectors, up to SHARD_ROWS:
# few shards mean few walks, and a task holds one whole shard in memory.
SHARD = 75
SHARD_ROWS = 50_000
# Queries that one task takes through a shard, and how many of them walk at once.
BLOCK = 16_000
ABREAST = 128
# Nodes that a search compares first, nearest ones that it keeps, and those it follows at a time.
ENTRIES = 1024
BEAM = 110
STEP = 8
QUERY_EVERY = 20

FOUND = "array<struct<far:double,node:long>>"


def usable(vector: Column) -> Column:
    """Whether a vector is not null, not zero and has only finite components."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def nodes_of(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``node, vector`` for each distinct usable vector; ``node`` is its smallest id."""
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector")).filter("id IS NOT NULL").filter(usable(F.col("vector")))
    return rows.groupBy("vector").agg(F.min("id").alias("node")).select("node", "vector")


def _matrix(table: pa.Table, column: str) -> np.ndarray:
    """A column of equally long lists, one row each."""
    return np.concatenate([c.flatten().to_numpy() for c in table[column].chunks]).reshape(len(table), -1)


def _scaled(x: np.ndarray, axis: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """``x`` in single precision with components of at most 1, and what it was divided by."""
    scale = np.abs(x).max(axis, keepdims=True).astype(np.float64)
    return (x / scale).astype(np.float32), scale


def _top(scores: np.ndarray, size: int) -> np.ndarray:
    """Places of the ``size`` largest scores of each row, in any order."""
    rest = max(scores.shape[1] - size, 0)
    return np.argpartition(scores, rest, axis=1)[:, rest:] if rest else np.broadcast_to(np.arange(scores.shape[1]), scores.shape)


def _merged(links: np.ndarray, scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The best distinct links of each row, nearest first."""
    order = np.argsort(links, axis=1)
    links, scores = np.take_along_axis(links, order, 1), np.take_along_axis(scores, order, 1)
    scores[:, 1:][links[:, 1:] == links[:, :-1]] = -np.inf
    best = np.argsort(-scores, axis=1)[:, :LINKS]
    return np.take_along_axis(links, best, 1), np.take_along_axis(scores, best, 1)


def _listed(owner: np.ndarray, size: int, count: int, *values: np.ndarray) -> tuple[np.ndarray, ...]:
    """Row, column and values of the first ``size`` entries of each of ``count`` owners."""
    order = np.argsort(owner, kind="stable")
    owner = owner[order]
    column = np.arange(len(owner)) - np.searchsorted(owner, np.arange(count))[owner]
    kept = column < size
    return owner[kept], column[kept], *(v[order][kept] for v in values)


def _groups(x: np.ndarray, rng: np.random.Generator) -> list[np.ndarray]:
    """Equal groups of near vectors, halved along random directions."""
    groups = [np.arange(len(x), dtype=np.int32)]
    while len(groups[0]) > GROUP:
        halves = []
        for g in groups:
            order = np.argsort(x[g] @ rng.standard_normal(x.shape[1]).astype(np.float32))
            halves += [g[order[len(g) // 2 :]], g[order[: len(g) // 2]]]
        groups = halves
    return groups


def _descend(x: np.ndarray, links: np.ndarray, scores: np.ndarray, rng: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
    """One round: the neighbours of each node, and some nodes that link to it, meet."""
    n, near = len(x), links[:, :MEET]
    mixed = rng.permutation(near.size).astype(np.int32)
    node, column, other = _listed(near.ravel()[mixed], MEET, n, mixed // near.shape[1])
    back = np.repeat(np.arange(n, dtype=np.int32)[:, None], MEET, 1)
    back[node, column] = other
    guests = np.hstack([near, back])
    # Meetings are taken in parts, for the pairs that come of them take much memory.
    for part in np.split(guests, range(16_384, n, 16_384)):
        met, worst = [], scores[:, -1].copy()
        for i in range(0, len(part), 512):
            g = part[i : i + 512]
            s = x[g] @ x[g].transpose(0, 2, 1)
            centre, a, b = np.nonzero(s > worst[g][:, :, None])
            a, b, s = g[centre, a], g[centre, b], s[centre, a, b]
            met.append((a[a != b], b[a != b], s[a != b]))
        a, b, s = (np.concatenate(c) for c in zip(*met))
        order = np.argsort(-s)
        node, column, b, s = _listed(a[order], 2 * LINKS, n, b[order], s[order])
        new, new_scores = np.repeat(np.arange(n, dtype=np.int32)[:, None], 2 * LINKS, 1), np.full((n, 2 * LINKS), -np.inf, np.float32)
        new[node, column], new_scores[node, column] = b, s
        for i in range(0, n, 4096):
            some = slice(i, i + 4096)
            links[some], scores[some] = _merged(np.hstack([links[some], new[some]]), np.hstack([scores[some], new_scores[some]]))
    return links, scores


def _linked(x: np.ndarray) -> np.ndarray:
    """Places of near vectors for each row of ``x``, nearest first; its own place where there are too few."""
    rng = np.random.default_rng(1)
    links, scores = np.repeat(np.arange(len(x), dtype=np.int32)[:, None], LINKS, 1), np.full((len(x), LINKS), -np.inf, np.float32)
    for _ in range(GROUPINGS if len(x) > GROUP else 1):
        for g in _groups(x, rng):
            s = x[g] @ x[g].T
            np.fill_diagonal(s, -np.inf)
            best = _top(s, LINKS)
            links[g], scores[g] = _merged(np.hstack([links[g], g[best]]), np.hstack([scores[g], np.take_along_axis(s, best, 1)]))
    for _ in range(DESCENTS if len(x) > GROUP else 0):
        links, scores = _descend(x, links, scores, rng)
    return links


def _walk(asked: np.ndarray, x: np.ndarray, links: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and scores of the ``beam`` nearest rows of ``x`` that each query comes to."""
    m = len(asked)
    places, found = np.zeros((m, beam), np.int32), np.full((m, beam), -np.inf, np.float32)
    # Rows of the queries still under way, and where each has been.
    rows, seen = np.arange(m), np.full((m, len(x)), -1, np.int16)
    at, scores, unfollowed = places, found, np.zeros((m, beam), bool)
    fresh = np.ones((m, min(ENTRIES, len(x))), bool)
    new, new_scores = np.broadcast_to(np.arange(fresh.shape[1], dtype=np.int32), fresh.shape), asked @ x[: fresh.shape[1]].T
    seen[:, : fresh.shape[1]] = 0
    while True:
        scores = np.hstack([scores, new_scores])
        best = _top(scores, beam)
        at, scores, unfollowed = (np.take_along_axis(v, best, 1) for v in (np.hstack([at, new]), scores, np.hstack([unfollowed, fresh])))
        going = unfollowed.any(1)
        places[rows[~going]], found[rows[~going]] = at[~going], scores[~going]
        rows, at, scores, unfollowed = rows[going], at[going], scores[going], unfollowed[going]
        if not len(rows):
            return places, found
        step = _top(np.where(unfollowed, scores, -np.inf), STEP)
        new = links[np.take_along_axis(at, step, 1)].reshape(len(rows), -1)
        np.put_along_axis(unfollowed, step, False, 1)
        # Of a node reached over several links at once, the last one counts.
        column = np.arange(new.shape[1], dtype=np.int16)
        fresh = seen[rows[:, None], new] < 0
        seen[rows[:, None], new] = column
        fresh &= seen[rows[:, None], new] == column
        r, c = np.nonzero(fresh)
        new_scores = np.full(new.shape, -np.inf, np.float32)
        new_scores[r, c] = np.einsum("ij,ij->i", asked[rows[r]], x[new[r, c]])


def neighbour_graph(nodes: DataFrame) -> DataFrame:
    """``shard, place, node, vector, links`` for every row of ``nodes (node, vector)``.

    ``links`` holds the places of :data:`LINKS` near nodes of the same shard, nearest first. Vectors
    must have one length.
    """
    count = nodes.count()
    shards = max(1, math.ceil(count**0.5 / SHARD), math.ceil(count / SHARD_ROWS))

    def link(shard: pa.Table) -> pa.Table:
        shard = shard.take(np.random.default_rng(0).permutation(len(shard)))
        links = _linked(_scaled(_matrix(shard, "vector"))[0])
        lists = pa.FixedSizeListArray.from_arrays(pa.array(links.ravel()), LINKS).cast(pa.list_(pa.int32()))
        return shard.append_column("place", pa.array(np.arange(len(shard), dtype=np.int32))).append_column("links", lists)

    placed = nodes.select(F.pmod(F.xxhash64("node"), F.lit(shards)).cast("int").alias("shard"), "node", "vector")
    schema = f"shard int, node long, vector {nodes.schema['vector'].dataType.simpleString()}, place int, links array<int>"
    return placed.repartition(4 * shards, "shard").groupBy("shard").applyInArrow(link, schema)


def _meet(queries: DataFrame, graph: DataFrame, compare) -> DataFrame:
    """``query, found`` from ``compare(queries, shard)`` for every block of queries and every shard."""
    shards = graph.agg(F.max("shard")).first()[0]
    blocks = math.ceil(queries.count() / BLOCK)
    if shards is None or not blocks:
        return queries.select("query", F.array().cast(FOUND).alias("found")).limit(0)
    block = F.pmod(F.xxhash64("query"), F.lit(blocks)).cast("int").alias("block")
    asked = queries.select("*", block, F.explode(F.sequence(F.lit(0), F.lit(shards))).alias("shard"))
    met = graph.select("*", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"))
    parts = 4 * blocks * (shards + 1)

    def found(left: pa.Table, right: pa.Table) -> pa.Table:
        ids, rows, places, scores = left["query"].to_numpy(), [], [], []
        if len(left) and len(right):
            for r, p, s in compare(left, right):
                rows.append(r), places.append(p), scores.append(s)
        if not rows:
            return pa.table({"query": pa.array([], pa.int64()), "found": pa.array([], pa.list_(pa.struct({"far": pa.float64(), "node": pa.int64()})))})
        rows, places, scores = (np.concatenate(v) for v in (rows, places, scores))
        ends = np.searchsorted(rows, np.arange(len(ids) + 1)).astype(np.int32)
        pairs = pa.StructArray.from_arrays([pa.array(-scores), pa.array(right["node"].to_numpy()[places])], ["far", "node"])
        return pa.table({"query": pa.array(ids), "found": pa.ListArray.from_arrays(pa.array(ends), pairs)})

    keys = ["shard", "block"]
    return asked.repartition(parts, *keys).groupBy(*keys).cogroup(met.repartition(parts, *keys).groupBy(*keys)).applyInArrow(found, f"query long, found {FOUND}")


def _exact(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return (a.astype(np.float64) * b.astype(np.float64)).sum(1)


def _nearest(found: DataFrame, size: int) -> DataFrame:
    """``query, found`` with the ``size`` nearest of all lists found for a query."""
    pairs = found.select("query", F.explode("found").alias("f")).groupBy("query", "f.node").agg(F.min("f.far").alias("far"))
    return pairs.groupBy("query").agg(F.slice(F.array_sort(F.collect_list(F.struct("far", "node"))), 1, size).alias("found"))


def walked(queries: DataFrame, graph: DataFrame, size: int) -> DataFrame:
    """``query, found``: the ``size`` nearest nodes that a walk through every shard's graph finds."""

    def walk(left: pa.Table, right: pa.Table):
        right_order = np.argsort(right["place"].to_numpy())
        asked, vectors, links = _matrix(left, "vector"), _matrix(right, "vector")[right_order], _matrix(right, "links")[right_order]
        x = _scaled(vectors)[0]
        for i in range(0, len(asked), ABREAST):
            some = asked[i : i + ABREAST]
            places, scores = _walk(_scaled(some, 1)[0], x, links, max(BEAM, size))
            best = np.sort(_top(scores, size), axis=1)
            row, column = np.nonzero(np.take_along_axis(scores, best, 1) > -np.inf)
            place = places[row, best[row, column]]
            yield row + i, right_order[place], _exact(some[row], vectors[place])

    return _nearest(_meet(queries.select("query", "vector"), graph.select("shard", "place", "node", "vector", "links"), walk), size)


def missed(queries: DataFrame, graph: DataFrame) -> DataFrame:
    """``query, found``: all nodes at least as near as ``far``, for ``queries (query, vector, far)``."""

    def check(left: pa.Table, right: pa.Table):
        asked, vectors, least = _matrix(left, "vector"), _matrix(right, "vector"), -left["far"].to_numpy()
        (x, x_scale), (q, q_scale) = _scaled(vectors), _scaled(asked, 1)
        # What single precision can be wrong by.
        slack = x.shape[1] * np.finfo(np.float32).eps * np.linalg.norm(q, axis=1) * np.linalg.norm(x, axis=1).max()
        bound = (least / q_scale[:, 0] / x_scale[0, 0] - slack).astype(np.float32)
        for i in range(0, len(q), ABREAST):
            hits = [np.nonzero(q[i : i + ABREAST] @ x[j : j + 8192].T >= bound[i : i + ABREAST, None]) for j in range(0, len(x), 8192)]
            row, place = np.concatenate([h[0] for h in hits]) + i, np.concatenate([h[1] + 8192 * j for j, h in enumerate(hits)])
            order = np.argsort(row, kind="stable")
            row, place = row[order], place[order]
            scores = _exact(asked[row], vectors[place])
            near = scores >= least[row]
            yield row[near], place[near], scores[near]

    return _meet(queries, graph.select("shard", "node", "vector"), check)


def search(queries: DataFrame, graph: DataFrame, k: int = NEAREST) -> DataFrame:
    """``query, found`` for ``queries (query, vector)``: the ``k`` nearest nodes as ``(far, node)``.

    ``far`` is the inner product with its sign turned; nearest come first, ties by node.
    """
    first = stored(walked(queries, graph, k), "walked")
    last = F.when(F.size("found") < k, float("inf")).otherwise(F.element_at("found", -1)["far"]).alias("far")
    more = missed(queries.join(first.select("query", last), "query"), graph)
    found = stored(_nearest(first.unionByName(more), k), "nearest")
    discard(first)
    return found


def nearest(vectors: DataFrame, is_query: Column, k: int = NEAREST, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` nearest other rows of each query row.

    ``is_query`` selects the queries among ``vectors``. Ties go to the smaller id. Vectors that
    are null, zero or not finite take no part, nor do rows without an id; repeated rows count once.
    """
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"), is_query.alias("asks")).filter("id IS NOT NULL").filter(usable(F.col("vector")))
    nodes = stored(nodes_of(vectors, id_col, vector_col), "vectors")
    graph = stored(neighbour_graph(nodes), "graph")
    # Rows sort much faster by a hash than by whole vectors.
    same = F.xxhash64("vector").alias("hash")
    named = stored(rows.select("*", same).join(nodes.select("*", same), ["hash", "vector"]).select("id", "node", "asks").distinct(), "named")
    asked = named.filter("asks").select("node").distinct().join(nodes, "node").select(F.col("node").alias("query"), "vector")
    # A query's own node is among those found.
    found = search(asked, graph, k + 1).select(F.col("query").alias("start"), F.explode("found").alias("f")).select("start", "f.*")
    discard(nodes, graph)
    # Of many equal vectors, no query returns more than the first k besides itself.
    order = Window.partitionBy("node").orderBy("id")
    members = named.select("node", "id").withColumn("n", F.row_number().over(order)).filter(F.col("n") <= k + 1).drop("n")
    of_node = found.join(members, "node").groupBy("start").agg(F.slice(F.array_sort(F.collect_list(F.struct("far", "id"))), 1, k + 1).alias("near"))
    queries = named.filter("asks").select(F.col("id").alias("query_id"), F.col("node").alias("start"))
    others = queries.join(of_node, "start").select("query_id", F.slice(F.filter("near", lambda x: x["id"] != F.col("query_id")), 1, k).alias("near"))
    return others.select("query_id", F.posexplode("near").alias("rank", "x")).select("query_id", (F.col("rank") + 1).alias("rank"), F.col("x.id").alias("vec_id"), (-F.col("x.far")).alias("score"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth row of table ``embeddings``."""
    return nearest(read_table(spark, folder, "embeddings"), F.col("vec_id") % QUERY_EVERY == 0)
