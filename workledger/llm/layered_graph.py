"""Approximate nearest neighbours with navigable small-world graphs in layers.

The vectors are dealt into shards, and each shard is a hierarchical navigable
small-world graph: every layer holds a fraction of the rows of the layer below, and
each row links to near but varied neighbours, kept as one flat array per layer.  A
search walks greedily down the layers and explores the lowest with a beam.  What the
shards find is merged.

Nearness is the largest inner product.  Within a shard, vectors get one more
component that makes them equally long, so that the largest product is also the
smallest distance and links lead there.
"""

from __future__ import annotations

import pickle
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from workledger.llm.vectors import is_finite, matrix
from workledger.session import cut_lineage
from workledger.sources.tables import read_table

SHARD_ROWS = 16_384
QUERY_BLOCK = 8_192
LINKS = 32
LAYER_SHARE = 16
BUILD_BEAM = 40
SEARCH_BEAM = 192
AT_ONCE = 512
EXPANDED = 4
NEVER = np.float32(-np.inf)


def _varied(points: np.ndarray, found: np.ndarray, near: np.ndarray, most: int) -> np.ndarray:
    """Choose up to ``most`` links for each row from candidates and their nearness, -1 where there are fewer.

    A candidate that is nearer to a chosen one than to the row itself is left out, so
    links point in different directions; free places go to the nearest left out.
    """
    order = np.argsort(-near, axis=1, kind="stable")
    found, near = np.take_along_axis(found, order, 1), np.take_along_axis(near, order, 1)
    vectors = points[found]
    between = vectors @ vectors.transpose(0, 2, 1)
    chosen = np.zeros(found.shape, bool)
    for k in range(found.shape[1]):
        chosen[:, k] = ~(chosen & (between[:, :, k] > near[:, k, None])).any(axis=1)
    real = near > NEVER
    first = np.argsort(~(chosen & real) + 2 * ~real, axis=1, kind="stable")[:, :most]
    return np.where(np.take_along_axis(real, first, 1), np.take_along_axis(found, first, 1), -1)


@dataclass
class LayeredGraph:
    """Rows in layer order, highest first: a layer holds the first rows, with one row of links for each."""

    points: np.ndarray
    layers: list[np.ndarray]

    @classmethod
    def build(cls, points: np.ndarray) -> LayeredGraph:
        """Link points of equal length, which must be in random order."""
        sizes = [len(points)]
        while sizes[-1] > AT_ONCE:
            sizes.append(sizes[-1] // LAYER_SHARE)
        graph = cls(points, [])
        linked = np.zeros((0, LINKS), np.int32)
        for size in reversed(sizes):
            # A layer starts as the one above, so every walk from there finds linked rows.
            linked, start = np.concatenate([linked, np.full((size - len(linked), LINKS), -1, np.int32)]), len(linked)
            while start < size:
                start += graph._insert(linked, start, min(start + AT_ONCE, size))
            graph.layers.append(linked)
        return graph

    def _insert(self, linked: np.ndarray, start: int, end: int) -> int:
        """Link the rows from ``start`` to ``end`` with those before them and with each other."""
        new = np.arange(start, end)
        among = self.points[new] @ self.points[new].T
        np.fill_diagonal(among, NEVER)
        nearest = np.argsort(-among, axis=1)[:, : LINKS // 2]
        found, near = new[nearest], np.take_along_axis(among, nearest, 1)
        if start:
            before = self._beam(linked, self.points[new], self._walk_down(self.points[new]), BUILD_BEAM)
            found, near = np.concatenate([before[0], found], 1), np.concatenate([before[1], near], 1)
        links = _varied(self.points, found, near, LINKS // 2)
        linked[new, : links.shape[1]] = links
        # Each link also leads back; rows with too many keep varied ones.
        origin, target = np.repeat(new, links.shape[1]), links.ravel()
        origin, target = origin[target >= 0], target[target >= 0]
        near = np.einsum("ij,ij->i", self.points[origin], self.points[target])
        order = np.lexsort((-near, target))
        origin, target = origin[order], target[order]
        rows, first = np.unique(target, return_index=True)
        place = np.arange(len(target)) - np.repeat(first, np.diff([*first, len(target)]))
        origin, target, place = origin[place < LINKS], target[place < LINKS], place[place < LINKS]
        back = np.full((len(rows), place.max(initial=0) + 1), -1, np.int32)
        back[np.searchsorted(rows, target), place] = origin
        back[(back[:, :, None] == linked[rows][:, None, :]).any(axis=2)] = -1
        held = np.sort(np.concatenate([linked[rows], back], 1), axis=1)[:, ::-1]
        full = held[:, LINKS] >= 0 if held.shape[1] > LINKS else np.zeros(len(rows), bool)
        linked[rows[~full]] = held[~full, :LINKS]
        for k in range(0, full.sum(), AT_ONCE):
            some, crowd = rows[full][k : k + AT_ONCE], held[full][k : k + AT_ONCE]
            near = np.where(crowd >= 0, np.einsum("ijk,ik->ij", self.points[crowd], self.points[some]), NEVER)
            linked[some] = _varied(self.points, crowd, near, LINKS)
        return end - start

    def _walk_down(self, queries: np.ndarray) -> np.ndarray:
        """The row where a greedy walk through the finished layers ends, for each query."""
        at = np.zeros(len(queries), np.int64)
        for layer in self.layers:
            at = self._beam(layer, queries, at, EXPANDED)[0][:, 0]
        return at

    def _beam(self, layer: np.ndarray, queries: np.ndarray, entries: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Explore a layer from the entries, keeping the ``width`` nearest rows seen: rows and nearness, nearest first."""
        every = np.arange(len(queries))
        found = np.zeros((len(queries), width), np.int64)
        near = np.full((len(queries), width), NEVER)
        found[:, 0], near[:, 0] = entries, np.einsum("ij,ij->i", self.points[entries], queries)
        explored = np.zeros(found.shape, bool)
        seen = np.zeros((len(queries), len(layer)), bool)
        seen[every, entries] = True
        while True:
            waiting = np.where(explored, NEVER, near)
            active = np.flatnonzero(waiting.max(axis=1) > NEVER)
            if not len(active):
                order = np.argsort(-near, axis=1, kind="stable")
                return np.take_along_axis(found, order, 1), np.take_along_axis(near, order, 1)
            best = np.argpartition(-waiting[active], EXPANDED - 1, axis=1)[:, :EXPANDED]
            some = active[:, None]
            real = waiting[some, best] > NEVER
            explored[some, best] = True
            links = np.where(real[:, :, None], layer[found[some, best]], -1).reshape(len(active), -1)
            fresh = (links >= 0) & ~seen[some, links]
            # A row that several explored rows link to counts once.
            order = np.argsort(links, axis=1)
            links, fresh = np.take_along_axis(links, order, 1), np.take_along_axis(fresh, order, 1)
            fresh[:, 1:] &= links[:, 1:] != links[:, :-1]
            where, at = np.nonzero(fresh)
            seen[active[where], links[where, at]] = True
            gained = np.full(links.shape, NEVER)
            gained[where, at] = np.einsum("ij,ij->i", self.points[links[where, at]], queries[active[where]])
            rows, nearness, old = (np.concatenate(x, 1) for x in ((found[active], links), (near[active], gained), (explored[active], np.zeros(links.shape, bool))))
            keep = np.argpartition(-nearness, width - 1, axis=1)[:, :width]
            found[active], near[active], explored[active] = (np.take_along_axis(x, keep, 1) for x in (rows, nearness, old))

    def search(self, queries: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``width`` nearest rows found for each query: pairs of a query's and a row's number."""
        if len(self.layers) > 1:
            entries = LayeredGraph(self.points, self.layers[:-1])._walk_down(queries)
        else:
            entries = np.zeros(len(queries), np.int64)
        found, near = self._beam(self.layers[-1], queries, entries, width)
        query, place = np.nonzero(near > NEVER)
        return query, found[query, place]


def equally_long(vectors: np.ndarray, longest: float) -> np.ndarray:
    """Vectors over ``longest``, with a last component that brings all of them to length 1."""
    scaled = vectors / longest
    rest = np.sqrt(np.maximum(1 - np.einsum("ij,ij->i", scaled, scaled), 0))
    return np.column_stack([scaled, rest]).astype(np.float32)


def nearest_by_graph(candidates: DataFrame, queries: DataFrame, k: int, beam: int = SEARCH_BEAM) -> DataFrame:
    """The ``k`` candidates found nearest to each query, its own id apart.

    Both tables have ``vec_id`` (long) and ``vector`` (array of numbers); further
    columns are ignored.  Returns ``query_id``, ``rank`` from 1, ``vec_id`` and
    ``score``, the inner product in double precision; ties go to the smaller id.
    A wider ``beam`` finds more of the true neighbours and takes longer.

    Rows with a null id, and vectors that are null, empty, zero or hold null or
    non-finite components, take no part.  Equal vectors are one row of a graph and
    come back with all their ids, as far as ``k`` needs them.  Vectors of different
    length count as ending in zeros.  A repeated id counts once among the queries; as a
    candidate it counts once for each different vector.
    """
    usable = F.col("vec_id").isNotNull() & is_finite("vector") & F.exists("vector", lambda x: x != 0)
    whole = lambda table: table.where(usable).select("vec_id", F.transform("vector", lambda x: x.cast("double")).alias("vector")).distinct()
    # A query leaves out its own id, so of equal vectors the first k + 1 ids are enough.
    first = Window.partitionBy("vector").orderBy("vec_id")
    ids = whole(candidates).withColumn("place", F.row_number().over(first)).where(F.col("place") <= k + 1)
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))
    points = cut_lineage(ids.groupBy("vector").agg(F.array_sort(F.collect_list("vec_id")).alias("ids")).withColumn("length", length))
    asked = cut_lineage(whole(queries).groupBy("vec_id").agg(F.min("vector").alias("vector")))

    def link(batches):
        held, n = [], 0
        for batch in batches:
            while len(batch):
                held.append(batch.iloc[: SHARD_ROWS - n])
                batch, n = batch.iloc[SHARD_ROWS - n :], n + len(held[-1])
                if n == SHARD_ROWS:
                    yield shard(pd.concat(held))
                    held, n = [], 0
        if held:
            yield shard(pd.concat(held))

    def shard(rows: pd.DataFrame) -> pd.DataFrame:
        vectors = matrix(rows["vector"], rows["vector"].map(len).max(), np.float64)
        graph = LayeredGraph.build(equally_long(vectors, rows["length"].max()))
        return pd.DataFrame([{"graph": pickle.dumps((graph, vectors, rows["ids"].map(len).to_numpy(), np.concatenate(rows["ids"].to_numpy())))}])

    def block(batches):
        for batch in batches:
            for start in range(0, len(batch), QUERY_BLOCK):
                rows = batch.iloc[start : start + QUERY_BLOCK]
                yield pd.DataFrame([{"queries": pickle.dumps((rows["vec_id"].to_numpy(), matrix(rows["vector"], rows["vector"].map(len).max(), np.float64)))}])

    def search(pairs):
        for batch in pairs:
            for packed, asked_rows in zip(batch["graph"], batch["queries"]):
                graph, vectors, copies, members = pickle.loads(packed)
                query_ids, wanted = pickle.loads(asked_rows)
                wanted = np.pad(wanted, ((0, 0), (0, max(vectors.shape[1] - wanted.shape[1], 0))))[:, : vectors.shape[1]]
                ends = np.cumsum(copies)
                for start in range(0, len(query_ids), AT_ONCE):
                    some = wanted[start : start + AT_ONCE]
                    way = some / np.maximum(np.abs(some).max(axis=1, keepdims=True), np.finfo(np.float64).tiny)
                    query, row = graph.search(np.pad(way, ((0, 0), (0, 1))).astype(np.float32), beam)
                    score = np.einsum("ij,ij->i", some[query], vectors[row])
                    # Every found row stands for all the ids of its vector.
                    n = copies[row]
                    at = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
                    found = pd.DataFrame({"query_id": np.repeat(query_ids[start + query], n), "vec_id": members[np.repeat(ends[row] - n, n) + at], "score": np.repeat(score, n)})
                    found = found[found["query_id"] != found["vec_id"]].sort_values(["query_id", "score", "vec_id"], ascending=[True, False, True])
                    yield found.groupby("query_id").head(k)

    # Vectors of about the same length share a shard, where the added component stays small.
    shards = -(-points.count() // SHARD_ROWS) or 1
    graphs = cut_lineage(points.repartitionByRange(shards, "length", F.xxhash64("vector")).sortWithinPartitions(F.xxhash64("vector")).mapInPandas(link, "graph binary"))
    blocks = cut_lineage(asked.repartition(-(-asked.count() // QUERY_BLOCK) or 1).mapInPandas(block, "queries binary"))
    # Every block of queries visits every shard; both are few.
    found = graphs.crossJoin(blocks).mapInPandas(search, "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.distinct().withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, base: str) -> DataFrame:
    """The twenty nearest neighbours found for every twentieth embedding among all others."""
    rows = read_table(spark, base, "embeddings").select("vec_id", F.col("embedding").alias("vector"))
    return nearest_by_graph(rows, rows.where("vec_id % 20 = 0"), 20)
