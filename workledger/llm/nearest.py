"""Exact search of the highest inner products with KD-trees.

The candidates are dealt into shards, and each shard is a KD-tree: median splits
of the widest dimension, down to small leaves, with tight bounding boxes.  A
box bounds the inner product of a query with everything inside it, so a
best-first traversal stops at the first box that can't beat the query's kth
score.  Each query first searches one shard; the kth score found there goes with
it to all other shards.
"""

from __future__ import annotations

import pickle
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from workledger.llm.vectors import is_finite, matrix, whole_steps
from workledger.session import cut_lineage
from workledger.sources.tables import read_table

SHARD_ROWS = 16_384
LEAF_ROWS = 512
EXACT_FLOAT = float(1 << 53)
LONG = np.iinfo(np.int64)


@dataclass
class KdTree:
    """Vectors in leaf order with their ids, and the leaves' bounds and boxes."""

    ids: np.ndarray
    vectors: np.ndarray
    starts: np.ndarray
    low: np.ndarray
    high: np.ndarray

    @classmethod
    def build(cls, ids: np.ndarray, vectors: np.ndarray) -> KdTree:
        leaves, work = [], [np.arange(len(ids))]
        while work:
            rows = work.pop()
            part = vectors[rows]
            spread = part.max(axis=0) - part.min(axis=0)
            if len(rows) <= LEAF_ROWS or not spread.any():
                # Equal vectors can't be split by a plane, only by number.
                leaves += [rows[k : k + LEAF_ROWS] for k in range(0, len(rows), LEAF_ROWS)]
                continue
            half = len(rows) // 2
            order = np.argpartition(part[:, spread.argmax()], half)
            work += [rows[order[half:]], rows[order[:half]]]
        order = np.concatenate(leaves)
        starts = np.cumsum([0, *map(len, leaves)])
        ordered = vectors[order]
        return cls(ids[order], ordered, starts, np.minimum.reduceat(ordered, starts[:-1]), np.maximum.reduceat(ordered, starts[:-1]))

    def search(self, query_ids: np.ndarray, queries: np.ndarray, k: int, floor: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The ``k`` best rows of each query, except its own id: row numbers of the
        queries, ids and scores.  Only scores of at least ``floor`` matter, and equal
        scores go to the smaller id."""
        # The most that a query can score in a box takes the better corner of each dimension.
        bound = np.maximum(queries, 0) @ self.high.T + np.minimum(queries, 0) @ self.low.T
        # No sum inside a box exceeds its reach; beyond EXACT_FLOAT, doubles are rounded.
        reach = np.abs(queries) @ np.maximum(np.abs(self.low), np.abs(self.high)).T
        bound = np.maximum(np.where(reach < EXACT_FLOAT, bound, bound + reach * 1e-12), float(LONG.min))
        visits = np.argsort(-bound, axis=1, kind="stable")
        kth = floor.copy()
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in queries]
        active = np.arange(len(queries))
        for turn in range(bound.shape[1]):
            leaf = visits[active, turn]
            active = active[bound[active, leaf] >= kth[active]]
            if not len(active):
                break
            leaf = visits[active, turn]
            # Queries that stand before the same leaf are scored together.
            for at in np.unique(leaf):
                rows, together = slice(self.starts[at], self.starts[at + 1]), active[leaf == at]
                small = reach[together, at] < EXACT_FLOAT
                for members, exact in ((together[small], True), (together[~small], False)):
                    if not len(members):
                        continue
                    scores = products(queries[members], self.vectors[rows], exact)
                    hits = (scores >= kth[members, None]) & (self.ids[rows][None, :] != query_ids[members, None])
                    for q, hit, score in zip(members, hits, scores):
                        if not hit.any():
                            continue
                        ids, found = np.concatenate([best[q][0], self.ids[rows][hit]]), np.concatenate([best[q][1], score[hit]])
                        order = np.lexsort((ids, ~found))[:k]
                        best[q] = ids[order], found[order]
                        if len(order) == k:
                            kth[q] = max(kth[q], found[order[-1]])
        sizes = [len(ids) for ids, _ in best]
        return np.repeat(np.arange(len(queries)), sizes), np.concatenate([b[0] for b in best]), np.concatenate([b[1] for b in best])


def products(queries: np.ndarray, vectors: np.ndarray, exact: bool) -> np.ndarray:
    """Inner products as longs.  Where doubles aren't ``exact``, Python's own integers
    are multiplied, and a product beyond the range of a long becomes that range's end."""
    if exact:
        return (queries @ vectors.T).astype(np.int64)
    whole = np.vectorize(int, otypes=[object])
    return np.clip(whole(queries) @ whole(vectors).T, LONG.min, LONG.max).astype(np.int64)


def highest_products(candidates: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """Each query's ``k`` candidates with the highest inner product, its own id apart.

    Both tables have ``vec_id`` (long) and ``vector`` (array of whole numbers as
    doubles, none null).  Returns ``query_id``, ``rank`` from 1, ``vec_id`` and
    ``score``; ties go to the smaller id.  Vectors of different length count as
    ending in zeros, repeated ids as separate candidates.  Scores are exact; one
    beyond the range of a long counts as that range's end.

    Each tree goes to one task, and the queries follow it there in batches.
    """
    rows, width = candidates.agg(F.count("*"), F.max(F.size("vector"))).first()
    width = max(width or 1, queries.agg(F.max(F.size("vector"))).first()[0] or 1)
    shards = -(-rows // SHARD_ROWS) or 1

    def plant(batches):
        """Rows of one shard follow each other; each shard becomes one row with its tree."""
        held: dict[int, list] = {}
        for batch in batches:
            for shard, part in batch.groupby("shard"):
                held.setdefault(shard, []).append((part["vec_id"].to_numpy(np.int64), matrix(part["vector"], width, np.float64)))
                for done in [s for s in held if s != shard]:
                    yield tree_row(done, held.pop(done))
        for shard, parts in held.items():
            yield tree_row(shard, parts)

    def tree_row(shard, parts):
        tree = KdTree.build(np.concatenate([p[0] for p in parts]), np.concatenate([p[1] for p in parts]))
        return pd.DataFrame([{"shard": shard, "tree": pickle.dumps(tree)}])

    home = F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int")
    dealt = candidates.select(home.alias("shard"), "vec_id", "vector").repartition(shards, "shard").sortWithinPartitions("shard")
    trees = cut_lineage(dealt.mapInPandas(plant, "shard int, tree binary"))

    def search(batches):
        shard, tree = None, None
        for batch in batches:
            # A shard's tree comes before its queries, maybe in an earlier batch.
            for number, part in batch.groupby("shard"):
                planted = part["tree"].notna().to_numpy()
                if planted.any():
                    shard, tree = number, pickle.loads(part["tree"].to_numpy()[planted][0])
                asked = part[~planted]
                if number != shard or not len(asked):
                    continue
                query_ids = asked["vec_id"].to_numpy(np.int64)
                query, ids, scores = tree.search(query_ids, matrix(asked["vector"], width, np.float64), k, asked["floor"].to_numpy(np.int64))
                yield pd.DataFrame({"query_id": query_ids[query], "vec_id": ids, "score": scores})

    def visit(asked: DataFrame) -> DataFrame:
        """Search each row of ``asked`` (``shard``, ``vec_id``, ``vector``, ``floor``) in its shard's tree."""
        together = trees.unionByName(asked, allowMissingColumns=True).repartition(shards, "shard")
        ordered = together.sortWithinPartitions("shard", F.col("tree").isNull())
        return ordered.mapInPandas(search, "query_id long, vec_id long, score long")

    lowest = F.lit(int(LONG.min))
    asked = cut_lineage(queries.select("vec_id", "vector", home.alias("home")).dropDuplicates(["vec_id"]))
    first = cut_lineage(visit(asked.select(F.col("home").alias("shard"), "vec_id", "vector", lowest.alias("floor"))))
    kth = first.groupBy("query_id").agg(F.when(F.count("*") >= k, F.min("score")).alias("kth"))
    others = F.explode(F.filter(F.sequence(F.lit(0), F.lit(shards - 1)), lambda s: s != F.col("home"))).alias("shard")
    rest = asked.join(kth, asked["vec_id"] == kth["query_id"], "left").select(others, "vec_id", "vector", F.coalesce("kth", lowest).alias("floor"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    found = first.union(visit(rest)) if shards > 1 else first
    ranked = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """The ten highest scores of every hundredth embedding among all others.

    Components count as floor(1024 * x).  Vectors that are null or hold null or
    non-finite components take no part.
    """
    whole = whole_steps("embedding", 1024).cast("array<double>")
    vectors = read_table(spark, base, "embeddings").where(F.col("vec_id").isNotNull() & is_finite("embedding")).select("vec_id", whole.alias("vector"))
    return highest_products(vectors, vectors.where("vec_id % 100 = 0"), 10)
