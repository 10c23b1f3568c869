"""Connected components of a graph too large for one task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from workledger.session import cut_lineage


def connected_components(edges: DataFrame) -> DataFrame:
    """Give every node of ``edges`` (``src``, ``dst``) its component's smallest node.

    Alternates two steps until nothing changes: every node links its larger
    neighbours to its smallest neighbour, then its smaller neighbours.  The
    graph turns into stars whose centres are the smallest nodes, in a number of
    rounds that grows with the logarithm of the longest path.  Returns ``node``
    and ``component`` for the nodes other than the centres.
    """
    edges = cut_lineage(edges.where("src <> dst").select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")).distinct())
    state = None
    while True:
        seen = edges.agg(F.count("*"), F.sum(F.xxhash64("src", "dst").cast("decimal(38,0)"))).first()
        if seen == state or seen[0] == 0:
            return edges.select(F.col("src").alias("node"), F.col("dst").alias("component"))
        state = seen
        both = edges.union(edges.select("dst", "src"))
        least = both.groupBy("src").agg(F.min("dst").alias("m")).select("src", F.least("src", "m").alias("m"))
        large = both.join(least, "src").where("dst > src").select(F.col("dst").alias("src"), F.col("m").alias("dst")).distinct()
        least = large.groupBy("src").agg(F.min("dst").alias("m"))
        joined = large.join(least, "src")
        small = joined.select(F.explode(F.array(F.struct("src", F.col("m").alias("dst")), F.struct(F.col("dst").alias("src"), F.col("m").alias("dst")))).alias("e"))
        edges = cut_lineage(small.select("e.src", "e.dst").where("src <> dst").distinct())


def groups_by_shared_keys(keys: DataFrame) -> DataFrame:
    """Components of members that share keys: ``keys`` holds (``key``, ``member``) pairs.

    Every member of a key is linked to the key's smallest member only, so a key
    shared by many costs a row for each of them.  Returns ``node`` and
    ``component`` like :func:`connected_components`.
    """
    smallest = keys.groupBy("key").agg(F.min("member").alias("dst"))
    return connected_components(keys.join(smallest, "key").select(F.col("member").alias("src"), "dst"))
