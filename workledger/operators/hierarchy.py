"""Parent-pointer trees (managers, departments) and their ancestor closure.

A node names at most one parent, so the graph is a forest that may hold
dangling parents (an id that names no node) and cycles.  The closure is built
level by level: every round joins the newest (node, ancestor) pairs to the
parent links, so the number of rounds is the depth of the deepest chain, not
the number of nodes.  A pair already found is not extended again, which ends
the walk around a cycle.  Each round is checkpointed to the shared folder, so
the plan stays one join deep and a lost executor only repeats one round.

The closure has one row per node and ancestor; its size is the sum of the
depths, which stays proportional to the node count for org charts.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from workledger.session import cut_lineage


def parent_links(nodes: DataFrame, node: str, parent: str) -> DataFrame:
    """(node, parent) for every node whose parent exists as a node."""
    known = nodes.select(F.col(node).alias("_k")).where(F.col("_k").isNotNull()).distinct()
    links = nodes.where(F.col(parent).isNotNull() & F.col(node).isNotNull()).select(
        F.col(node).alias("node"), F.col(parent).alias("parent")
    ).distinct()
    return links.join(known, links.parent == known._k, "left_semi")


def ancestor_closure(nodes: DataFrame, node: str, parent: str, max_rounds: int | None = None) -> DataFrame:
    """(node, ancestor, distance) for every ancestor reachable in one or more steps.

    A node on a cycle is its own ancestor (at the cycle's length).  The loop
    stops when a round finds no new pair; ``max_rounds`` only guards against
    a runaway job and defaults to no limit.
    """
    links = cut_lineage(parent_links(nodes, node, parent))
    frontier = cut_lineage(links.select("node", F.col("parent").alias("ancestor"), F.lit(1).alias("distance")))
    # Each round's new pairs are checkpointed once; the closure is the union of
    # those checkpointed rounds.
    rounds = [frontier]
    while max_rounds is None or len(rounds) < max_rounds:
        closure = reduce(DataFrame.unionByName, rounds)
        step = frontier.join(links.withColumnRenamed("node", "ancestor"), "ancestor").select(
            "node", F.col("parent").alias("ancestor"), (F.col("distance") + 1).alias("distance")
        )
        step = cut_lineage(step.join(closure.select("node", "ancestor"), ["node", "ancestor"], "left_anti"))
        if step.isEmpty():
            break
        rounds.append(step)
        frontier = step
    return reduce(DataFrame.unionByName, rounds)


def chain_roots(nodes: DataFrame, node: str, parent: str, closure: DataFrame | None = None,
                dangling_is_root: bool = False) -> DataFrame:
    """(node, root, depth): where each node's chain of parents ends.

    The root is the first node on the chain whose parent is NULL, or also
    whose parent names no node when ``dangling_is_root``.  A chain that never
    reaches such a node (it enters a cycle, or a dangling parent is not
    accepted as an end) has no row.
    """
    closure = closure if closure is not None else ancestor_closure(nodes, node, parent)
    ids = nodes.where(F.col(node).isNotNull()).select(F.col(node).alias("node"), F.col(parent).alias("parent")).distinct()
    known = ids.select(F.col("node").alias("_k"))
    ends = ids.join(known, ids.parent == known._k, "left_anti") if dangling_is_root else ids.where(F.col("parent").isNull())
    ends = ends.select(F.col("node").alias("ancestor"))
    selves = ids.select("node", F.col("node").alias("ancestor"), F.lit(0).alias("distance"))
    on_chain = closure.unionByName(selves)
    return on_chain.join(ends, "ancestor").select("node", F.col("ancestor").alias("root"), F.col("distance").alias("depth"))


def subtree_totals(closure: DataFrame, own: DataFrame, key: str, value: str) -> DataFrame:
    """Per node: count of distinct nodes below it and the sum of their ``value``.

    ``own`` holds ``(key, value)`` per node.  A node is not counted below
    itself even when it sits on a cycle.  The aggregation is keyed by the
    ancestor; Spark's partial aggregation collapses a top node that sits above
    most of the tree into one row per task before the shuffle.
    """
    below = closure.where(F.col("node") != F.col("ancestor")).select("node", "ancestor").distinct()
    vals = own.select(F.col(key).alias("node"), F.col(value).alias("_v"))
    return below.join(vals, "node", "left").groupBy(F.col("ancestor").alias(key)).agg(
        F.count(F.lit(1)).alias("below"), F.coalesce(F.sum("_v"), F.lit(0)).alias("below_value")
    )
