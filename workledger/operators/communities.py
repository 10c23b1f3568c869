"""Communities in a network of members and the groups they belong to.

Members and groups share labels.  The modularity of a labelling is the share of
links between equal labels beyond what chance would give:
``sum(links inside / all - links of its members * links of its groups / all**2)``.
While the groups' labels are fixed, each member's best label doesn't depend on the
other members, so all choose at once and the modularity can't fall; then the groups
choose in turn.  When that settles, communities that gain most from each other
merge, and the choice starts again.  Links between members are never made, so a
group with everyone in it costs a row for each of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from workledger.session import store_round


def _choose(links: DataFrame, node: str, other: str, labels: DataFrame, total: int) -> DataFrame:
    """Each ``node``'s best label among those of its ``other`` side, with what it gains.

    Nodes that no label fits better than chance are left out: they stay alone.
    """
    sizes = labels.groupBy("label").agg(F.sum("links").alias("size"))
    met = links.join(labels.select(F.col("id").alias(other), "label"), other).groupBy(node, f"{node}_links", "label").agg(F.count(F.lit(1)).alias("met"))
    gains = met.join(sizes, "label").withColumn("gain", total * F.col("met") - F.col(f"{node}_links") * F.col("size")).where("gain > 0")
    # The smallest label wins a tie.
    best = gains.groupBy(F.col(node).alias("id"), F.col(f"{node}_links").alias("links")).agg(F.max(F.struct("gain", (-F.col("label")).alias("minus"))).alias("b"))
    return store_round(best.select("id", "links", (-F.col("b.minus")).alias("label"), "b.gain"))


def _merge(links: DataFrame, members: DataFrame, groups: DataFrame, total: int) -> DataFrame | None:
    """Members with the labels of merged communities; None if no merger raises the modularity.

    In each round the pairs merge that are each other's best partner.
    """
    side = lambda labels, size, none: labels.groupBy("label").agg(F.sum("links").cast("double").alias(size)).withColumn(none, F.lit(0.0))
    sizes = side(members, "member_size", "group_size").unionByName(side(groups, "group_size", "member_size")).groupBy("label").agg(
        F.sum("member_size").alias("member_size"), F.sum("group_size").alias("group_size")
    )
    sizes = store_round(sizes)
    met = links.join(members.select(F.col("id").alias("member"), F.col("label").alias("a")), "member").join(
        groups.select(F.col("id").alias("group"), F.col("label").alias("b")), "group"
    )
    pairs = lambda table, n: store_round(table.where("a <> b").groupBy(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).agg(n.alias("n")))
    ties = pairs(met, F.count(F.lit(1)))
    renamed = None
    while True:
        of = lambda name: sizes.select(F.col("label").alias(name), F.col("member_size").alias(f"{name}_members"), F.col("group_size").alias(f"{name}_groups"))
        gain = total * F.col("n").cast("double") - F.col("a_members") * F.col("b_groups") - F.col("b_members") * F.col("a_groups")
        useful = ties.join(of("a"), "a").join(of("b"), "b").withColumn("gain", gain).where("gain > 0")
        choice = F.struct("gain", (-F.col("a")).alias("minus_a"), (-F.col("b")).alias("minus_b"))
        best = useful.select(F.explode(F.array("a", "b")).alias("label"), choice.alias("choice")).groupBy("label").agg(F.max("choice").alias("c"))
        agreed = best.groupBy((-F.col("c.minus_b")).alias("label"), (-F.col("c.minus_a")).alias("into")).agg(F.count(F.lit(1)).alias("sides"))
        merged = store_round(agreed.where("sides = 2").select("label", "into"))
        if merged.isEmpty():
            break
        now = lambda table, name: table.join(merged.withColumnRenamed("label", name), name, "left").withColumn(name, F.coalesce("into", name)).drop("into")
        renamed = store_round(now(sizes.select("label", F.col("label").alias("old")) if renamed is None else renamed, "label"))
        sizes = store_round(now(sizes, "label").groupBy("label").agg(F.sum("member_size").alias("member_size"), F.sum("group_size").alias("group_size")))
        ties = pairs(now(now(ties, "a"), "b"), F.sum("n"))
    if renamed is None:
        return None
    return store_round(members.join(renamed.withColumnRenamed("label", "new"), F.col("label") == F.col("old")).select("id", "links", F.col("new").alias("label")))


def communities(links: DataFrame, least_gain: float = 0.001) -> tuple[DataFrame, DataFrame, float]:
    """Find communities of high modularity in ``links`` (``member``, ``group``, both long).

    Returns the labels of the members and of the groups (each ``id``, ``links``,
    ``label``) and the modularity.  Who fits nowhere better than chance has no row.
    Links that are null on a side are ignored and repeated ones count once.  The search
    ends when another pass adds no more than ``least_gain``.
    """
    links = links.select("member", "group").dropna().distinct()
    count = lambda side: links.groupBy(side).agg(F.count(F.lit(1)).alias(f"{side}_links"))
    links = store_round(links.join(count("member"), "member").join(count("group"), "group"))
    total = links.count()
    groups = links.select(F.col("group").alias("id"), F.col("group_links").alias("links"), F.col("group").alias("label")).distinct()
    members, reached = groups.limit(0), 0.0
    while total:
        before_pass = reached
        while True:
            before = reached
            members = _choose(links, "member", "group", groups, total)
            groups = _choose(links, "group", "member", members, total)
            reached = (groups.agg(F.sum(F.col("gain").cast("double"))).first()[0] or 0.0) / total**2
            if reached - before <= least_gain:
                break
        joined = _merge(links, members, groups, total) if reached - before_pass > least_gain else None
        if joined is None:
            break
        groups = _choose(links, "group", "member", joined, total)
    return members.select("id", "links", "label"), groups.select("id", "links", "label"), reached
