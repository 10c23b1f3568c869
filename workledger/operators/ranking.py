"""Global ranks without funnelling a table through one task.

A window with no ``partitionBy`` sends every row to a single task.  Here the
values are range-partitioned instead; each partition numbers its own rows, the
row count of every partition (one small row per partition) gives the offset of
the partitions before it, and ``offset + local number`` is the global rank.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from workledger.session import cut_lineage


def dense_rank_desc(df: DataFrame, value: str, out: str, partitions: int | None = None) -> DataFrame:
    """Add ``out``: the dense rank of ``value``, highest first; NULL values rank NULL."""
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    distinct_values = df.where(F.col(value).isNotNull()).select(value).distinct()
    local = (
        distinct_values.repartitionByRange(n, F.col(value).desc())
        .withColumn("_pid", F.spark_partition_id())
        .withColumn(
            "_local",
            F.row_number().over(Window.partitionBy("_pid").orderBy(F.col(value).desc())),
        )
    )
    # Materialise once so that the offsets below and the ranks agree on the
    # same partitioning.
    local = cut_lineage(local)
    sizes = local.groupBy("_pid").agg(F.max("_local").alias("_size"), F.max(value).alias("_top"))
    # Partitions hold descending ranges; order them by their largest value.
    offsets = sizes.select(
        "_pid",
        (F.sum("_size").over(Window.orderBy(F.col("_top").desc())) - F.col("_size")).alias("_offset"),
    )
    ranks = local.join(F.broadcast(offsets), "_pid").select(
        value, (F.col("_offset") + F.col("_local")).cast("int").alias(out)
    )
    return df.join(ranks, value, "left").select(*df.columns, out)


def number_rows(df: DataFrame, order: list[str], out: str) -> DataFrame:
    """Add ``out``: each row's place, from 0, when the whole table is sorted by ``order``.

    Every partition holds a range of the order and numbers its own rows; the sizes of
    the partitions before it give the rest.  Equal rows get different places.
    """
    local = cut_lineage(
        df.repartitionByRange(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *order)
        .sortWithinPartitions(*order).withColumn("_id", F.monotonically_increasing_id())
    )
    # The upper bits of the id are the partition's number, the lower 33 the row's within it.
    part = F.shiftright("_id", 33)
    sizes = local.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_size"))
    before = sizes.select("_part", (F.sum("_size").over(Window.orderBy("_part")) - F.col("_size")).alias("_before"))
    place = F.col("_before") + F.col("_id").bitwiseAND(F.lit((1 << 33) - 1))
    return local.join(F.broadcast(before), part == F.col("_part")).select(*df.columns, place.alias(out))
