"""The assignment log as versions: distinct rows, current state and merges.

A stored assignment row is one version of ``assign_id``; rows equal in
``(assign_id, loaded_at)`` are re-deliveries of the same version and identical
in every column.  The current state keeps, per ``assign_id``, the version with
the greatest ``loaded_at``.

The current state is a window over ``assign_id`` (newest first, first row
kept): one shuffle by the evenly spread assignment id and one sort within
partitions, with Spark's window group limit trimming each group before the
shuffle.  Re-deliveries are removed with a hash aggregation over all columns,
exact because copies are identical, which drops repeats in each task before
they are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

KEY = "assign_id"
VERSION = "loaded_at"


def distinct_versions(log: DataFrame) -> DataFrame:
    """One row per ``(assign_id, loaded_at)``; re-delivered copies count once."""
    return log.distinct()


def current_state(log: DataFrame) -> DataFrame:
    """Per ``assign_id``, the stored row with the greatest ``loaded_at``."""
    newest_first = Window.partitionBy(KEY).orderBy(F.col(VERSION).desc())
    return log.withColumn("_n", F.row_number().over(newest_first)).where(F.col("_n") == 1).drop("_n")


def merge_latest(target: DataFrame, batch: DataFrame) -> DataFrame:
    """Upsert ``batch`` into ``target`` by ``assign_id``, newest load winning.

    Idempotent (merging a batch twice changes nothing) and order-free (any
    split of the batch merged in any order gives the same table), because
    the result only depends on the union of the rows.
    """
    return current_state(target.unionByName(batch))


def exact_duplicates(log: DataFrame) -> DataFrame:
    """Versions stored two or more times, with their number of copies."""
    return (
        log.groupBy(KEY, VERSION)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
    )


def version_history(log: DataFrame) -> DataFrame:
    """Validity intervals of the distinct versions of every assignment.

    The window is partitioned by ``assign_id``; an assignment has a handful of
    versions, so each window partition is tiny.
    """
    w = Window.partitionBy(KEY).orderBy(VERSION)
    return distinct_versions(log).select(
        KEY,
        F.col(VERSION).alias("valid_from"),
        F.lead(VERSION).over(w).alias("valid_to"),
        F.lead(VERSION).over(w).isNull().alias("is_current"),
        F.row_number().over(w).cast("int").alias("version_no"),
        "emp_id",
        "proj_id",
        "hours_per_week",
    )


def unique_projects(projects: DataFrame) -> DataFrame:
    """One row per ``proj_id``; repeated project rows are identical copies."""
    return projects.where(F.col("proj_id").isNotNull()).dropDuplicates(["proj_id"])


def version_steps(before: DataFrame, batch: DataFrame) -> DataFrame:
    """What a batch of log rows changes: one row per new version, with the one it replaces.

    ``before`` is the current state so far.  Returns ``loaded_at`` and the structs
    ``old`` (NULL for a first version) and ``new``, each with the columns of the log.
    Rows that the state already covers, or repeat each other, are no change.
    """
    columns = F.struct(*[F.col(c) for c in before.columns]).alias("new")
    known = before.join(batch.select(KEY).distinct(), KEY, "left_semi").select(KEY, VERSION, columns, F.lit(True).alias("stored"))
    arrived = distinct_versions(batch).select(KEY, VERSION, columns, F.lit(False).alias("stored"))
    in_order = Window.partitionBy(KEY).orderBy(VERSION, F.desc("stored"))
    newest_stored = F.max(F.when(F.col("stored"), F.col(VERSION))).over(Window.partitionBy(KEY))
    steps = known.unionByName(arrived).withColumn("covered", newest_stored).where(F.col("stored") | F.col("covered").isNull() | (F.col(VERSION) > F.col("covered")))
    return steps.withColumn("old", F.lag("new").over(in_order)).where(~F.col("stored")).select(VERSION, "old", "new")
