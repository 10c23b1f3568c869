"""Project totals kept current from the changes of each load.

A newly loaded version adds its hours to its project and takes back what the version
before it had added, there or in another project.  So a batch costs its own rows and
the versions that they replace, never a new sum over the log.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from workledger.operators import versions
from workledger.operators.table_versions import VersionedTable
from workledger.sources import sinks
from workledger.sources.tables import TABLE_SCHEMAS

TOTALS = "proj_id long, assignments long, total_hours long"


def utc_day(ts: Column | str) -> Column:
    """The date of an instant in UTC, whatever the session time zone."""
    return F.to_date(F.to_utc_timestamp(ts, F.current_timezone()))


def daily_changes(before: DataFrame, batch: DataFrame) -> DataFrame:
    """Signed changes of each project's totals per day of loading: ``load_day``, ``proj_id``,
    ``assignments_change``, ``hours_change``.  Changes that cancel out give no row."""
    side = lambda version, sign: F.struct(F.col(version)["proj_id"].alias("proj_id"), F.lit(sign).alias("n"), (sign * F.coalesce(F.col(version)["hours_per_week"], F.lit(0))).alias("hours"))
    signed = versions.version_steps(before, batch).select(utc_day("loaded_at").alias("load_day"), F.inline(F.array(side("new", 1), side("old", -1))))
    # The version before a first one has no project either.
    return signed.where("proj_id is not null").groupBy("load_day", "proj_id").agg(
        F.sum("n").alias("assignments_change"), F.sum("hours").alias("hours_change")
    ).where("assignments_change <> 0 or hours_change <> 0")


class EffortView:
    """Totals per project in a folder, with the current assignments they stand for."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self.assignments = VersionedTable(spark, f"{self.root}/assignments")
        self.table = VersionedTable(spark, f"{self.root}/totals")

    def update(self, batch: DataFrame, number: int) -> DataFrame:
        """Take in the log rows of one batch and return its changes with the totals after them.

        ``number`` counts the batches from 1.  A batch may hold several days.  Everything
        is derived from the state before ``number``, so a batch that was stopped, or runs
        again, leaves the same state; a batch sent again under a new number changes nothing.
        """
        first = number == 1
        before = self.spark.createDataFrame([], TABLE_SCHEMAS["assignments"]) if first else self.assignments.read(before=number)
        totals = self.spark.createDataFrame([], TOTALS) if first else self.table.read(before=number)
        so_far = Window.partitionBy("proj_id").orderBy("load_day")
        known = totals.select("proj_id", F.col("assignments").alias("a"), F.col("total_hours").alias("h"))
        after = lambda start, change: (F.coalesce(start, F.lit(0)) + F.sum(change).over(so_far)).cast("long")
        changed = daily_changes(before, batch).join(known, "proj_id", "left").select(
            "load_day", "proj_id", "assignments_change", "hours_change",
            after("a", "assignments_change").alias("assignments"), after("h", "hours_change").alias("total_hours"),
        )
        path = f"{self.root}/changes/batch={number:08d}"
        sinks.write_parquet(changed, path)
        changed = self.spark.read.schema(changed.schema).parquet(path)
        latest = changed.groupBy("proj_id").agg(F.max(F.struct("load_day", "assignments", "total_hours")).alias("t")).select("proj_id", "t.assignments", "t.total_hours")
        self.table.upsert(latest, ["proj_id"], number)
        if first:
            self.assignments.replace(versions.current_state(batch), number)
        else:
            self.assignments.merge(batch, number)
        return changed

    def totals(self) -> DataFrame:
        """``proj_id``, ``assignments`` and ``total_hours`` after the last batch."""
        return self.table.read()
