"""Alerts for employees who stay overbooked, from the assignment log as it arrives.

An employee's load is the sum of current weekly hours on active projects.  An overload
begins when the load rises above the limit and is over when it no longer is; if it lasts
for the whole span, it raises one alert.  Time is ``loaded_at``: any later row of the log
makes an alert due, not only one of the same employee.

Each micro-batch turns its new versions into signed changes of loads and follows those
from the stored load of each employee.  All tables are numbered by micro-batch and
derived from those before, so a batch that runs again after a stop writes the same
alerts in the same place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.window import Window

from workledger.operators import versions
from workledger.operators.table_versions import VersionedTable
from workledger.sources import sinks
from workledger.sources.tables import TABLE_SCHEMAS

LIMIT_HOURS = 40
SPAN_HOURS = 14 * 24
LOADS = "emp_id long, at timestamp, load long, since timestamp"
ALERTS = "emp_id long, since timestamp, alert_at timestamp, weekly_hours long"


def load_changes(before: DataFrame, batch: DataFrame, active: DataFrame) -> DataFrame:
    """How a batch changes employees' loads: ``emp_id``, ``at`` and ``change`` in hours."""
    side = lambda version, sign: F.struct(F.col(version)["emp_id"].alias("emp_id"), F.col(version)["proj_id"].alias("proj_id"), (sign * F.col(version)["hours_per_week"]).alias("change"))
    signed = versions.version_steps(before, batch).select(F.col("loaded_at").alias("at"), F.inline(F.array(side("new", 1), side("old", -1))))
    counted = signed.where("emp_id is not null and change <> 0").join(active, "proj_id", "left_semi")
    return counted.groupBy("emp_id", "at").agg(F.sum("change").alias("change")).where("change <> 0")


def follow_loads(loads: DataFrame, changes: DataFrame, limit: int) -> DataFrame:
    """Every moment at which a load changed, the stored one first: ``emp_id``, ``at``,
    ``load``, ``until`` (the next change) and ``since``, when the overload began, if there is one."""
    stored = loads.select("emp_id", "at", F.col("load").alias("change"), F.col("since").alias("carried"), F.lit(0).alias("turn"))
    moments = stored.unionByName(changes.withColumns({"carried": F.lit(None).cast("timestamp"), "turn": F.lit(1)}))
    in_order = Window.partitionBy("emp_id").orderBy("at", "turn")
    over = F.col("load") > limit
    begins = over & ~F.coalesce(F.lag(over).over(in_order), F.lit(False))
    return (
        moments.withColumn("load", F.sum("change").over(in_order))
        .withColumn("begun", F.when(begins, F.coalesce("carried", "at")))
        .withColumn("since", F.when(over, F.last("begun", ignorenulls=True).over(in_order)))
        .select("emp_id", "at", "load", F.lead("at").over(in_order).alias("until"), "since")
    )


def start_overload_alerts(stream: DataFrame, active: DataFrame, root: str, checkpoint: str, limit: int = LIMIT_HOURS, span_hours: int = SPAN_HOURS, available_now: bool = False) -> StreamingQuery:
    """Write an alert for each employee whose load stays above ``limit`` for ``span_hours``.

    ``active`` holds the ids (``proj_id``) of the projects that count.  The log must
    arrive in order of ``loaded_at``, all rows of one instant together; repeated rows
    change nothing.  :func:`read_alerts` gives the alerts below ``root``.
    """
    spark = stream.sparkSession
    assignments, loads = VersionedTable(spark, f"{root}/assignments"), VersionedTable(spark, f"{root}/loads")

    def follow(batch: DataFrame, batch_id: int) -> None:
        number = batch_id + 1
        first = not [n for n in loads.committed() if n < number]
        before = spark.createDataFrame([], TABLE_SCHEMAS["assignments"]) if first else assignments.read(before=number)
        known = spark.createDataFrame([], LOADS) if first else loads.read(before=number)
        told = None if first else assignments.load_times(before=number).agg(F.unix_micros(F.max("loaded_at"))).first()[0]
        now = max(told or 0, batch.agg(F.unix_micros(F.max("loaded_at"))).first()[0] or 0)
        # Alerts and loads both come from the moments, which take a merge of the whole log so far.
        moments = follow_loads(known, load_changes(before, batch, active), limit).persist()
        due = F.unix_micros("since") + span_hours * 3_600_000_000
        alerts = moments.withColumn("alert_at", F.timestamp_micros(due)).where(
            (due <= now) & (due > (told or 0)) & F.expr("alert_at >= at and (until is null or alert_at < until)")
        )
        sinks.write_parquet(alerts.select("emp_id", "since", "alert_at", F.col("load").alias("weekly_hours")), f"{root}/alerts/batch={number:08d}")
        loads.replace(moments.where("until is null and load <> 0").select("emp_id", "at", "load", "since"), number)
        moments.unpersist()
        if first:
            assignments.replace(versions.current_state(batch), number)
        else:
            assignments.merge(batch, number)

    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(follow)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def read_alerts(spark: SparkSession, root: str) -> DataFrame:
    """The alerts raised so far: ``emp_id``, ``since``, ``alert_at`` and ``weekly_hours``, the load at that moment."""
    return spark.read.schema(ALERTS).parquet(f"{root}/alerts/*")
