"""Project effort: total booked weekly hours per project.

The report joins projects to assignments on ``proj_id``, groups by
``(proj_id, proj_name)`` and sums ``hours_per_week``.  Rows count as stored:
a repeated assignment row counts again and a project row stored twice doubles
its total.  NULL hours are skipped and an all-NULL group totals NULL.

At scale the assignment log is the big side and one shared project carries a
large share of its rows.  Summing the log per ``proj_id`` *before* the join
(with Spark's map-side partial aggregation) turns that hot key into one row per
task, and the join then meets one row per project instead of the whole log.
The project side is reduced to its distinct ``(proj_id, proj_name)`` rows with
their multiplicity, which restores the doubling of repeated project rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

EFFORT_COLUMNS = ["proj_id", "proj_name", "total_hours"]


def effort_order() -> list[Column]:
    """Report order: highest total first, NULL totals last, ties by id."""
    return [F.col("total_hours").desc_nulls_last(), F.col("proj_id").asc_nulls_last()]


def hours_per_project(assignments: DataFrame, measure: str = "hours_per_week") -> DataFrame:
    """Partial totals of the assignment log per non-NULL ``proj_id``."""
    return (
        assignments.where(F.col("proj_id").isNotNull())
        .groupBy("proj_id")
        .agg(
            F.sum(measure).alias("hours"),
            F.count(F.lit(1)).alias("rows"),
        )
    )


def project_effort(projects: DataFrame, assignments: DataFrame) -> DataFrame:
    """Total weekly hours per ``(proj_id, proj_name)`` (unordered).

    Equivalent to ``SUM(hours) ... FROM projects JOIN assignments USING
    (proj_id) GROUP BY proj_id, proj_name`` but with the log aggregated first.
    """
    per_project = hours_per_project(assignments)
    copies = (
        projects.where(F.col("proj_id").isNotNull())
        .groupBy("proj_id", "proj_name")
        .agg(F.count(F.lit(1)).alias("copies"))
    )
    return copies.join(per_project, "proj_id").select(
        "proj_id",
        "proj_name",
        (F.col("hours") * F.col("copies")).alias("total_hours"),
    )


def project_effort_sql(spark, projects_view: str = "projects", assignments_view: str = "assignments") -> DataFrame:
    """The effort question as SQL text over registered views."""
    return spark.sql(
        f"""
        SELECT p.proj_id, p.proj_name, SUM(a.hours_per_week) AS total_hours
        FROM {projects_view} p
        JOIN {assignments_view} a ON p.proj_id = a.proj_id
        GROUP BY p.proj_id, p.proj_name
        ORDER BY total_hours DESC
        """
    )


def ranked(df: DataFrame) -> DataFrame:
    """Sort an effort table into report order."""
    return df.orderBy(*effort_order())


def top_k(df: DataFrame, k: int = 20) -> DataFrame:
    """The first ``k`` rows in report order with their 1-based ``rank_no``.

    ``orderBy().limit()`` plans as a TakeOrderedAndProject: every task keeps
    its own best ``k`` and only those reach the final merge, so no full sort
    or shuffle of the table happens.  The rank is then numbered over at most
    ``k`` rows.
    """
    head = df.orderBy(*effort_order()).limit(k)
    w = Window.orderBy(*effort_order())
    return head.select(F.row_number().over(w).cast("int").alias("rank_no"), *df.columns)
