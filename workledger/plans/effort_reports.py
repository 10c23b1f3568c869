"""Effort reports: total booked weekly hours per project, and their exports.

These are the load-check and ranking jobs run after every HR export: count the
loaded rows, rank projects by booked hours, export the ranking as CSV and show
its first page.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from workledger.operators import effort
from workledger.operators.ranking import dense_rank_desc
from workledger.session import new_work_path
from workledger.sources import csv_files, sinks
from workledger.sources.manifest import dataset_manifest
from workledger.sources.tables import HR_TABLES, read_table, read_tables, register_views

EFFORT_SCHEMA = T.StructType([
    T.StructField("proj_id", T.LongType()),
    T.StructField("proj_name", T.StringType()),
    T.StructField("total_hours", T.LongType()),
])

# DuckDB statement of the effort report over the stored tables.
PROJECT_EFFORT_SQL = """
SELECT p.proj_id, p.proj_name, CAST(SUM(a.hours_per_week) AS BIGINT) AS total_hours
FROM projects p JOIN assignments a ON p.proj_id = a.proj_id
GROUP BY p.proj_id, p.proj_name
"""

# DuckDB statement of the report's first page.
TOP_PROJECTS_SQL = """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY total_hours DESC NULLS LAST, proj_id) AS INTEGER) AS rank_no,
       proj_id, proj_name, total_hours
FROM (""" + PROJECT_EFFORT_SQL + """) e
ORDER BY total_hours DESC NULLS LAST, proj_id LIMIT 20
"""

# DuckDB statement of the dense ranking.
DENSE_RANK_SQL = """
SELECT proj_id, proj_name, total_hours,
       CAST(CASE WHEN total_hours IS NOT NULL
            THEN DENSE_RANK() OVER (PARTITION BY total_hours IS NULL ORDER BY total_hours DESC) END AS INTEGER)
         AS dense_rank_no
FROM (""" + PROJECT_EFFORT_SQL + """) e
"""

# DuckDB statement of the per-table row counts.
TABLE_ROW_COUNTS_SQL = """
SELECT 'departments' AS table_name, COUNT(*) AS row_count FROM departments
UNION ALL SELECT 'employees', COUNT(*) FROM employees
UNION ALL SELECT 'projects', COUNT(*) FROM projects
UNION ALL SELECT 'assignments', COUNT(*) FROM assignments
"""


def effort_table(spark: SparkSession, base: str) -> DataFrame:
    """The effort report in report order, computed from the stored tables."""
    projects = read_table(spark, base, "projects")
    assignments = read_table(spark, base, "assignments")
    return effort.ranked(effort.project_effort(projects, assignments))


def export_effort_report(report: DataFrame, target: str) -> DataFrame:
    """Write the ordered report as one CSV file with a header and read it back."""
    sinks.write_csv_report(report, target, effort.effort_order())
    return sinks.read_csv_dataset(report.sparkSession, target, EFFORT_SCHEMA)


def project_effort_report(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Total weekly hours per project, highest first, exported as one CSV file.

    Returns the exported file read back, which holds the rows in report order.
    """
    target = target or new_work_path(spark, "project_effort")
    return export_effort_report(effort_table(spark, base), target)


def sql_over_named_views(spark: SparkSession, base: str) -> DataFrame:
    """Register the four HR tables as views and answer the effort question in SQL."""
    register_views(read_tables(spark, base))
    return effort.project_effort_sql(spark)


def top_projects_by_hours(spark: SparkSession, base: str, k: int = 20) -> DataFrame:
    """The report's first page: the ``k`` projects with the most hours, ranked."""
    projects = read_table(spark, base, "projects")
    assignments = read_table(spark, base, "assignments")
    return effort.top_k(effort.project_effort(projects, assignments), k)


def project_effort_dense_rank(spark: SparkSession, base: str) -> DataFrame:
    """Every project of the report with a dense rank of its total hours."""
    projects = read_table(spark, base, "projects")
    assignments = read_table(spark, base, "assignments")
    return dense_rank_desc(effort.project_effort(projects, assignments), "total_hours", "dense_rank_no")


def count_rows(tables: dict[str, DataFrame]) -> DataFrame:
    """One ``(table_name, row_count)`` row per table, as a single result.

    Each count is a keyless aggregate: partial counts per task and one final
    sum, so no table is shuffled.
    """
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )
        for name, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def table_row_counts(spark: SparkSession, base: str) -> DataFrame:
    """Row counts of the four stored HR tables, as a load check."""
    return count_rows(read_tables(spark, base, HR_TABLES))


def csv_partitioned_sink(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Write the effort report as several CSV part files with headers; read it back."""
    target = target or new_work_path(spark, "project_effort_parts")
    # An explicit partition count is kept by adaptive execution, so the report
    # lands in several files (one per shuffle partition) even when it is small.
    report = effort_table(spark, base).repartition(int(spark.conf.get("spark.sql.shuffle.partitions")))
    sinks.write_csv(report, target)
    return sinks.read_csv_dataset(spark, target, EFFORT_SCHEMA)


def output_manifest(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Write the effort report and list its data files with size and row count."""
    target = target or new_work_path(spark, "project_effort")
    project_effort_report(spark, base, target)
    return dataset_manifest(spark, target, "csv")


# DuckDB statement of the load-check counts.
LOAD_CHECK_COUNTS_SQL = """
SELECT (SELECT COUNT(*) FROM employees) AS employee_count,
       (SELECT COUNT(*) FROM assignments) AS assignment_count,
       (SELECT COUNT(*) FROM projects) AS project_count
"""


def load_check_counts_sql(spark: SparkSession, base: str) -> DataFrame:
    """The load check as SQL over named views: one row of aliased counts."""
    register_views(read_tables(spark, base))
    return csv_files.count_rows_sql(
        spark, {"employees": "employee_count", "assignments": "assignment_count", "projects": "project_count"}
    )


def assignment_count_action(spark: SparkSession, base: str) -> DataFrame:
    """The load check as an eager ``count()`` of the assignment log."""
    return csv_files.count_action(read_table(spark, base, "assignments"), "assignment_count")
