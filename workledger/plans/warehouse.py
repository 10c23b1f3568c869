"""The reporting warehouse: dimensions of the HR tables and a fact table of current assignments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from workledger.operators.table_versions import VersionedTable
from workledger.plans.assignment_log import current
from workledger.session import cut_lineage, new_work_path
from workledger.sources.tables import read_table

# Dimension table, its id column and its name column.
DIMENSIONS = (("departments", "dept_id", "dept_name"), ("employees", "emp_id", "full_name"), ("projects", "proj_id", "proj_name"))
UNKNOWN = "unknown"

# DuckDB statement of the fact table joined to its dimensions.
STAR_SCHEMA_SQL = """
WITH cur AS (SELECT DISTINCT * FROM assignments a WHERE loaded_at = (SELECT MAX(loaded_at) FROM assignments b WHERE b.assign_id = a.assign_id))
SELECT c.assign_id, e.emp_id, e.full_name, p.proj_id, p.proj_name, d.dept_id, d.dept_name,
       CAST(c.assigned_at AT TIME ZONE 'UTC' AS DATE) AS assigned_on, c.hours_per_week
FROM cur c LEFT JOIN employees e ON e.emp_id = c.emp_id
LEFT JOIN (SELECT DISTINCT * FROM projects) p ON p.proj_id = c.proj_id
LEFT JOIN departments d ON d.dept_id = p.dept_id
"""


def dimension(table: DataFrame, id_column: str) -> DataFrame:
    """The table's distinct rows under a text ``key``, and an unknown member whose columns are all NULL."""
    known = table.where(F.col(id_column).isNotNull()).distinct().withColumn("key", F.col(id_column).cast("string"))
    unknown = table.sparkSession.range(1).select(F.lit(UNKNOWN).alias("key"))
    return known.unionByName(unknown, allowMissingColumns=True)


def broken_references(facts: DataFrame, key: str, dim: DataFrame) -> DataFrame:
    """Values of ``key`` in the fact table that don't match exactly one dimension row."""
    members = dim.groupBy(F.col("key").alias(key)).agg(F.count(F.lit(1)).alias("members"))
    return facts.select(key).distinct().join(members, key, "left").where(F.coalesce("members", F.lit(0)) != 1)


def hr_star_schema(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Build the warehouse below ``target`` and return the facts joined to their dimensions.

    A build writes the dimensions first and the fact table last, all under one
    number, and readers take the dimensions of the newest complete fact table.  So
    a build that stops halfway changes nothing for them.  Ids that are NULL or name
    no row refer to the unknown member.
    """
    target = target or new_work_path(spark, "star_schema")
    tables = {name: VersionedTable(spark, f"{target}/{name}") for name in ("facts", *(d[0] for d in DIMENSIONS))}
    build = max(tables["facts"].committed(), default=0) + 1
    for name, id_column, _ in DIMENSIONS:
        tables[name].replace(dimension(read_table(spark, base, name), id_column), build)
    dims = {name: tables[name].read(before=build + 1) for name, _, _ in DIMENSIONS}

    employee = dims["employees"].select("emp_id", F.col("key").alias("employee_key"))
    department = dims["departments"].select("dept_id", F.col("key").alias("department_key"))
    project = dims["projects"].select("proj_id", "dept_id", F.col("key").alias("project_key")).join(department, "dept_id", "left")
    keys = [F.coalesce(k, F.lit(UNKNOWN)).alias(k) for k in ("department_key", "employee_key", "project_key")]
    booked = current(spark, base).join(employee, "emp_id", "left").join(project, "proj_id", "left")
    assigned_on = F.to_date(F.to_utc_timestamp("assigned_at", F.current_timezone())).alias("assigned_on")
    facts = cut_lineage(booked.select("assign_id", *keys, assigned_on, "hours_per_week"))
    for name, _, _ in DIMENSIONS:
        if not broken_references(facts, f"{name[:-1]}_key", dims[name]).isEmpty():
            raise ValueError(f"facts refer to {name} that don't have exactly one row")
    tables["facts"].replace(facts, build)

    joined = tables["facts"].read()
    for name, id_column, label in DIMENSIONS:
        joined = joined.join(dims[name].select(F.col("key").alias(f"{name[:-1]}_key"), id_column, label), f"{name[:-1]}_key")
    return joined.select("assign_id", "emp_id", "full_name", "proj_id", "proj_name", "dept_id", "dept_name", "assigned_on", "hours_per_week")
