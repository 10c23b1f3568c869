"""The stored HR tables: names, schemas and a Parquet reader.

Every job takes the folder that holds the tables as an argument, so the same
code runs on a laptop copy and on the cluster's warehouse path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

HR_TABLES = ("departments", "employees", "projects", "assignments")

# Column names and types of the four HR tables, in stored order.
TABLE_SCHEMAS: dict[str, T.StructType] = {
    "departments": T.StructType([
        T.StructField("dept_id", T.LongType()),
        T.StructField("dept_name", T.StringType()),
        T.StructField("parent_dept_id", T.LongType()),
        T.StructField("location", T.StringType()),
    ]),
    "employees": T.StructType([
        T.StructField("emp_id", T.LongType()),
        T.StructField("full_name", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("dept_id", T.LongType()),
        T.StructField("manager_id", T.LongType()),
        T.StructField("hire_date", T.DateType()),
        T.StructField("phone_numbers", T.StringType()),
        T.StructField("profilejson", T.StringType()),
        T.StructField("updated_at", T.TimestampType()),
    ]),
    "projects": T.StructType([
        T.StructField("proj_id", T.LongType()),
        T.StructField("proj_name", T.StringType()),
        T.StructField("dept_id", T.LongType()),
        T.StructField("status", T.StringType()),
        T.StructField("start_date", T.DateType()),
        T.StructField("end_date", T.DateType()),
    ]),
    "assignments": T.StructType([
        T.StructField("assign_id", T.LongType()),
        T.StructField("emp_id", T.LongType()),
        T.StructField("proj_id", T.LongType()),
        T.StructField("role", T.StringType()),
        T.StructField("hours_per_week", T.IntegerType()),
        T.StructField("assigned_at", T.TimestampType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]),
}


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one stored table (``<base>/<name>.parquet``)."""
    return spark.read.parquet(table_path(base, name))


def read_tables(spark: SparkSession, base: str, names=HR_TABLES) -> dict[str, DataFrame]:
    return {name: read_table(spark, base, name) for name in names}


def register_views(tables: dict[str, DataFrame]) -> None:
    """Name each table for SQL in this session, replacing earlier names."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
