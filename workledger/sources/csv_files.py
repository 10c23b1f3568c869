"""Spark's own CSV reader, as used for plain exports: one file or a folder.

``dialect="spark"`` keeps Spark's defaults (backslash escapes, one record per
line).  ``dialect="rfc4180"`` reads standard CSV: quotes inside quoted fields
are doubled and a quoted field may span lines (``multiLine``, which makes each
file one task).  Column names come from each file's first line; files are
matched by position, so shards must share a header order (the export reader
in :mod:`workledger.sources.export_csv` matches by name instead).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

DIALECTS = {
    "spark": {},
    "rfc4180": {"quote": '"', "escape": '"', "multiLine": "true"},
}


def read_csv(spark: SparkSession, path: str, infer_schema: bool = True, schema: T.StructType | None = None,
             dialect: str = "spark", strict: bool = False) -> DataFrame:
    """Read a CSV file or folder with a header line.

    ``infer_schema`` runs Spark's type inference pass over the data; a given
    ``schema`` skips it.  ``strict`` checks every file's header against the
    schema and fails on malformed records instead of filling NULLs.
    """
    reader = spark.read.option("header", "true").options(**DIALECTS[dialect])
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", str(infer_schema).lower())
    if strict:
        reader = reader.option("enforceSchema", "false").option("mode", "FAILFAST")
    return reader.csv(path)


def schema_rows(spark: SparkSession, df: DataFrame, table: str) -> DataFrame:
    """A DataFrame's columns as (table_name, column_name, position, spark_type) rows."""
    rows = [(table, f.name, i + 1, f.dataType.simpleString().upper()) for i, f in enumerate(df.schema.fields)]
    return spark.createDataFrame(rows, "table_name string, column_name string, position int, spark_type string")


def count_rows_sql(spark: SparkSession, views: dict[str, str]) -> DataFrame:
    """Row counts of registered views through SQL, one aliased column per view.

    ``views`` maps a view name to the alias of its count, e.g.
    ``{"employees": "employee_count"}``.
    """
    parts = ", ".join(f"(SELECT COUNT(*) FROM {v}) AS {alias}" for v, alias in views.items())
    return spark.sql(f"SELECT {parts}")


def count_action(df: DataFrame, name: str = "row_count") -> DataFrame:
    """``df.count()`` run eagerly, returned as a one-row table."""
    return df.sparkSession.createDataFrame([(df.count(),)], f"{name} bigint")

