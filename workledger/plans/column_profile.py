"""What each column of the stored tables holds, to know the data before using it."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from workledger.sources.tables import HR_TABLES, read_table


def value_text(name: str, kind: T.DataType) -> Column:
    """A value as text, one text for each value: timestamps in UTC, with a fraction only where there is one."""
    value = F.col(f"`{name}`")
    if not isinstance(kind, T.TimestampType):
        return value.cast("string")
    micros = F.pmod(F.unix_micros(value), F.lit(1_000_000))
    seconds = F.date_format(F.to_utc_timestamp(value, F.current_timezone()), "yyyy-MM-dd HH:mm:ss")
    return F.when(micros == 0, seconds).otherwise(F.concat(seconds, F.lit("."), F.lpad(micros.cast("string"), 6, "0")))


def value_counts(table: DataFrame, name: str, kind: T.DataType) -> DataFrame:
    """One row: ``nulls``, ``distinct_values`` and ``top_count`` of a column."""
    plain = isinstance(kind, (T.IntegralType, T.DateType, T.TimestampType, T.StringType))
    value = F.col(f"`{name}`") if plain else value_text(name, kind)
    return table.groupBy(value.alias("value")).agg(F.count(F.lit(1)).alias("n")).agg(
        F.sum(F.when(F.col("value").isNull(), F.col("n"))).alias("nulls"), F.count("value").alias("distinct_values"), F.max(F.when(F.col("value").isNotNull(), F.col("n"))).alias("top_count")
    )


def profile_columns(table: DataFrame) -> DataFrame:
    """One row per column: ``column_name``, ``position`` (from 1), ``nulls``, ``distinct_values``,
    ``top_count`` (rows with the most frequent value), ``min_value`` and ``max_value`` as text.

    Each column is counted by itself, so a task holds the different values of one column
    and not of all; it first adds up its own equal values, so a frequent value is a row
    per task.  Numbers and times are ordered by value and text by code point.  Columns of
    an empty table, or without values, have zeros and NULLs.
    """
    fields = list(enumerate(table.schema.fields, 1))
    counts = reduce(DataFrame.unionByName, [value_counts(table, f.name, f.dataType).select(F.lit(k).alias("position"), "*") for k, f in fields])
    ends = table.agg(*[f(F.col(f"`{x.name}`")).alias(f"{end}{k}") for k, x in fields for f, end in ((F.min, "min"), (F.max, "max"))])
    listed = ends.select(F.inline(F.array(*[
        F.struct(F.lit(x.name).alias("column_name"), F.lit(k).alias("position"), value_text(f"min{k}", x.dataType).alias("min_value"), value_text(f"max{k}", x.dataType).alias("max_value"))
        for k, x in fields
    ])))
    number = lambda name: F.coalesce(name, F.lit(0)).cast("long").alias(name)
    return listed.join(counts, "position", "left").select("column_name", "position", number("nulls"), number("distinct_values"), number("top_count"), "min_value", "max_value")


def hr_column_profile(spark: SparkSession, base: str) -> DataFrame:
    """Missing, distinct, most frequent and extreme values of every column of the HR tables."""
    profiles = [profile_columns(read_table(spark, base, name)).select(F.lit(name).alias("table_name"), "*") for name in HR_TABLES]
    return reduce(DataFrame.unionByName, profiles)
