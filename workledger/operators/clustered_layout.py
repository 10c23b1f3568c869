"""A table stored so that a search by either of two columns opens few files.

The rows are cut into bands of equal size along the first column, and each band into
files of equal size along the second.  A value of the first column then lies in the
files of one band, and one of the second in about one file of every band.  Frequent
values are spread over several files, so none grows with them.  The index next to the
data holds each file's range of values.
"""

from __future__ import annotations

from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from workledger.operators.ranking import number_rows
from workledger.sources import sinks

INDEX = "_index"


def write_clustered(df: DataFrame, target: str, first: str, second: str, files: int) -> DataFrame:
    """Write all rows of ``df`` to ``files`` Parquet files, replacing ``target``, and return the index.

    The index has a row for each file: ``path``, ``rows`` and the least and greatest
    value of both columns.  A table with fewer rows than ``files`` gets a file for each row.
    """
    spark = df.sparkSession
    total = df.count()
    files = min(files, total) or 1
    # As many bands as make both sides of the grid about equal, and files a multiple of them.
    bands = max(b for b in range(1, int(files**0.5) + 1) if files % b == 0)
    rest = [c for c in df.columns if c not in (first, second)]
    slot = lambda place, parts: F.floor(F.col(place) * parts / F.lit(total)).cast("int")
    banded = number_rows(df, [first, second, *rest], "_place").withColumn("_band", slot("_place", bands)).drop("_place")
    placed = number_rows(banded, ["_band", second, first, *rest], "_place").withColumn("_file", slot("_place", files))
    sinks.write_parquet(placed.repartitionById(files, "_file").select(*df.columns), target)
    bounds = [f(c).alias(f"{name}_{c}") for c in (first, second) for f, name in ((F.min, "min"), (F.max, "max"))]
    written = spark.read.schema(df.schema).parquet(target)
    sinks.write_parquet(written.groupBy(F.col("_metadata.file_path").alias("path")).agg(F.count(F.lit(1)).alias("rows"), *bounds).coalesce(1), f"{target}/{INDEX}")
    return read_index(spark, target)


def read_index(spark: SparkSession, target: str) -> DataFrame:
    return spark.read.parquet(f"{target}/{INDEX}")


def search(spark: SparkSession, target: str, **values) -> DataFrame:
    """The rows that have the given values, from only the files whose ranges include them."""
    includes = reduce(lambda a, b: a & b, (F.lit(v).between(F.col(f"min_{c}"), F.col(f"max_{c}")) for c, v in values.items()))
    paths = [unquote(r["path"]) for r in read_index(spark, target).where(includes).select("path").collect()]
    stored = spark.read.parquet(target)
    found = spark.read.schema(stored.schema).parquet(*paths) if paths else stored.limit(0)
    return found.where(reduce(lambda a, b: a & b, (F.col(c) == v for c, v in values.items())))
