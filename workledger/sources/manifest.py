"""Listing of a written dataset: its data files with size and row count.

File sizes come from Spark's ``binaryFile`` source without reading any
content; row counts come from reading the dataset once and grouping by the
file each row came from (``_metadata.file_path``).  Both sides are joined on
that same URI form, so paths with spaces or other escaped characters match.
Spark's listing already skips files whose names start with ``_`` or ``.``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from workledger.sources.sinks import CSV_READ_OPTIONS


def dataset_manifest(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """(path, bytes, rows) per non-empty data file of a CSV or Parquet dataset.

    A CSV file holding only its header has 0 rows.  The sum of ``rows`` equals
    the row count of the dataset read as a whole.
    """
    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
        .select("path", F.col("length").alias("bytes"), F.col("_metadata.file_path").alias("_uri"))
        .where(F.col("bytes") > 0)
    )
    if fmt == "csv":
        reader = spark.read.options(**CSV_READ_OPTIONS).option("recursiveFileLookup", "true").csv(path)
    elif fmt == "parquet":
        reader = spark.read.option("recursiveFileLookup", "true").parquet(path)
    else:
        raise ValueError(f"unknown format {fmt}")
    rows = reader.select(F.col("_metadata.file_path").alias("_uri")).groupBy("_uri").agg(F.count(F.lit(1)).alias("rows"))
    return files.join(rows, "_uri", "left").select(
        "path", F.col("bytes").cast("long"), F.coalesce("rows", F.lit(0)).cast("long").alias("rows")
    )
