"""Writers for job outputs: CSV reports, CSV datasets and Parquet tables.

All writers replace the target (``overwrite``).  Spark's file committer only
publishes files and the ``_SUCCESS`` marker when the whole job succeeds, so a
stopped job never leaves output that looks complete; rerunning it replaces any
partial files.  Writers refuse a target that holds one of the DataFrame's own
input files, because overwrite clears the target before reading it.
"""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import Column, DataFrame

# Options that make Spark's CSV writer round-trip every string: RFC 4180 quoting
# with doubled quotes, no trimming of outer spaces, NULL as an empty unquoted
# cell and the empty string as "".
CSV_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": '""',
}

# Matching read options: quoted fields may span lines, and a marker that never
# occurs as the NULL text lets a quoted empty cell come back as ''.
CSV_READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "\u0000",
    "emptyValue": "",
    "mode": "FAILFAST",
}


def _normalise(path: str) -> str:
    path = unquote(path)
    for prefix in ("file://", "file:"):
        if path.startswith(prefix):
            path = path[len(prefix):]
    return path.rstrip("/")


def check_target(df: DataFrame, target: str) -> None:
    """Refuse to overwrite a folder that holds one of ``df``'s input files."""
    tgt = _normalise(target) + "/"
    for f in df.inputFiles():
        if _normalise(f).startswith(tgt):
            raise ValueError(f"refusing to overwrite {target}: it holds input file {f}")


def write_csv(df: DataFrame, target: str) -> str:
    """Write ``df`` as CSV part files, each with its own header line."""
    check_target(df, target)
    df.write.mode("overwrite").options(**CSV_WRITE_OPTIONS).csv(target)
    return target


def write_csv_report(df: DataFrame, target: str, order: list[Column]) -> str:
    """Write a report, sorted by ``order``, as a folder holding a single CSV part file.

    The rows are sorted in the partition that is written, so the file keeps
    their order.  One task writes the file, so use this for reports, not for
    bulk data.
    """
    check_target(df, target)
    df.repartition(1).sortWithinPartitions(*order).write.mode("overwrite").options(**CSV_WRITE_OPTIONS).csv(target)
    return target


def read_csv_dataset(spark, path: str, schema) -> DataFrame:
    """Read back a CSV dataset written by :func:`write_csv` with a known schema."""
    return spark.read.options(**CSV_READ_OPTIONS).schema(schema).csv(path)


def write_parquet(df: DataFrame, target: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as Parquet, nested types intact, replacing the target."""
    check_target(df, target)
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(target)
    return target
