"""Reconciliation of the CSV export with the stored tables, record by record."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from workledger.plans.export_jobs import table_dir
from workledger.session import cut_lineage, new_work_path
from workledger.sources import export_csv, sinks
from workledger.sources.tables import TABLE_SCHEMAS, read_table

# What names a record in each table.
TABLE_KEYS = {
    "departments": ["dept_id"],
    "projects": ["proj_id"],
    "employees": ["emp_id"],
    "assignments": ["assign_id", "loaded_at"],
}


def compare_records(records: DataFrame, stored: DataFrame, keys: list[str]) -> DataFrame:
    """Hold each different record against the stored rows of its key.

    ``records`` has the columns of ``stored``, ``file_name`` and ``line_no``.  Adds
    ``differing``: the columns in which the record differs from the stored row
    nearest to it, empty for an equal row and null for a key that isn't stored.
    Repeated records become one, with its first place.
    """
    columns = stored.columns
    others = [c for c in columns if c not in keys]
    once = records.groupBy(*columns).agg(F.min(F.struct("file_name", "line_no")).alias("place"))
    # Stored rows of one key are copies or a few versions.
    known = stored.groupBy(*keys).agg(F.collect_set(F.struct(*others)).alias("versions"))

    def difference(version):
        unequal = [F.when(~F.col(c).eqNullSafe(version[c]), F.lit(c)) for c in others]
        names = F.array_compact(F.array(*unequal))
        return F.struct(F.size(names).alias("n"), names.alias("names"))

    nearest = F.array_min(F.transform("versions", difference))
    return once.join(known, keys, "left").select(*columns, "place.file_name", "place.line_no", nearest["names"].alias("differing"))


def export_reconciliation(spark: SparkSession, root: str, base: str, target: str | None = None) -> DataFrame:
    """Count how the records of each export folder below ``root`` agree with the tables in ``base``.

    One row for each table: ``rejected`` records do not fit the table's types;
    ``matching`` ones equal a stored row, ``changed`` ones differ from the rows of
    their key, ``unknown`` ones have no stored key, and ``missing`` counts stored keys
    without a record.  Changed and unknown records are written to
    ``<target>/<table>_changed`` and ``<target>/<table>_unknown`` with file and line.
    """
    target = (target or new_work_path(spark, "reconciliation")).rstrip("/")
    results = []
    for table, keys in TABLE_KEYS.items():
        schema = TABLE_SCHEMAS[table]
        typed = export_csv.typed_records(export_csv.shard_records(spark, table_dir(root, table)), schema)
        stored = read_table(spark, base, table).select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])
        judged = cut_lineage(compare_records(typed.where("problem is null").drop("problem", "text"), stored, keys))
        sinks.write_parquet(judged.where("size(differing) > 0"), f"{target}/{table}_changed")
        sinks.write_parquet(judged.where("differing is null").drop("differing"), f"{target}/{table}_unknown")
        missing = stored.select(*keys).distinct().join(judged.select(*keys), keys, "left_anti").agg(F.count("*").alias("missing"))
        rejected = typed.agg(F.count_if(F.col("problem").isNotNull()).alias("rejected"))
        outcome = judged.agg(
            F.count_if(F.size("differing") == 0).alias("matching"),
            F.count_if(F.size("differing") > 0).alias("changed"),
            F.count_if(F.col("differing").isNull()).alias("unknown"),
        )
        # Each side is a single row of counts.
        results.append(rejected.join(outcome).join(missing).select(F.lit(table).alias("table_name"), "rejected", "matching", "changed", "unknown", "missing"))
    return export_csv.union_all(results)
