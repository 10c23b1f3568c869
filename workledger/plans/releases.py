"""Tables for readers outside the HR team: de-identified people and their bookings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from workledger.functions import profiles
from workledger.plans.assignment_log import current
from workledger.session import new_work_path
from workledger.sources import sinks
from workledger.sources.tables import read_table


def person_code(emp_id: Column, secret: str) -> Column:
    """A person's code in a release: SHA-256 of the secret and the id, which can't be undone without the secret."""
    return F.sha2(F.concat(F.lit(f"{secret}:"), emp_id.cast("string")), 256)


def hr_data_deidentified(spark: SparkSession, base: str, target: str | None = None, secret: str = "release-1", k: int = 5) -> DataFrame:
    """Release employees and their current assignments without names, contacts or ids.

    An employee is released if at least ``k`` share the department and the decade
    of hiring, NULLs counting as equal.  Writes the tables ``employees``,
    ``assignments`` and ``summary`` (how many were released and left out) below
    the target, and returns the first.
    """
    target = target or new_work_path(spark, "deidentified")
    people = read_table(spark, base, "employees").select(
        "emp_id", "dept_id", (F.floor(F.year("hire_date") / 10) * 10).cast("int").alias("hire_decade"),
        profiles.parse_profile("profilejson")["experience"].alias("experience"),
    )
    groups = people.groupBy(F.col("dept_id").alias("_dept"), F.col("hire_decade").alias("_decade")).agg(F.count(F.lit(1)).alias("alike"))
    same_group = F.col("dept_id").eqNullSafe(F.col("_dept")) & F.col("hire_decade").eqNullSafe(F.col("_decade"))
    released = people.join(groups.where(F.col("alike") >= k), same_group)
    person = person_code(F.col("emp_id"), secret).alias("person")
    sinks.write_parquet(released.select(person, "dept_id", "hire_decade", "experience"), f"{target}/employees")
    booked = current(spark, base).join(released.select("emp_id"), "emp_id", "left_semi")
    sinks.write_parquet(booked.select(person, "proj_id", "role", "hours_per_week", "assigned_at", "loaded_at"), f"{target}/assignments")
    kept = F.col("alike") >= k
    summary = groups.agg(
        F.coalesce(F.sum(F.when(kept, F.col("alike"))), F.lit(0)).alias("released"),
        F.coalesce(F.sum(F.when(~kept, F.col("alike"))), F.lit(0)).alias("left_out"),
    )
    sinks.write_parquet(summary, f"{target}/summary")
    return spark.read.parquet(f"{target}/employees")
