"""Master records: one record for each person behind the employee table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from workledger.functions import lists
from workledger.functions.text import name_key
from workledger.operators.components import groups_by_shared_keys
from workledger.plans.employees import employee_phone_digits
from workledger.session import cut_lineage, new_work_path
from workledger.sources import sinks
from workledger.sources.tables import read_table

SURVIVING_COLUMNS = ("full_name", "email", "dept_id", "hire_date")


def person_keys(spark: SparkSession, base: str) -> DataFrame:
    """What identifies a person, as (``key``, ``member``) pairs: the cleaned email, and
    the name together with each phone number."""
    emps = read_table(spark, base, "employees")
    email = F.replace(F.lower(lists.strip_space(F.col("email"))), F.lit(" at "), F.lit("@"))
    by_email = emps.select(F.struct(email.alias("what"), F.lit("").alias("phone")).alias("key"), F.col("emp_id").alias("member"))
    phones = employee_phone_digits(spark, base).where(F.col("phone_digits").rlike("[0-9]"))
    named = emps.select("emp_id", name_key(F.col("full_name")).alias("what"))
    by_name = phones.join(named, "emp_id").select(F.struct("what", F.col("phone_digits").alias("phone")).alias("key"), F.col("emp_id").alias("member"))
    return by_email.where("key.what <> ''").union(by_name.where("key.what is not null"))


def employee_master_merge(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Merge employee records of one person into a master record.

    Records are of one person if they share an email, or a name and a phone number,
    also over other records in between.  The master record takes each value from
    the latest record that has one.  Writes ``<target>/id_map`` (``emp_id``,
    ``person_id``) and ``<target>/people``, which is returned.
    """
    target = (target or new_work_path(spark, "employee_master")).rstrip("/")
    emps = read_table(spark, base, "employees").select("emp_id", "updated_at", *SURVIVING_COLUMNS)
    groups = groups_by_shared_keys(cut_lineage(person_keys(spark, base)))
    people = emps.join(groups, F.col("emp_id") == F.col("node"), "left").withColumn("person_id", F.coalesce("component", "emp_id"))
    sinks.write_parquet(people.select("emp_id", "person_id"), f"{target}/id_map")
    age = F.struct("updated_at", "emp_id")
    master = people.groupBy("person_id").agg(
        F.array_sort(F.collect_list("emp_id")).alias("emp_ids"),
        *[F.max_by(c, F.when(F.col(c).isNotNull(), age)).alias(c) for c in SURVIVING_COLUMNS],
    )
    sinks.write_parquet(master, f"{target}/people")
    return spark.read.parquet(f"{target}/people")
