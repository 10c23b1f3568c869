"""Employee jobs: phone lists, JSON profiles, references and headcounts.

The list and JSON work is per row (no shuffle); the reference checks and
counts are joins and aggregations on the employee and department keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from workledger.functions import lists, profiles, strict_json
from workledger.functions.text import name_key
from workledger.session import new_work_path
from workledger.sources import sinks
from workledger.sources.tables import TABLE_SCHEMAS, read_table

EMPLOYEE_COLUMNS = [f.name for f in TABLE_SCHEMAS["employees"].fields]

# DuckDB statement of employees per department.
DEPARTMENT_HEADCOUNT_SQL = """
SELECT e.dept_id, d.dept_name, COUNT(*) AS headcount
FROM employees e LEFT JOIN departments d ON e.dept_id = d.dept_id
GROUP BY e.dept_id, d.dept_name
"""

# DuckDB statement of direct reports per manager.
MANAGER_SPAN_SQL = """
SELECT e.manager_id, COUNT(*) AS direct_reports
FROM employees e
WHERE e.manager_id IS NOT NULL AND e.manager_id <> e.emp_id
  AND e.manager_id IN (SELECT emp_id FROM employees)
GROUP BY e.manager_id
"""

# DuckDB statement of broken department and manager references.
EMPLOYEE_REFERENCE_SQL = """
SELECT emp_id, 'unknown_department' AS problem, dept_id, manager_id FROM employees
WHERE dept_id IS NOT NULL AND dept_id NOT IN (SELECT dept_id FROM departments)
UNION ALL
SELECT emp_id, 'self_managed', dept_id, manager_id FROM employees WHERE manager_id = emp_id
UNION ALL
SELECT emp_id, 'unknown_manager', dept_id, manager_id FROM employees
WHERE manager_id IS NOT NULL AND manager_id <> emp_id
  AND manager_id NOT IN (SELECT emp_id FROM employees)
"""

# DuckDB statement of the phone-list audit.
PHONE_AUDIT_SQL = r"""
SELECT emp_id,
       CAST(len(items) AS INTEGER) AS n_items,
       CAST(len(list_filter(items, lambda x: trim(x, ' ' || chr(9) || chr(10) || chr(13)) = '')) AS INTEGER) AS n_empty,
       CAST(len(list_filter(items, lambda x: trim(x, ' ' || chr(9) || chr(10) || chr(13)) <> ''
            AND NOT regexp_matches(regexp_replace(x, '[\s\-.()]', '', 'g'), '^\+?[0-9]{7,15}$'))) AS INTEGER) AS n_invalid,
       contains(phone_numbers, ';') AS uses_semicolon
FROM (SELECT emp_id, phone_numbers, string_split(phone_numbers, '|') AS items
      FROM employees WHERE phone_numbers IS NOT NULL)
"""


def employees(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "employees")


def with_phone_array(emps: DataFrame) -> DataFrame:
    return emps.withColumn("phone_array", lists.split_list("phone_numbers"))


def with_parsed_profile(emps: DataFrame) -> DataFrame:
    """Add ``profile_parsed`` and its fields; JSON is parsed once for both."""
    return emps.withColumn("profile_parsed", profiles.parse_profile("profilejson")).withColumns({
        "experience": F.col("profile_parsed.experience"),
        "skills": F.col("profile_parsed.skills"),
    })


def employee_phone_lists(spark: SparkSession, base: str) -> DataFrame:
    """Each employee's phone numbers as a list split at every '|'."""
    return with_phone_array(employees(spark, base)).select("emp_id", "full_name", "phone_array")


def employee_profiles_typed(spark: SparkSession, base: str) -> DataFrame:
    """Typed experience and skills of every employee, from the JSON profile."""
    return with_parsed_profile(employees(spark, base)).select("emp_id", "full_name", "experience", "skills")


def employees_parsed_parquet(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Store employees with the parsed profile struct and its two fields as Parquet."""
    target = target or new_work_path(spark, "employees_parsed")
    out = with_parsed_profile(employees(spark, base)).select(
        *EMPLOYEE_COLUMNS, "profile_parsed", "experience", "skills"
    )
    sinks.write_parquet(out, target)
    return spark.read.parquet(target)


def employees_enriched_parquet(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Store employees with their phone list and path-extracted experience as Parquet."""
    target = target or new_work_path(spark, "employees_enriched")
    out = with_phone_array(employees(spark, base)).withColumn(
        "experience_years", profiles.experience_by_path("profilejson")
    ).select(*EMPLOYEE_COLUMNS, "phone_array", "experience_years")
    sinks.write_parquet(out, target)
    return spark.read.parquet(target)


def employee_preview_sample(spark: SparkSession, base: str, n: int = 10) -> DataFrame:
    """Any ``n`` employees, unchanged, as a preview before parsing."""
    return employees(spark, base).select("emp_id", "full_name", "phone_numbers", "profilejson").limit(n)


def profile_experience_type_drift(spark: SparkSession, base: str) -> DataFrame:
    """Employees whose typed experience is missing or differs from the text value."""
    e = with_parsed_profile(employees(spark, base)).withColumn(
        "experience_years", profiles.experience_by_path("profilejson")
    )
    return e.where(
        F.col("experience_years").isNotNull()
        & (F.col("experience").isNull() | (F.col("experience").cast("string") != F.col("experience_years")))
    ).select("emp_id", "experience", "experience_years")


def phone_number_audit(spark: SparkSession, base: str) -> DataFrame:
    """Per employee: phone items, empty items, unreadable items, ';' used."""
    e = employees(spark, base).where(F.col("phone_numbers").isNotNull())
    return e.select("emp_id", *[c.alias(n) for n, c in lists.phone_audit_columns(F.col("phone_numbers")).items()])


def phone_numbers_normalized(spark: SparkSession, base: str) -> DataFrame:
    """One cleaned phone number per row, in list order, with the raw item."""
    e = employees(spark, base).select("emp_id", lists.phone_items(F.col("phone_numbers")).alias("items"))
    return e.select("emp_id", F.posexplode("items").alias("pos", "phone_raw")).select(
        "emp_id",
        (F.col("pos") + 1).cast("int").alias("position"),
        "phone_raw",
        lists.phone_digits(F.col("phone_raw")).alias("phone_digits"),
    )


def employee_phone_digits(spark: SparkSession, base: str) -> DataFrame:
    """Distinct (emp_id, phone_digits) pairs with non-empty digits."""
    return (
        phone_numbers_normalized(spark, base)
        .where(F.col("phone_digits") != "")
        .select("emp_id", "phone_digits")
        .distinct()
    )


def shared_phone_numbers(spark: SparkSession, base: str) -> DataFrame:
    """Phone numbers listed by two or more distinct employees, with their ids."""
    pairs = employee_phone_digits(spark, base)
    return (
        pairs.groupBy("phone_digits")
        .agg(F.count(F.lit(1)).alias("employees"), F.array_sort(F.collect_list("emp_id")).alias("emp_ids"))
        .where(F.col("employees") >= 2)
    )


def approx_distinct_phones(spark: SparkSession, base: str, rsd: float = 0.005) -> DataFrame:
    """Estimated count of distinct phone numbers, from a HyperLogLog++ sketch.

    Each task builds a sketch of its rows; only the sketches are merged, so no
    phone number is shuffled.
    """
    items = employees(spark, base).select(F.explode(lists.phone_items(F.col("phone_numbers"))).alias("item"))
    digits = items.select(lists.phone_digits(F.col("item")).alias("d")).where(F.col("d") != "")
    return digits.agg(F.approx_count_distinct("d", rsd).cast("double").alias("approx_phones"))


def employee_name_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Employees whose names match once case, spacing and composition are ignored."""
    keyed = employees(spark, base).select("emp_id", name_key(F.col("full_name")).alias("name_key"))
    return (
        keyed.groupBy("name_key")
        .agg(F.count(F.lit(1)).alias("employees"), F.array_sort(F.collect_list("emp_id")).alias("emp_ids"))
        .where(F.col("employees") >= 2)
    )


def employee_reference_check(spark: SparkSession, base: str) -> DataFrame:
    """One row per employee and broken reference: department or manager."""
    e = employees(spark, base).select("emp_id", "dept_id", "manager_id")
    depts = read_table(spark, base, "departments").select(F.col("dept_id").alias("known_dept")).distinct()
    managers = e.select(F.col("emp_id").alias("known_emp"))
    checked = (
        e.join(depts, e.dept_id == depts.known_dept, "left")
        .join(managers, e.manager_id == managers.known_emp, "left")
    )
    problems = F.array_compact(F.array(
        F.when(F.col("dept_id").isNotNull() & F.col("known_dept").isNull(), F.lit("unknown_department")),
        F.when(F.col("manager_id") == F.col("emp_id"), F.lit("self_managed")),
        F.when(
            F.col("manager_id").isNotNull() & (F.col("manager_id") != F.col("emp_id")) & F.col("known_emp").isNull(),
            F.lit("unknown_manager"),
        ),
    ))
    return checked.select("emp_id", F.explode(problems).alias("problem"), "dept_id", "manager_id")


def department_headcount(spark: SparkSession, base: str) -> DataFrame:
    """Employees per department (NULL department as one group), with its name."""
    counts = employees(spark, base).groupBy("dept_id").agg(F.count(F.lit(1)).alias("headcount"))
    depts = read_table(spark, base, "departments").select("dept_id", "dept_name")
    return counts.join(depts, "dept_id", "left").select("dept_id", "dept_name", "headcount")


def manager_span_of_control(spark: SparkSession, base: str) -> DataFrame:
    """Direct reports per existing manager, a self-managed employee not counted."""
    e = employees(spark, base)
    reports = (
        e.where(F.col("manager_id").isNotNull() & (F.col("manager_id") != F.col("emp_id")))
        .groupBy("manager_id")
        .agg(F.count(F.lit(1)).alias("direct_reports"))
    )
    known = e.select(F.col("emp_id").alias("manager_id"))
    return reports.join(known, "manager_id", "left_semi")


def profile_json_quarantine(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Employees whose profile is not a strict JSON object, with the reason.

    The quarantined rows are written as their own Parquet table.
    """
    target = target or new_work_path(spark, "profile_quarantine")
    status = employees(spark, base).where(F.col("profilejson").isNotNull()).select(
        "emp_id", strict_json.json_status(F.col("profilejson")).alias("status"), "profilejson"
    )
    bad = status.where(F.col("status") != "object").select("emp_id", F.col("status").alias("reason"), "profilejson")
    sinks.write_parquet(bad, target)
    return spark.read.parquet(target)


def profile_key_census(spark: SparkSession, base: str) -> DataFrame:
    """Employees per (top-level key, JSON value kind) among strict JSON profiles."""
    pairs = employees(spark, base).select(
        "emp_id", F.explode(strict_json.json_key_kinds(F.col("profilejson"))).alias("kv")
    )
    return pairs.groupBy(F.col("kv.key_name").alias("key_name"), F.col("kv.value_kind").alias("value_kind")).agg(
        F.count(F.lit(1)).alias("employees")
    )


def profile_schema_inference(spark: SparkSession, base: str) -> DataFrame:
    """One nested schema covering every strict JSON profile, as field paths.

    Each profile yields its (field path, value kind) pairs inside the task
    that holds it; Spark then reduces them to the set of kinds per path,
    pre-aggregated per task.  Only that table, whose size is the number of
    distinct paths and not of profiles, reaches the driver to be merged into
    types.  Keys are case-sensitive.
    """
    pairs = employees(spark, base).select(F.explode(strict_json.json_path_kinds(F.col("profilejson"))).alias("pk"))
    per_path = pairs.groupBy(F.col("pk.path").alias("path")).agg(F.collect_set("pk.kind").alias("kinds"))
    kinds = {r.path: set(r.kinds) for r in per_path.collect()}
    rows = sorted(strict_json.merge_types(kinds).items())
    return spark.createDataFrame(rows, "field_path string, spark_type string")


# DuckDB statement of cumulative headcount per department by hire month.
DEPARTMENT_HEADCOUNT_HISTORY_SQL = """
SELECT dept_id, hire_month, hired,
       CAST(SUM(hired) OVER (PARTITION BY dept_id ORDER BY hire_month) AS BIGINT) AS headcount_to_date
FROM (SELECT dept_id, strftime(hire_date, '%Y-%m') AS hire_month, COUNT(*) AS hired
      FROM employees WHERE hire_date IS NOT NULL GROUP BY 1, 2)
"""


def department_headcount_history(spark: SparkSession, base: str) -> DataFrame:
    """Employees hired per department and month, with the running headcount.

    Employees without a hire date are left out; a NULL department is its own
    group.  Hires are counted per (department, month) with map-side combining
    first; the running total is a window per department over at most one row
    per month.
    """
    hired = (
        employees(spark, base).where(F.col("hire_date").isNotNull())
        .groupBy("dept_id", F.date_format("hire_date", "yyyy-MM").alias("hire_month"))
        .agg(F.count(F.lit(1)).alias("hired"))
    )
    w = Window.partitionBy("dept_id").orderBy("hire_month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return hired.withColumn("headcount_to_date", F.sum("hired").over(w))
