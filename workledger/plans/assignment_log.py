"""Jobs over the assignment log: quality checks, current state and effort.

Most jobs start from the current state (latest version per assignment) and
aggregate it by project, employee, department, role or month.  Aggregations
are expressed so that Spark pre-aggregates per task before shuffling; the
shared support project, which carries a large share of all rows, then costs
one row per task in the shuffle rather than its raw rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from workledger.functions.lists import strip_space
from workledger.operators import effort, versions
from workledger.operators.clustered_layout import write_clustered
from workledger.operators.table_versions import VersionedTable
from workledger.session import cut_lineage, new_work_path
from workledger.sources import sinks
from workledger.sources.tables import TABLE_SCHEMAS, read_table

ASSIGNMENT_COLUMNS = [f.name for f in TABLE_SCHEMAS["assignments"].fields]
WEEK_HOURS = 168

# DuckDB statement of the current state of the assignment log.
CURRENT_STATE_SQL = """
SELECT DISTINCT * FROM assignments a
WHERE loaded_at = (SELECT MAX(loaded_at) FROM assignments b WHERE b.assign_id = a.assign_id)
"""
_CURRENT_CTE = "WITH cur AS (" + CURRENT_STATE_SQL + "), prj AS (SELECT DISTINCT * FROM projects) "

# DuckDB statement of re-delivered versions.
EXACT_DUPLICATES_SQL = """
SELECT assign_id, loaded_at, COUNT(*) AS copies FROM assignments
GROUP BY assign_id, loaded_at HAVING COUNT(*) >= 2
"""

# DuckDB statement of the version history.
VERSION_HISTORY_SQL = """
SELECT assign_id, loaded_at AS valid_from,
       LEAD(loaded_at) OVER w AS valid_to,
       LEAD(loaded_at) OVER w IS NULL AS is_current,
       CAST(ROW_NUMBER() OVER w AS INTEGER) AS version_no,
       emp_id, proj_id, hours_per_week
FROM (SELECT DISTINCT * FROM assignments)
WINDOW w AS (PARTITION BY assign_id ORDER BY loaded_at)
"""

# DuckDB statement of rows that arrived more than 30 days after taking effect.
LATE_LOADED_SQL = """
SELECT DISTINCT assign_id, loaded_at, assigned_at,
       CAST(floor((epoch_us(loaded_at) - epoch_us(assigned_at)) / 3600000000.0) AS BIGINT) AS delay_hours
FROM assignments
WHERE assigned_at IS NOT NULL AND loaded_at > assigned_at + INTERVAL 30 DAY
"""

# DuckDB statement of out-of-range weekly hours.
HOURS_QUARANTINE_SQL = """
SELECT DISTINCT assign_id, loaded_at, hours_per_week,
       CASE WHEN hours_per_week IS NULL THEN 'missing'
            WHEN hours_per_week < 0 THEN 'negative' ELSE 'over_168' END AS reason
FROM assignments
WHERE hours_per_week IS NULL OR hours_per_week < 0 OR hours_per_week > 168
"""

# DuckDB statement of assignment rows naming no employee or project.
ORPHAN_ASSIGNMENTS_SQL = """
SELECT DISTINCT assign_id, loaded_at, emp_id, proj_id,
  CASE WHEN em AND pm THEN 'both' WHEN em THEN 'employee' ELSE 'project' END AS missing
FROM (SELECT *,
        emp_id IS NOT NULL AND emp_id NOT IN (SELECT emp_id FROM employees) AS em,
        proj_id IS NOT NULL AND proj_id NOT IN (SELECT proj_id FROM projects) AS pm
      FROM assignments)
WHERE em OR pm
"""

# DuckDB statement of projects no assignment names.
PROJECTS_WITHOUT_ASSIGNMENTS_SQL = """
SELECT DISTINCT proj_id, proj_name, status FROM projects
WHERE proj_id NOT IN (SELECT proj_id FROM assignments WHERE proj_id IS NOT NULL)
"""

# DuckDB statement of repeated project ids.
DUPLICATE_PROJECT_ROWS_SQL = """
SELECT proj_id, COUNT(*) AS copies, COUNT(DISTINCT (proj_id, proj_name, dept_id, status, start_date, end_date)) = 1 AS identical
FROM projects GROUP BY proj_id HAVING COUNT(*) >= 2
"""

# DuckDB statement of effort over the current state.
PROJECT_EFFORT_CURRENT_SQL = _CURRENT_CTE + """
SELECT p.proj_id, p.proj_name, CAST(SUM(c.hours_per_week) AS BIGINT) AS total_hours, COUNT(*) AS assignments
FROM cur c JOIN (SELECT DISTINCT proj_id, proj_name FROM prj) p ON c.proj_id = p.proj_id
GROUP BY p.proj_id, p.proj_name
"""

# DuckDB statement of effort per owning department.
DEPARTMENT_EFFORT_SQL = _CURRENT_CTE + """
SELECT p.dept_id, d.dept_name, CAST(SUM(c.hours_per_week) AS BIGINT) AS total_hours,
       COUNT(DISTINCT p.proj_id) AS projects
FROM cur c JOIN prj p ON c.proj_id = p.proj_id LEFT JOIN departments d ON p.dept_id = d.dept_id
GROUP BY p.dept_id, d.dept_name
"""

# DuckDB statement of each employee's load on active projects.
EMPLOYEE_WEEKLY_LOAD_SQL = _CURRENT_CTE + """
SELECT c.emp_id, COUNT(DISTINCT c.proj_id) AS active_projects, CAST(SUM(c.hours_per_week) AS BIGINT) AS weekly_hours
FROM cur c JOIN prj p ON c.proj_id = p.proj_id
WHERE lower(trim(p.status)) = 'active' AND c.emp_id IS NOT NULL
GROUP BY c.emp_id
"""

# DuckDB statement of staffing per project.
PROJECT_STAFFING_SQL = _CURRENT_CTE + """
SELECT c.proj_id, COUNT(DISTINCT c.emp_id) AS staff, COUNT(*) AS assignments,
       CAST(SUM(c.hours_per_week) AS BIGINT) AS total_hours, AVG(c.hours_per_week) AS avg_hours
FROM cur c JOIN prj p ON c.proj_id = p.proj_id
GROUP BY c.proj_id
"""

# DuckDB statement of effort per normalised role.
EFFORT_BY_ROLE_SQL = _CURRENT_CTE + """
SELECT lower(trim(role)) AS role_key, COUNT(*) AS assignments, CAST(SUM(hours_per_week) AS BIGINT) AS total_hours
FROM cur GROUP BY lower(trim(role))
"""

# DuckDB statement of effort per project and month of effect.
MONTHLY_PROJECT_EFFORT_SQL = _CURRENT_CTE + """
SELECT proj_id, strftime(assigned_at AT TIME ZONE 'UTC', '%Y-%m') AS month,
       CAST(SUM(hours_per_week) AS BIGINT) AS total_hours, COUNT(*) AS assignments
FROM cur WHERE proj_id IS NOT NULL AND assigned_at IS NOT NULL
GROUP BY 1, 2
"""

# DuckDB statement of the running monthly total per project.
CUMULATIVE_PROJECT_EFFORT_SQL = """
SELECT proj_id, month,
       CAST(SUM(total_hours) OVER (PARTITION BY proj_id ORDER BY month) AS BIGINT) AS cumulative_hours
FROM (""" + MONTHLY_PROJECT_EFFORT_SQL + """)
"""

# DuckDB statement of each project's share of its department.
PROJECT_SHARE_SQL = """
WITH e AS (""" + PROJECT_EFFORT_CURRENT_SQL + """),
     pd AS (SELECT DISTINCT proj_id, dept_id FROM projects),
     j AS (SELECT e.proj_id, pd.dept_id, e.total_hours FROM e JOIN pd ON e.proj_id = pd.proj_id)
SELECT proj_id, dept_id, total_hours,
       CAST(SUM(total_hours) OVER (PARTITION BY dept_id) AS BIGINT) AS dept_hours,
       CASE WHEN SUM(total_hours) OVER (PARTITION BY dept_id) = 0 THEN NULL
            ELSE total_hours / SUM(total_hours) OVER (PARTITION BY dept_id) END AS share
FROM j
"""

# DuckDB statement of headcount and booked hours by hire year.
HIRE_YEAR_EFFORT_SQL = _CURRENT_CTE + """
, h AS (SELECT emp_id, SUM(hours_per_week) AS hours FROM cur GROUP BY emp_id)
SELECT CAST(year(e.hire_date) AS INTEGER) AS hire_year, COUNT(*) AS headcount,
       CAST(COALESCE(SUM(h.hours), 0) AS BIGINT) AS total_hours
FROM employees e LEFT JOIN h ON e.emp_id = h.emp_id
GROUP BY 1
"""

# DuckDB statement of the upsert result (equal to the current state).
UPSERT_MERGE_SQL = CURRENT_STATE_SQL


def log_of(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "assignments")


def current(spark: SparkSession, base: str) -> DataFrame:
    return versions.current_state(log_of(spark, base))


def projects_once(spark: SparkSession, base: str) -> DataFrame:
    return versions.unique_projects(read_table(spark, base, "projects"))


def utc_month(ts: Column) -> Column:
    """'YYYY-MM' of an instant in UTC, whatever the session time zone."""
    return F.date_format(F.to_utc_timestamp(ts, F.current_timezone()), "yyyy-MM")


def orphan_assignments(spark: SparkSession, base: str) -> DataFrame:
    """Distinct assignment rows whose employee or project id names nothing.

    Unknown ids are found first from the distinct ids of the log (a hot
    project collapses to one row per task before the shuffle) against the
    dimension tables; the log is then flagged by joining it to those unknown
    ids only, a small set that adaptive execution can broadcast.
    """
    log = versions.distinct_versions(log_of(spark, base)).select("assign_id", "loaded_at", "emp_id", "proj_id")
    emps = read_table(spark, base, "employees").select("emp_id")
    projs = read_table(spark, base, "projects").select("proj_id")
    unknown_emps = (
        log.where(F.col("emp_id").isNotNull()).select("emp_id").distinct()
        .join(emps, "emp_id", "left_anti").select("emp_id", F.lit(True).alias("emp_missing"))
    )
    unknown_projs = (
        log.where(F.col("proj_id").isNotNull()).select("proj_id").distinct()
        .join(projs, "proj_id", "left_anti").select("proj_id", F.lit(True).alias("proj_missing"))
    )
    j = log.join(unknown_emps, "emp_id", "left").join(unknown_projs, "proj_id", "left")
    emp_missing = F.coalesce(F.col("emp_missing"), F.lit(False))
    proj_missing = F.coalesce(F.col("proj_missing"), F.lit(False))
    return j.where(emp_missing | proj_missing).select(
        "assign_id", "loaded_at", "emp_id", "proj_id",
        F.when(emp_missing & proj_missing, "both").when(emp_missing, "employee").otherwise("project").alias("missing"),
    )


def projects_without_assignments(spark: SparkSession, base: str) -> DataFrame:
    """Projects that no assignment row names (any version counts)."""
    named = log_of(spark, base).where(F.col("proj_id").isNotNull()).select("proj_id").distinct()
    return projects_once(spark, base).join(named, "proj_id", "left_anti").select("proj_id", "proj_name", "status")


def duplicate_project_rows(spark: SparkSession, base: str) -> DataFrame:
    """Project ids stored more than once and whether the copies agree."""
    p = read_table(spark, base, "projects")
    return (
        p.groupBy("proj_id")
        .agg(F.count(F.lit(1)).alias("copies"), F.count_distinct(F.struct(*p.columns)).alias("_variants"))
        .where(F.col("copies") >= 2)
        .select("proj_id", "copies", (F.col("_variants") == 1).alias("identical"))
    )


def hours_out_of_range_quarantine(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Split distinct rows into quarantined (missing or impossible hours) and clean.

    Both sets are written as Parquet tables (``quarantine`` and ``clean``
    below the target); the quarantine is returned.
    """
    target = target or new_work_path(spark, "hours_quarantine")
    h = F.col("hours_per_week")
    reason = F.when(h.isNull(), "missing").when(h < 0, "negative").when(h > WEEK_HOURS, "over_168")
    # De-duplicated once and checkpointed: both tables are written from it.
    tagged = cut_lineage(versions.distinct_versions(log_of(spark, base)).withColumn("reason", reason))
    sinks.write_parquet(tagged.where(F.col("reason").isNotNull()).select("assign_id", "loaded_at", "hours_per_week", "reason"), f"{target}/quarantine")
    sinks.write_parquet(tagged.where(F.col("reason").isNull()).drop("reason"), f"{target}/clean")
    return spark.read.parquet(f"{target}/quarantine")


def assignments_current_state(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """The latest version of every assignment, written as a Parquet table."""
    target = target or new_work_path(spark, "assignments_current")
    sinks.write_parquet(current(spark, base), target)
    return spark.read.parquet(target)


def assignments_exact_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Versions delivered more than once, with their copy counts."""
    return versions.exact_duplicates(log_of(spark, base))


def assignment_version_history(spark: SparkSession, base: str) -> DataFrame:
    """Every distinct version with its validity interval and number."""
    return versions.version_history(log_of(spark, base))


def late_loaded_assignments(spark: SparkSession, base: str, late_after_days: int = 30) -> DataFrame:
    """Distinct rows loaded more than ``late_after_days`` after taking effect."""
    log = versions.distinct_versions(log_of(spark, base))
    delay_us = F.unix_micros("loaded_at") - F.unix_micros("assigned_at")
    return log.where(
        F.col("assigned_at").isNotNull()
        & (delay_us > F.lit(late_after_days * 86_400_000_000))
    ).select("assign_id", "loaded_at", "assigned_at", F.floor(delay_us / F.lit(3_600_000_000)).cast("long").alias("delay_hours"))


def assignments_monthly_layout(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Write the current state partitioned by month of effect; count rows per partition.

    Rows are gathered by month, and Spark splits a busy month over as many
    writers as its size needs and joins quiet ones.
    """
    target = target or new_work_path(spark, "assignments_by_month")
    cur = current(spark, base).withColumn("month", utc_month(F.col("assigned_at")))
    sinks.write_parquet(cur.hint("rebalance", "month"), target, partition_by=["month"])
    schema = T.StructType(TABLE_SCHEMAS["assignments"].fields + [T.StructField("month", T.StringType())])
    back = spark.read.schema(schema).parquet(target)
    return back.groupBy("month").agg(F.count(F.lit(1)).alias("rows"))


def assignments_clustered_layout(spark: SparkSession, base: str, target: str | None = None, files: int = 64) -> DataFrame:
    """Store the log so that a search by employee or by project opens about one file in eight.

    Returns the index, a row for each file with its range of both ids;
    ``workledger.operators.clustered_layout.search`` reads through it.
    """
    index = write_clustered(log_of(spark, base), target or new_work_path(spark, "assignments_clustered"), "proj_id", "emp_id", files)
    return index.select("path", "rows", "min_emp_id", "max_emp_id", "min_proj_id", "max_proj_id")


def current_effort(cur: DataFrame, projects: DataFrame) -> DataFrame:
    """Per project of the current state: name, total hours, joined rows."""
    per_project = cur.where(F.col("proj_id").isNotNull()).groupBy("proj_id").agg(
        F.sum("hours_per_week").alias("total_hours"), F.count(F.lit(1)).alias("assignments")
    )
    return projects.select("proj_id", "proj_name").join(per_project, "proj_id").select(
        "proj_id", "proj_name", "total_hours", "assignments"
    )


def project_effort_current(spark: SparkSession, base: str) -> DataFrame:
    """Effort per project over the current state, each project counted once."""
    return current_effort(current(spark, base), projects_once(spark, base)).orderBy(*effort.effort_order())


def department_effort(spark: SparkSession, base: str) -> DataFrame:
    """Total current hours and active projects per owning department."""
    per_project = current_effort(current(spark, base), projects_once(spark, base))
    owners = projects_once(spark, base).select("proj_id", "dept_id")
    per_dept = per_project.join(owners, "proj_id").groupBy("dept_id").agg(
        F.sum("total_hours").alias("total_hours"), F.count(F.lit(1)).alias("projects")
    )
    depts = read_table(spark, base, "departments").select("dept_id", "dept_name")
    return per_dept.join(depts, "dept_id", "left").select("dept_id", "dept_name", "total_hours", "projects")


def active_projects(spark: SparkSession, base: str) -> DataFrame:
    """Ids of projects whose status is active, in any case and with outer spaces."""
    return projects_once(spark, base).where(F.lower(strip_space(F.col("status"))) == "active").select("proj_id")


def employee_weekly_load(spark: SparkSession, base: str) -> DataFrame:
    """Booked weekly hours of each employee across active projects."""
    cur = current(spark, base).where(F.col("emp_id").isNotNull()).join(active_projects(spark, base), "proj_id", "left_semi")
    return cur.groupBy("emp_id").agg(
        F.count_distinct("proj_id").alias("active_projects"), F.sum("hours_per_week").alias("weekly_hours")
    )


def project_staffing(spark: SparkSession, base: str) -> DataFrame:
    """Staff, assignment rows, total and mean hours per project."""
    # One row per project and employee before the join, so that a project which
    # everyone books to doesn't send its whole log to one task.
    per_employee = current(spark, base).groupBy("proj_id", "emp_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("hours_per_week").alias("hours"), F.count("hours_per_week").alias("with_hours")
    )
    known = per_employee.join(projects_once(spark, base).select("proj_id"), "proj_id", "left_semi")
    return known.groupBy("proj_id").agg(
        F.count("emp_id").alias("staff"),
        F.sum("n").alias("assignments"),
        F.sum("hours").alias("total_hours"),
        F.try_divide(F.sum("hours"), F.sum("with_hours")).alias("avg_hours"),
    )


def effort_by_role(spark: SparkSession, base: str) -> DataFrame:
    """Current rows and hours per role, role names trimmed and lower-cased."""
    return current(spark, base).groupBy(F.lower(strip_space(F.col("role"))).alias("role_key")).agg(
        F.count(F.lit(1)).alias("assignments"), F.sum("hours_per_week").alias("total_hours")
    )


def monthly_effort(cur: DataFrame) -> DataFrame:
    return (
        cur.where(F.col("proj_id").isNotNull() & F.col("assigned_at").isNotNull())
        .groupBy("proj_id", utc_month(F.col("assigned_at")).alias("month"))
        .agg(F.sum("hours_per_week").alias("total_hours"), F.count(F.lit(1)).alias("assignments"))
    )


def monthly_project_effort(spark: SparkSession, base: str) -> DataFrame:
    """Hours booked per project per month the assignments took effect."""
    return monthly_effort(current(spark, base))


def cumulative_project_effort(spark: SparkSession, base: str) -> DataFrame:
    """Running total of booked hours per project, month by month.

    The window is partitioned by project; a project has one row per month
    with bookings, so partitions stay small even for the busiest project.
    """
    m = monthly_effort(current(spark, base))
    w = Window.partitionBy("proj_id").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return m.select("proj_id", "month", F.sum("total_hours").over(w).alias("cumulative_hours"))


def project_share_of_department(spark: SparkSession, base: str) -> DataFrame:
    """Each project's share of its owning department's current hours."""
    per_project = current_effort(current(spark, base), projects_once(spark, base)).join(
        projects_once(spark, base).select("proj_id", "dept_id"), "proj_id"
    )
    # Department totals are aggregated and joined back rather than computed by
    # a window, so a department owning many projects is not one task's job.
    dept = per_project.groupBy(F.col("dept_id").alias("owner")).agg(F.sum("total_hours").alias("dept_hours"))
    j = per_project.join(dept, F.col("dept_id").eqNullSafe(F.col("owner"))).select(
        "proj_id", "dept_id", "total_hours", "dept_hours"
    )
    return j.withColumn(
        "share",
        F.when(F.col("dept_hours").isNull() | (F.col("dept_hours") == 0), F.lit(None).cast("double")).otherwise(
            F.col("total_hours") / F.col("dept_hours")
        ),
    )


def hours_per_employee(cur: DataFrame) -> DataFrame:
    """Sum of current hours per non-NULL employee id (NULL hours skipped)."""
    return cur.where(F.col("emp_id").isNotNull()).groupBy("emp_id").agg(F.sum("hours_per_week").alias("hours"))


def hire_year_effort(spark: SparkSession, base: str) -> DataFrame:
    """Headcount and current booked hours by the year employees were hired."""
    emps = read_table(spark, base, "employees").select("emp_id", F.year("hire_date").cast("int").alias("hire_year"))
    hours = hours_per_employee(current(spark, base))
    return emps.join(hours, "emp_id", "left").groupBy("hire_year").agg(
        F.count(F.lit(1)).alias("headcount"), F.coalesce(F.sum("hours"), F.lit(0)).cast("long").alias("total_hours")
    )


def utc_instant(text: str) -> Column:
    """The instant of a 'YYYY-MM-DD HH:MM:SS' wall-clock time in UTC."""
    return F.to_timestamp(F.lit(text + "+00:00"), "yyyy-MM-dd HH:mm:ssXXX")


def assignments_upsert_merge(spark: SparkSession, base: str, target: str | None = None,
                             cutoff: str = "2025-01-01 00:00:00") -> DataFrame:
    """Merge the rows loaded from ``cutoff`` on into the earlier current state.

    The target table is first built from rows loaded before the cutoff, then
    the later rows are merged into it by assignment id, newest load winning.
    """
    target = target or new_work_path(spark, "assignments_target")
    log = log_of(spark, base)
    table = VersionedTable(spark, target)
    table.replace(versions.current_state(log.where(F.col("loaded_at") < utc_instant(cutoff))))
    table.merge(log.where(F.col("loaded_at") >= utc_instant(cutoff)))
    return table.read()


# DuckDB statement of current effort per normalised project status.
EFFORT_BY_STATUS_SQL = _CURRENT_CTE + """
SELECT lower(trim(p.status)) AS status_key, COUNT(DISTINCT p.proj_id) AS projects, COUNT(*) AS assignments,
       CAST(SUM(c.hours_per_week) AS BIGINT) AS total_hours
FROM cur c JOIN prj p ON c.proj_id = p.proj_id
GROUP BY lower(trim(p.status))
"""


def project_effort_by_status(spark: SparkSession, base: str) -> DataFrame:
    """Current hours per project status (trimmed, lower-cased; NULL its own group).

    Shows how much booked time sits on closed, planned or on-hold projects.
    The log is summed per project first, so the join meets one row per project.
    """
    per_project = current_effort(current(spark, base), projects_once(spark, base))
    status = projects_once(spark, base).select("proj_id", F.lower(strip_space(F.col("status"))).alias("status_key"))
    return per_project.join(status, "proj_id").groupBy("status_key").agg(
        F.count(F.lit(1)).alias("projects"),
        F.sum("assignments").alias("assignments"),
        F.sum("total_hours").alias("total_hours"),
    )


# DuckDB statement of current assignments dated outside their project's dates.
ASSIGNMENTS_OUTSIDE_PROJECT_DATES_SQL = _CURRENT_CTE + """
SELECT c.assign_id, c.proj_id, c.assigned_at, p.start_date, p.end_date,
       CASE WHEN p.end_date IS NOT NULL AND CAST(c.assigned_at AT TIME ZONE 'UTC' AS DATE) > p.end_date
            THEN 'after_end' ELSE 'before_start' END AS problem
FROM cur c JOIN prj p ON c.proj_id = p.proj_id
WHERE c.assigned_at IS NOT NULL
  AND ((p.end_date IS NOT NULL AND CAST(c.assigned_at AT TIME ZONE 'UTC' AS DATE) > p.end_date)
    OR (p.start_date IS NOT NULL AND CAST(c.assigned_at AT TIME ZONE 'UTC' AS DATE) < p.start_date))
"""


def assignments_outside_project_dates(spark: SparkSession, base: str) -> DataFrame:
    """Current assignments that took effect after their project ended or before it started.

    The day of effect is the UTC date of ``assigned_at``; 'after_end' is
    reported when both apply (a project that ends before it starts).
    """
    day = F.to_date(F.to_utc_timestamp(F.col("assigned_at"), F.current_timezone()))
    dates = projects_once(spark, base).select("proj_id", "start_date", "end_date")
    j = current(spark, base).where(F.col("assigned_at").isNotNull()).join(dates, "proj_id")
    after = F.col("end_date").isNotNull() & (day > F.col("end_date"))
    before = F.col("start_date").isNotNull() & (day < F.col("start_date"))
    return j.where(after | before).select(
        "assign_id", "proj_id", "assigned_at", "start_date", "end_date",
        F.when(after, "after_end").otherwise("before_start").alias("problem"),
    )


# DuckDB statement of overbooked employees.
EMPLOYEE_OVERBOOKING_SQL = _CURRENT_CTE + """
SELECT c.emp_id, CAST(SUM(c.hours_per_week) AS BIGINT) AS weekly_hours,
       list_sort(list_distinct(list(c.proj_id))) AS proj_ids
FROM cur c JOIN prj p ON c.proj_id = p.proj_id
WHERE lower(trim(p.status)) = 'active' AND c.emp_id IS NOT NULL
GROUP BY c.emp_id
HAVING SUM(c.hours_per_week) > 40
"""


def employee_overbooking(spark: SparkSession, base: str, limit_hours: int = 40) -> DataFrame:
    """Employees whose current weekly hours on active projects exceed ``limit_hours``.

    Lists the active projects involved (sorted ids).  An employee's project
    list is bounded by their own assignments.
    """
    cur = current(spark, base).where(F.col("emp_id").isNotNull()).join(active_projects(spark, base), "proj_id", "left_semi")
    return cur.groupBy("emp_id").agg(
        F.sum("hours_per_week").alias("weekly_hours"), F.array_sort(F.collect_set("proj_id")).alias("proj_ids")
    ).where(F.col("weekly_hours") > limit_hours)


# DuckDB statement of monthly churn of the assignment log.
ASSIGNMENT_CHURN_SQL = """
WITH h AS (""" + VERSION_HISTORY_SQL + """),
ev AS (
  SELECT strftime(valid_from AT TIME ZONE 'UTC', '%Y-%m') AS month,
         CASE WHEN version_no = 1 THEN 1 ELSE 0 END AS s, CASE WHEN version_no > 1 THEN 1 ELSE 0 END AS c, 0 AS r
  FROM h
  UNION ALL
  SELECT strftime(valid_to AT TIME ZONE 'UTC', '%Y-%m'), 0, 0, 1 FROM h WHERE valid_to IS NOT NULL
)
SELECT month, CAST(SUM(s) AS BIGINT) AS started, CAST(SUM(c) AS BIGINT) AS changed, CAST(SUM(r) AS BIGINT) AS superseded
FROM ev GROUP BY month
"""


def assignment_churn_monthly(spark: SparkSession, base: str) -> DataFrame:
    """Per month of loading (UTC): assignments started, changed and superseded.

    From the version history: a first version is a start, a later version a
    change, and a version is superseded in the month its successor loaded.
    """
    h = versions.version_history(log_of(spark, base))
    events = h.select(
        utc_month(F.col("valid_from")).alias("month"),
        (F.col("version_no") == 1).cast("long").alias("s"),
        (F.col("version_no") > 1).cast("long").alias("c"),
        F.lit(0).cast("long").alias("r"),
    ).unionByName(
        h.where(F.col("valid_to").isNotNull()).select(
            utc_month(F.col("valid_to")).alias("month"), F.lit(0).cast("long").alias("s"),
            F.lit(0).cast("long").alias("c"), F.lit(1).cast("long").alias("r"),
        )
    )
    return events.groupBy("month").agg(
        F.sum("s").alias("started"), F.sum("c").alias("changed"), F.sum("r").alias("superseded")
    )


# DuckDB statement of monthly hours at each month's close and now.
PROJECT_EFFORT_RESTATEMENT_SQL = """
WITH d AS (SELECT DISTINCT *, date_trunc('month', assigned_at AT TIME ZONE 'UTC') AS m FROM assignments),
closing AS (SELECT * FROM d a WHERE loaded_at AT TIME ZONE 'UTC' < m + INTERVAL 1 MONTH AND NOT EXISTS (
  SELECT 1 FROM d b WHERE b.assign_id = a.assign_id AND b.loaded_at > a.loaded_at AND b.loaded_at AT TIME ZONE 'UTC' < a.m + INTERVAL 1 MONTH)),
latest AS (SELECT * FROM d a WHERE loaded_at = (SELECT MAX(loaded_at) FROM d b WHERE b.assign_id = a.assign_id)),
both_states AS (SELECT proj_id, m, 1 AS c, hours_per_week AS ch, 0 AS n, NULL AS nh FROM closing
  UNION ALL SELECT proj_id, m, 0, NULL, 1, hours_per_week FROM latest)
SELECT proj_id, strftime(m, '%Y-%m') AS month, CAST(SUM(c) AS BIGINT) AS closing_assignments,
       CAST(COALESCE(SUM(ch), 0) AS BIGINT) AS closing_hours, CAST(SUM(n) AS BIGINT) AS current_assignments,
       CAST(COALESCE(SUM(nh), 0) AS BIGINT) AS current_hours
FROM both_states WHERE proj_id IS NOT NULL AND m IS NOT NULL GROUP BY proj_id, m
"""


def project_effort_restatement(spark: SparkSession, base: str) -> DataFrame:
    """Each project's monthly hours as known at the month's close and as known now.

    A version counts at the close of its month if it was loaded by then and its
    successor was not, so one pass over the versions gives both states.
    """
    month = utc_month(F.col("assigned_at"))
    successor = F.lead("loaded_at").over(Window.partitionBy("assign_id").orderBy("loaded_at"))
    known = versions.distinct_versions(log_of(spark, base)).withColumn("next_load", successor).withColumn("month", month)
    now = F.col("next_load").isNull()
    at_close = (utc_month(F.col("loaded_at")) <= F.col("month")) & (now | (utc_month(F.col("next_load")) > F.col("month")))
    states = known.where("proj_id is not null and month is not null").select("proj_id", "month", "hours_per_week", now.alias("now"), at_close.alias("at_close"))

    def hours(state: str) -> Column:
        return F.coalesce(F.sum(F.when(F.col(state), F.col("hours_per_week"))), F.lit(0)).cast("long")

    return states.where("now or at_close").groupBy("proj_id", "month").agg(
        F.count_if("at_close").alias("closing_assignments"), hours("at_close").alias("closing_hours"),
        F.count_if("now").alias("current_assignments"), hours("now").alias("current_hours"),
    )
