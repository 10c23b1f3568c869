"""Jobs that follow assignments through time: effort by load, peaks, durations and careers."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from workledger.functions.lists import strip_space
from workledger.operators.effort_view import EffortView, utc_day
from workledger.plans.assignment_log import CURRENT_STATE_SQL, current, log_of, projects_once, utc_instant
from workledger.session import cut_lineage, new_work_path

_CURRENT_CTE = "cur AS (" + CURRENT_STATE_SQL + "), prj AS (SELECT DISTINCT proj_id, dept_id, end_date FROM projects)"

# DuckDB statement of what each day's load changes in each project's totals.
INCREMENTAL_EFFORT_SQL = """
WITH daily AS (
  SELECT assign_id, CAST(loaded_at AT TIME ZONE 'UTC' AS DATE) AS load_day,
         arg_max(COALESCE(proj_id, -1), loaded_at) AS proj_id, arg_max(COALESCE(hours_per_week, 0), loaded_at) AS hours
  FROM assignments GROUP BY 1, 2),
steps AS (
  SELECT load_day, proj_id, 1 AS n, hours FROM daily
  UNION ALL
  SELECT LEAD(load_day) OVER w, proj_id, -1, -hours FROM daily WINDOW w AS (PARTITION BY assign_id ORDER BY load_day)),
changed AS (
  SELECT load_day, proj_id, CAST(SUM(n) AS BIGINT) AS assignments_change, CAST(SUM(hours) AS BIGINT) AS hours_change
  FROM steps WHERE load_day IS NOT NULL AND proj_id <> -1 GROUP BY 1, 2 HAVING SUM(n) <> 0 OR SUM(hours) <> 0)
SELECT *, CAST(SUM(assignments_change) OVER w AS BIGINT) AS assignments, CAST(SUM(hours_change) OVER w AS BIGINT) AS total_hours
FROM changed WINDOW w AS (PARTITION BY proj_id ORDER BY load_day)
"""

# DuckDB statement of the most people at once per department, counted for every day on which somebody starts.
PEAK_STAFFING_SQL = "WITH " + _CURRENT_CTE + """, runs AS (
  SELECT p.dept_id, c.emp_id, CAST(c.assigned_at AT TIME ZONE 'UTC' AS DATE) AS first_day, COALESCE(p.end_date, DATE '9999-12-31') AS last_day
  FROM cur c JOIN prj p ON c.proj_id = p.proj_id WHERE c.emp_id IS NOT NULL AND c.assigned_at IS NOT NULL),
valid AS (SELECT DISTINCT * FROM runs WHERE first_day <= last_day),
days AS (SELECT DISTINCT dept_id, first_day AS day FROM valid),
staff AS (
  SELECT d.dept_id, d.day, COUNT(DISTINCT v.emp_id) AS people
  FROM days d JOIN valid v ON d.dept_id IS NOT DISTINCT FROM v.dept_id AND d.day BETWEEN v.first_day AND v.last_day GROUP BY 1, 2)
SELECT dept_id, MAX(people) AS peak_staff, arg_min(day, (-people, day)) AS peak_day FROM staff GROUP BY dept_id
"""

# DuckDB statement of how long assignments last per role.
SURVIVAL_SQL = "WITH " + _CURRENT_CTE + """, today AS (SELECT CAST(MAX(loaded_at) AT TIME ZONE 'UTC' AS DATE) AS day FROM assignments),
runs AS (
  SELECT lower(trim(role)) AS role_key, CAST(assigned_at AT TIME ZONE 'UTC' AS DATE) AS first_day, end_date, day
  FROM cur JOIN prj USING (proj_id), today WHERE assigned_at IS NOT NULL),
spans AS (
  SELECT role_key, CAST(LEAST(COALESCE(end_date, day), day) - first_day AS INTEGER) AS days, COALESCE(end_date <= day, FALSE) AS is_over
  FROM runs WHERE first_day <= day AND (end_date IS NULL OR first_day <= end_date)),
risk AS (
  SELECT e.role_key, e.days, e.ended, COUNT(*) AS at_risk
  FROM (SELECT role_key, days, COUNT(*) AS ended FROM spans WHERE is_over GROUP BY 1, 2) e
  JOIN spans s ON e.role_key IS NOT DISTINCT FROM s.role_key AND s.days >= e.days GROUP BY 1, 2, 3)
SELECT role_key, days, at_risk, ended, product(1 - ended / at_risk) OVER (PARTITION BY role_key ORDER BY days) AS survival FROM risk
"""

# DuckDB statement of the orders in which at least a tenth of people take on roles.
CAREER_PATHS_SQL = "WITH RECURSIVE " + _CURRENT_CTE + """, taken AS (
  SELECT emp_id, lower(trim(role)) AS role_key, MIN(assigned_at) AS first_at
  FROM cur WHERE emp_id IS NOT NULL AND role IS NOT NULL AND assigned_at IS NOT NULL GROUP BY 1, 2),
walks AS (
  SELECT emp_id, role_key AS path, first_at, 1 AS steps FROM taken
  UNION ALL
  SELECT w.emp_id, w.path || ' > ' || t.role_key, t.first_at, w.steps + 1 FROM walks w JOIN taken t ON w.emp_id = t.emp_id AND t.first_at > w.first_at),
people AS (SELECT COUNT(DISTINCT emp_id) AS n FROM taken)
SELECT path, COUNT(*) AS employees, COUNT(*) / MAX(n) AS share FROM walks, people WHERE steps > 1 GROUP BY path HAVING COUNT(*) >= 0.1 * MAX(n)
"""


def incremental_project_effort(spark: SparkSession, base: str, cutoffs: tuple[str, ...] = ("2025-01-01 00:00:00", "2026-07-01 00:00:00"), target: str | None = None) -> DataFrame:
    """Each day's changes of each project's assignments and hours, with the totals after them.

    The log is loaded in batches, up to each cutoff and then the rest, and every batch
    updates the stored totals from its own changes.
    """
    view = EffortView(spark, target or new_work_path(spark, "effort_view"))
    log = log_of(spark, base)
    edges = [None, *map(utc_instant, cutoffs), None]
    changes = []
    for number, (since, until) in enumerate(zip(edges, edges[1:]), 1):
        batch = log if since is None else log.where(F.col("loaded_at") >= since)
        changes.append(view.update(batch if until is None else batch.where(F.col("loaded_at") < until), number))
    return reduce(DataFrame.unionByName, changes)


def dated_assignments(spark: SparkSession, base: str) -> DataFrame:
    """Current assignments of known projects with a day of effect: ``emp_id``, ``role``,
    ``dept_id``, ``first_day`` and the project's ``end_date``; none that start after it."""
    begun = current(spark, base).where("assigned_at is not null").select("proj_id", "emp_id", "role", utc_day("assigned_at").alias("first_day"))
    return begun.join(projects_once(spark, base).select("proj_id", "dept_id", "end_date"), "proj_id").where("end_date is null or first_day <= end_date")


def department_peak_staffing(spark: SparkSession, base: str) -> DataFrame:
    """The most people that each department's projects had on a day, and the first such day.

    Assignments run until their project ends, and a person with several at once counts
    once.  So each person's overlapping assignments become one stretch first; then only
    the numbers who start and stop on each day are added up along the calendar.
    """
    never = F.lit("9999-12-31").cast("date")
    runs = dated_assignments(spark, base).where("emp_id is not null").groupBy("dept_id", "emp_id", "first_day").agg(F.max(F.coalesce("end_date", never)).alias("last_day"))
    earlier = Window.partitionBy("dept_id", "emp_id").orderBy("first_day").rowsBetween(Window.unboundedPreceding, -1)
    # Only what lasts longer than all before it adds days, from where those end.
    covered = F.max("last_day").over(earlier)
    stretches = runs.withColumn("covered", covered).where("covered is null or last_day > covered").select(
        "dept_id", F.greatest("first_day", F.date_add("covered", 1)).alias("first_day"), "last_day"
    )
    moves = stretches.select("dept_id", F.inline(F.array(
        F.struct(F.col("first_day").alias("day"), F.lit(1).alias("change")),
        F.struct(F.when(F.col("last_day") < never, F.date_add("last_day", 1)).alias("day"), F.lit(-1).alias("change")),
    ))).where("day is not null")
    daily = moves.groupBy("dept_id", "day").agg(F.sum("change").alias("change"))
    people = daily.select("dept_id", "day", F.sum("change").over(Window.partitionBy("dept_id").orderBy("day")).alias("people"))
    return people.groupBy("dept_id").agg(F.max("people").alias("peak_staff"), F.min_by("day", F.struct(-F.col("people"), "day")).alias("peak_day"))


def assignment_survival(spark: SparkSession, base: str) -> DataFrame:
    """Per role, the share of assignments that last longer than each number of days (Kaplan-Meier).

    An assignment ends with its project; one that still runs on the day of the last load
    counts as at risk for as long as it has run.  Rows are first counted per role and
    duration, so the running sums see one row a day.
    """
    today = log_of(spark, base).agg(F.max(utc_day("loaded_at"))).first()[0]
    over = F.coalesce(F.col("end_date") <= F.lit(today), F.lit(False))
    spans = dated_assignments(spark, base).where(F.col("first_day") <= F.lit(today)).select(
        F.lower(strip_space(F.col("role"))).alias("role_key"), F.date_diff(F.when(over, F.col("end_date")).otherwise(F.lit(today)), "first_day").alias("days"), over.alias("is_over")
    )
    counts = spans.groupBy("role_key", "days").agg(F.count(F.lit(1)).alias("n"), F.count_if("is_over").alias("ended"))
    risk = counts.withColumn("at_risk", F.sum("n").over(Window.partitionBy("role_key").orderBy(F.desc("days")))).where("ended > 0")
    # Nobody is left where all at risk end, which the logarithm can't express.
    lasting = F.exp(F.sum(F.log1p(-F.col("ended") / F.col("at_risk"))).over(Window.partitionBy("role_key").orderBy("days")))
    return risk.select("role_key", "days", "at_risk", "ended", F.when(F.col("ended") == F.col("at_risk"), 0.0).otherwise(lasting).alias("survival"))


def career_paths(spark: SparkSession, base: str, min_share: float = 0.1) -> DataFrame:
    """Sequences of two or more roles that at least ``min_share`` of people took on in that order.

    Other roles may come between.  Paths grow by one role at a time, and only from those
    that enough people follow, since a longer path never has more followers.
    """
    known = current(spark, base).where("emp_id is not null and role is not null and assigned_at is not null")
    taken = cut_lineage(known.groupBy("emp_id", F.lower(strip_space(F.col("role"))).alias("role_key")).agg(F.min("assigned_at").alias("since")))
    people = taken.select("emp_id").distinct().count()
    later = taken.select("emp_id", F.col("role_key").alias("next"), F.col("since").alias("then"))
    walks = taken.select("emp_id", F.array("role_key").alias("path"), "since")
    found = []
    while True:
        longer = cut_lineage(walks.join(later, "emp_id").where("then > since").select("emp_id", F.concat("path", F.array("next")).alias("path"), F.col("then").alias("since")))
        common = cut_lineage(longer.groupBy("path").agg(F.count(F.lit(1)).alias("employees")).where(F.col("employees") >= min_share * people))
        found.append(common)
        if common.isEmpty():
            break
        walks = longer.join(common.select("path"), "path", "left_semi")
    return reduce(DataFrame.union, found).select(F.array_join("path", " > ").alias("path"), "employees", (F.col("employees") / F.lit(people)).alias("share"))
