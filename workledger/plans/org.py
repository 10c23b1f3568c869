"""Organisation trees: management chains and department hierarchies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from workledger.operators import hierarchy, versions
from workledger.plans.assignment_log import current, hours_per_employee
from workledger.sources.tables import read_table

# DuckDB walk up the management chain of every employee, stopping before a
# repeated employee; a chain ends at an employee without manager.
_MANAGER_WALK = """
WITH RECURSIVE walk(emp_id, cur, depth, seen) AS (
  SELECT emp_id, emp_id, 0, [emp_id] FROM employees
  UNION ALL
  SELECT w.emp_id, e.manager_id, w.depth + 1, list_append(w.seen, e.manager_id)
  FROM walk w JOIN employees e ON e.emp_id = w.cur
  WHERE e.manager_id IS NOT NULL AND NOT list_contains(w.seen, e.manager_id)
)
"""

# DuckDB statement of chain depth and top manager.
MANAGER_CHAIN_SQL = _MANAGER_WALK + """
SELECT e.emp_id, CAST(t.depth AS INTEGER) AS depth, t.cur AS top_manager_id
FROM employees e LEFT JOIN (
  SELECT w.emp_id, w.depth, w.cur FROM walk w JOIN employees m ON m.emp_id = w.cur AND m.manager_id IS NULL
) t ON t.emp_id = e.emp_id
"""

# DuckDB statement of organisation hours, from every (report, manager) pair.
ORG_ROLLUP_SQL = _MANAGER_WALK.replace("AND NOT list_contains(w.seen, e.manager_id)",
                                       "AND NOT list_contains(w.seen[2:], e.manager_id)") + """,
cur AS (SELECT DISTINCT * FROM assignments a
        WHERE loaded_at = (SELECT MAX(loaded_at) FROM assignments b WHERE b.assign_id = a.assign_id)),
own AS (SELECT e.emp_id, CAST(COALESCE(SUM(c.hours_per_week), 0) AS BIGINT) AS own_hours
        FROM employees e LEFT JOIN cur c ON c.emp_id = e.emp_id GROUP BY e.emp_id),
below AS (SELECT DISTINCT w.cur AS mgr, w.emp_id AS rep FROM walk w
          WHERE w.depth >= 1 AND w.cur <> w.emp_id AND w.cur IN (SELECT emp_id FROM employees))
SELECT o.emp_id, o.own_hours, COUNT(b.rep) AS reports_total,
       CAST(o.own_hours + COALESCE(SUM(r.own_hours), 0) AS BIGINT) AS team_hours
FROM own o LEFT JOIN below b ON b.mgr = o.emp_id LEFT JOIN own r ON r.emp_id = b.rep
GROUP BY o.emp_id, o.own_hours
"""

# DuckDB walk up the department tree, stopping before a repeated department.
_DEPT_WALK = """
WITH RECURSIVE walk(dept_id, cur, depth, seen) AS (
  SELECT dept_id, dept_id, 0, [dept_id] FROM departments
  UNION ALL
  SELECT w.dept_id, d.parent_dept_id, w.depth + 1, list_append(w.seen, d.parent_dept_id)
  FROM walk w JOIN departments d ON d.dept_id = w.cur
  WHERE d.parent_dept_id IN (SELECT dept_id FROM departments) AND NOT list_contains(w.seen, d.parent_dept_id)
)
"""

# DuckDB statement of department paths.
DEPARTMENT_PATHS_SQL = _DEPT_WALK + """,
ends AS (SELECT w.dept_id, w.depth, w.cur AS root, w.seen FROM walk w JOIN departments r ON r.dept_id = w.cur
         WHERE r.parent_dept_id IS NULL OR r.parent_dept_id NOT IN (SELECT dept_id FROM departments))
SELECT d.dept_id,
       (SELECT string_agg(x.dept_name, ' > ' ORDER BY u.i DESC)
        FROM (SELECT unnest(e.seen) AS id, generate_subscripts(e.seen, 1) AS i) u
        JOIN departments x ON x.dept_id = u.id) AS path,
       CAST(e.depth AS INTEGER) AS depth, e.root AS root_dept_id
FROM departments d LEFT JOIN ends e ON e.dept_id = d.dept_id
"""

# DuckDB statement of subtree hours per department.
DEPARTMENT_TREE_ROLLUP_SQL = _DEPT_WALK + """,
cur AS (SELECT DISTINCT * FROM assignments a
        WHERE loaded_at = (SELECT MAX(loaded_at) FROM assignments b WHERE b.assign_id = a.assign_id)),
prj AS (SELECT DISTINCT * FROM projects),
own AS (SELECT d.dept_id, CAST(COALESCE(SUM(c.hours_per_week), 0) AS BIGINT) AS own_hours
        FROM departments d LEFT JOIN prj p ON p.dept_id = d.dept_id LEFT JOIN cur c ON c.proj_id = p.proj_id
        GROUP BY d.dept_id),
below AS (SELECT DISTINCT w.cur AS top, w.dept_id AS sub FROM walk w WHERE w.depth >= 1 AND w.cur <> w.dept_id)
SELECT o.dept_id, o.own_hours, COUNT(b.sub) AS sub_departments,
       CAST(o.own_hours + COALESCE(SUM(s.own_hours), 0) AS BIGINT) AS subtree_hours
FROM own o LEFT JOIN below b ON b.top = o.dept_id LEFT JOIN own s ON s.dept_id = b.sub
GROUP BY o.dept_id, o.own_hours
"""


def manager_chain_depth(spark: SparkSession, base: str) -> DataFrame:
    """Levels of management above each employee and the top of their chain.

    Chains that reach an unknown manager or loop give NULL depth and top.
    """
    emps = read_table(spark, base, "employees").select("emp_id", "manager_id")
    roots = hierarchy.chain_roots(emps, "emp_id", "manager_id")
    return emps.select("emp_id").join(
        roots.select(F.col("node").alias("emp_id"), F.col("depth").cast("int").alias("depth"), F.col("root").alias("top_manager_id")),
        "emp_id",
        "left",
    )


def org_rollup_hours(spark: SparkSession, base: str) -> DataFrame:
    """Current booked hours of each employee's whole organisation."""
    emps = read_table(spark, base, "employees").select("emp_id", "manager_id")
    own = emps.select("emp_id").join(hours_per_employee(current(spark, base)), "emp_id", "left").select(
        "emp_id", F.coalesce(F.col("hours"), F.lit(0)).cast("long").alias("own_hours")
    )
    closure = hierarchy.ancestor_closure(emps, "emp_id", "manager_id")
    below = hierarchy.subtree_totals(closure, own, "emp_id", "own_hours")
    return own.join(below, "emp_id", "left").select(
        "emp_id",
        "own_hours",
        F.coalesce(F.col("below"), F.lit(0)).cast("long").alias("reports_total"),
        (F.col("own_hours") + F.coalesce(F.col("below_value"), F.lit(0))).cast("long").alias("team_hours"),
    )


def department_own_hours(spark: SparkSession, base: str) -> DataFrame:
    """Current hours booked on the projects each department owns (0 if none)."""
    per_project = current(spark, base).where(F.col("proj_id").isNotNull()).groupBy("proj_id").agg(
        F.sum("hours_per_week").alias("h")
    )
    owners = versions.unique_projects(read_table(spark, base, "projects")).select("proj_id", "dept_id")
    per_dept = per_project.join(owners, "proj_id").groupBy("dept_id").agg(F.sum("h").alias("h"))
    depts = read_table(spark, base, "departments").select("dept_id")
    return depts.join(per_dept, "dept_id", "left").select(
        "dept_id", F.coalesce(F.col("h"), F.lit(0)).cast("long").alias("own_hours")
    )


def department_tree_rollup(spark: SparkSession, base: str) -> DataFrame:
    """Booked hours of each department together with all its sub-departments."""
    depts = read_table(spark, base, "departments").select("dept_id", "parent_dept_id")
    own = department_own_hours(spark, base)
    closure = hierarchy.ancestor_closure(depts, "dept_id", "parent_dept_id")
    below = hierarchy.subtree_totals(closure, own, "dept_id", "own_hours")
    return own.join(below, "dept_id", "left").select(
        "dept_id",
        "own_hours",
        F.coalesce(F.col("below"), F.lit(0)).cast("long").alias("sub_departments"),
        (F.col("own_hours") + F.coalesce(F.col("below_value"), F.lit(0))).cast("long").alias("subtree_hours"),
    )


def department_paths(spark: SparkSession, base: str) -> DataFrame:
    """Each department's path of names from the top of its tree, and its depth."""
    depts = read_table(spark, base, "departments").select("dept_id", "dept_name", "parent_dept_id")
    closure = hierarchy.ancestor_closure(depts, "dept_id", "parent_dept_id")
    roots = hierarchy.chain_roots(depts, "dept_id", "parent_dept_id", closure, dangling_is_root=True)
    selves = depts.select(F.col("dept_id").alias("node"), F.col("dept_id").alias("ancestor"), F.lit(0).alias("distance"))
    names = depts.select(F.col("dept_id").alias("ancestor"), "dept_name")
    chain = (
        closure.unionByName(selves)
        .join(roots.select("node", "depth"), "node")
        .where(F.col("distance") <= F.col("depth"))
        .join(names, "ancestor")
    )
    paths = chain.groupBy("node").agg(
        F.array_sort(F.collect_list(F.struct((-F.col("distance")).alias("o"), "dept_name"))).alias("steps")
    ).select(F.col("node").alias("dept_id"), F.array_join(F.transform("steps", lambda s: s["dept_name"]), " > ").alias("path"))
    return (
        depts.select("dept_id")
        .join(paths, "dept_id", "left")
        .join(roots.select(F.col("node").alias("dept_id"), F.col("depth").cast("int").alias("depth"), F.col("root").alias("root_dept_id")), "dept_id", "left")
    )
