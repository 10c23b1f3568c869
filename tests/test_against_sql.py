"""Jobs compared with their DuckDB statements over the same stored tables."""

import datetime as dt
import math
import os

import duckdb
import pytest

from workledger.plans import assignment_log as al
from workledger.plans import effort_reports as er
from workledger.plans import employees as em
from workledger.plans import org, staffing, warehouse

CASES = [
    (er.project_effort_report, er.PROJECT_EFFORT_SQL),
    (er.sql_over_named_views, er.PROJECT_EFFORT_SQL),
    (er.top_projects_by_hours, er.TOP_PROJECTS_SQL),
    (er.project_effort_dense_rank, er.DENSE_RANK_SQL),
    (er.table_row_counts, er.TABLE_ROW_COUNTS_SQL),
    (er.csv_partitioned_sink, er.PROJECT_EFFORT_SQL),
    (em.department_headcount, em.DEPARTMENT_HEADCOUNT_SQL),
    (em.manager_span_of_control, em.MANAGER_SPAN_SQL),
    (em.employee_reference_check, em.EMPLOYEE_REFERENCE_SQL),
    (em.phone_number_audit, em.PHONE_AUDIT_SQL),
    (em.department_headcount_history, em.DEPARTMENT_HEADCOUNT_HISTORY_SQL),
    (al.orphan_assignments, al.ORPHAN_ASSIGNMENTS_SQL),
    (al.projects_without_assignments, al.PROJECTS_WITHOUT_ASSIGNMENTS_SQL),
    (al.duplicate_project_rows, al.DUPLICATE_PROJECT_ROWS_SQL),
    (al.hours_out_of_range_quarantine, al.HOURS_QUARANTINE_SQL),
    (al.assignments_current_state, al.CURRENT_STATE_SQL),
    (al.assignments_exact_duplicates, al.EXACT_DUPLICATES_SQL),
    (al.assignment_version_history, al.VERSION_HISTORY_SQL),
    (al.late_loaded_assignments, al.LATE_LOADED_SQL),
    (al.project_effort_current, al.PROJECT_EFFORT_CURRENT_SQL),
    (al.department_effort, al.DEPARTMENT_EFFORT_SQL),
    (al.employee_weekly_load, al.EMPLOYEE_WEEKLY_LOAD_SQL),
    (al.project_staffing, al.PROJECT_STAFFING_SQL),
    (al.effort_by_role, al.EFFORT_BY_ROLE_SQL),
    (al.monthly_project_effort, al.MONTHLY_PROJECT_EFFORT_SQL),
    (al.cumulative_project_effort, al.CUMULATIVE_PROJECT_EFFORT_SQL),
    (al.project_share_of_department, al.PROJECT_SHARE_SQL),
    (al.hire_year_effort, al.HIRE_YEAR_EFFORT_SQL),
    (al.project_effort_by_status, al.EFFORT_BY_STATUS_SQL),
    (al.employee_overbooking, al.EMPLOYEE_OVERBOOKING_SQL),
    (al.assignment_churn_monthly, al.ASSIGNMENT_CHURN_SQL),
    (al.assignments_outside_project_dates, al.ASSIGNMENTS_OUTSIDE_PROJECT_DATES_SQL),
    (al.project_effort_restatement, al.PROJECT_EFFORT_RESTATEMENT_SQL),
    (er.load_check_counts_sql, er.LOAD_CHECK_COUNTS_SQL),
    (er.assignment_count_action, "SELECT COUNT(*) AS assignment_count FROM assignments"),
    (al.assignments_upsert_merge, al.UPSERT_MERGE_SQL),
    (staffing.incremental_project_effort, staffing.INCREMENTAL_EFFORT_SQL),
    (staffing.department_peak_staffing, staffing.PEAK_STAFFING_SQL),
    (staffing.assignment_survival, staffing.SURVIVAL_SQL),
    (staffing.career_paths, staffing.CAREER_PATHS_SQL),
    (warehouse.hr_star_schema, warehouse.STAR_SCHEMA_SQL),
    (org.manager_chain_depth, org.MANAGER_CHAIN_SQL),
    (org.org_rollup_hours, org.ORG_ROLLUP_SQL),
    (org.department_tree_rollup, org.DEPARTMENT_TREE_ROLLUP_SQL),
    (org.department_paths, org.DEPARTMENT_PATHS_SQL),
]


def norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, list):
        return tuple(v)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def order(rows):
    return sorted(rows, key=lambda r: tuple((x is None, str(x)) for x in r))


def duck(base, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in ("departments", "employees", "projects", "assignments"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(base, t)}.parquet')")
    res = con.execute(sql)
    return [d[0] for d in res.description], [tuple(norm(x) for x in r) for r in res.fetchall()]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_job_equals_sql(spark, request, which, job, sql):
    base = request.getfixturevalue(which)
    df = job(spark, base)
    got = [tuple(norm(x) for x in r) for r in df.collect()]
    cols, want = duck(base, sql)
    assert df.columns == cols
    assert order(got) == order(want)
