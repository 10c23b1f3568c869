import math

from pyspark.sql import functions as F

from workledger.operators import versions
from workledger.plans import employees, estimates
from workledger.plans.assignment_log import current
from workledger.sources.tables import read_table


def test_distinct_employees_per_project_within_bounds(spark, sf001):
    log = read_table(spark, sf001, "assignments").where("proj_id IS NOT NULL")
    exact = {r.proj_id: r.n for r in log.groupBy("proj_id").agg(F.count_distinct("emp_id").alias("n")).collect()}
    got = {r.proj_id: r.approx_employees for r in estimates.approx_distinct_employees_per_project(spark, sf001).collect()}
    assert got.keys() == exact.keys()
    errors = [abs(got[p] - n) / n for p, n in exact.items() if n > 0]
    assert max(errors) <= 0.15
    assert sum(e <= 0.05 for e in errors) >= 0.99 * len(errors)


def test_distinct_phones_within_two_percent(spark, sf001):
    exact = employees.employee_phone_digits(spark, sf001).select("phone_digits").distinct().count()
    got = employees.approx_distinct_phones(spark, sf001).first().approx_phones
    assert abs(got - exact) <= 0.02 * exact


def test_quantiles_rank_within_tolerance(spark, sf001):
    owners = versions.unique_projects(read_table(spark, sf001, "projects")).select("proj_id", "dept_id")
    hours = {}
    for r in current(spark, sf001).join(owners, "proj_id").select("dept_id", "hours_per_week").collect():
        if r.hours_per_week is not None:
            hours.setdefault(r.dept_id, []).append(r.hours_per_week)
    for r in estimates.approx_hours_quantiles_by_department(spark, sf001).collect():
        values = sorted(hours.get(r.dept_id, []))
        assert r.n == len(values)
        if not values:
            assert r.p50 is None and r.p90 is None
            continue
        for q, got in ((0.5, r.p50), (0.9, r.p90)):
            target = math.ceil(q * len(values))
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(k - target) for k in ranks) <= max(1, 0.01 * len(values))


def test_sample_estimate_is_scaled_sample(spark, sf001):
    rows = estimates.sampled_effort_estimate(spark, sf001).collect()
    assert rows and all(r.sampled_rows > 0 and r.est_hours >= 0 for r in rows)
    assert all(r.est_hours % 100 == 0 for r in rows)


def test_sketches_of_many_projects_are_not_held_at_once(spark, sf001):
    # This aggregate sorts its rows once it has met more than a few groups.
    plan = estimates.approx_distinct_employees_per_project(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "ObjectHashAggregate" in plan
