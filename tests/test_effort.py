import glob
import os

import pytest
from pyspark.sql import functions as F

from workledger.operators import effort
from workledger.operators.ranking import dense_rank_desc
from workledger.plans import effort_reports
from workledger.sources import sinks
from workledger.sources.manifest import dataset_manifest

PROJECTS = [(1, "Atlas"), (2, "Beacon"), (3, "Atlas"), (4, "Idle"), (5, "Unlogged"), (6, "Twin"), (6, "Twin"), (None, "Keyless")]
ASSIGNMENTS = [(1, 10), (1, 20), (1, None), (2, 30), (3, 5), (5, None), (6, 4), (99, 40), (None, 7)]
EXPECTED = [(1, "Atlas", 30), (2, "Beacon", 30), (6, "Twin", 8), (3, "Atlas", 5), (5, "Unlogged", None)]


@pytest.fixture()
def tiny(spark):
    p = spark.createDataFrame(PROJECTS, "proj_id bigint, proj_name string")
    a = spark.createDataFrame(ASSIGNMENTS, "proj_id bigint, hours_per_week int")
    return p, a


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_effort_report_order_and_edges(tiny):
    p, a = tiny
    assert rows(effort.ranked(effort.project_effort(p, a))) == EXPECTED


def test_effort_matches_plain_sql(spark, tiny):
    p, a = tiny
    p.createOrReplaceTempView("projects")
    a.createOrReplaceTempView("assignments")
    assert sorted(rows(effort.project_effort_sql(spark)), key=str) == sorted(EXPECTED, key=str)


def test_top_k_numbers_rows(tiny):
    p, a = tiny
    got = rows(effort.top_k(effort.project_effort(p, a), 3))
    assert got == [(1, *EXPECTED[0]), (2, *EXPECTED[1]), (3, *EXPECTED[2])]


def test_dense_rank_matches_brute_force(spark):
    data = [(i, f"p{i}", t) for i, t in enumerate([5, 9, 9, 1, None, 5, 7, 9, None, 0, 1])]
    df = spark.createDataFrame(data, "proj_id bigint, proj_name string, total_hours bigint")
    got = {r.proj_id: r.dense_rank_no for r in dense_rank_desc(df, "total_hours", "dense_rank_no", partitions=3).collect()}
    distinct = sorted({t for _, _, t in data if t is not None}, reverse=True)
    want = {i: (distinct.index(t) + 1 if t is not None else None) for i, _, t in data}
    assert got == want


def test_report_is_one_ordered_csv_file(spark, tiny, scratch):
    p, a = tiny
    target = os.path.join(scratch, "report")
    back = effort_reports.export_effort_report(effort.ranked(effort.project_effort(p, a)), target)
    parts = glob.glob(os.path.join(target, "part-*"))
    assert len(parts) == 1 and os.path.exists(os.path.join(target, "_SUCCESS"))
    with open(parts[0]) as f:
        assert f.readline().strip() == "proj_id,proj_name,total_hours"
    assert rows(back) == EXPECTED
    # A second run replaces the report.
    effort_reports.export_effort_report(effort.ranked(effort.project_effort(p, a)), target)
    assert len(glob.glob(os.path.join(target, "part-*"))) == 1


def test_csv_round_trip_keeps_awkward_text(spark, scratch):
    # Made-up names that exercise quoting: commas, quotes, a line break, outer spaces, '' and NULL.
    data = [(1, 'a, "b"', 3), (2, "line\nbreak", None), (3, "  spaced  ", 1), (4, "", 2), (5, None, 5)]
    df = spark.createDataFrame(data, "proj_id bigint, proj_name string, total_hours bigint").repartition(3)
    target = os.path.join(scratch, "parts")
    sinks.write_csv(df, target)
    back = sinks.read_csv_dataset(spark, target, effort_reports.EFFORT_SCHEMA)
    assert sorted(rows(back)) == sorted(data, key=lambda r: r[0]) or sorted(rows(back), key=lambda r: r[0]) == data
    manifest = dataset_manifest(spark, target, "csv")
    assert manifest.agg(F.sum("rows")).first()[0] == len(data)


def test_refuses_to_overwrite_own_input(spark, scratch):
    target = os.path.join(scratch, "t")
    spark.range(3).write.parquet(target)
    with pytest.raises(ValueError):
        sinks.write_parquet(spark.read.parquet(target), target)


def test_effort_plan_aggregates_before_join_without_python(spark, sf001):
    df = effort_reports.effort_table(spark, sf001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan
    assert "partial_sum" in plan
    assert "PushedFilters: [IsNotNull(proj_id)]" in plan
    assert "ReadSchema: struct<proj_id:bigint,hours_per_week:int>" in plan


def test_flagship_row_count(spark, sf001):
    assert effort_reports.project_effort_report(spark, sf001).count() == effort_reports.effort_table(spark, sf001).count()


def test_row_level_jobs_do_not_shuffle(spark, sf001):
    from workledger.plans import employees

    for job in (employees.employee_phone_lists, employees.employee_profiles_typed, employees.phone_number_audit):
        plan = job(spark, sf001)._jdf.queryExecution().executedPlan().toString()
        assert "Exchange" not in plan, job.__name__
    plan = employees.employee_profiles_typed(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json") == 1
