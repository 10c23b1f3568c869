"""Approximate answers that stay cheap on the whole assignment log.

Sketches (HyperLogLog for distinct counts, Greenwald-Khanna summaries for
quantiles) are built per task and merged, so only small sketches cross the
shuffle, however hot a key is.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from workledger.operators import versions
from workledger.plans.assignment_log import current
from workledger.sources.tables import read_table


def approx_distinct_employees_per_project(spark: SparkSession, base: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct employees ever assigned to each project (all versions).

    A sketch grows with the employees it has met, so the many small projects of a
    task take little memory.  ``rsd`` is the greatest relative standard deviation.
    """
    log = read_table(spark, base, "assignments").where(F.col("proj_id").isNotNull())
    # A sketch of 2**k registers is off by 1.04 / sqrt(2**k).
    registers = math.ceil(2 * math.log2(1.04 / rsd))
    sketch = F.hll_sketch_agg("emp_id", registers)
    return log.groupBy("proj_id").agg(F.hll_sketch_estimate(sketch).cast("double").alias("approx_employees"))


def approx_hours_quantiles_by_department(spark: SparkSession, base: str, accuracy: int = 10_000) -> DataFrame:
    """Exact count and approximate median and 90th percentile of hours per department."""
    owners = versions.unique_projects(read_table(spark, base, "projects")).select("proj_id", "dept_id")
    j = current(spark, base).join(owners, "proj_id")
    return j.groupBy("dept_id").agg(
        F.count("hours_per_week").alias("n"),
        F.percentile_approx("hours_per_week", 0.5, accuracy).cast("int").alias("p50"),
        F.percentile_approx("hours_per_week", 0.9, accuracy).cast("int").alias("p90"),
    )


def sampled_effort_estimate(spark: SparkSession, base: str, fraction: float = 0.01, seed: int = 17) -> DataFrame:
    """Hours per department estimated from a Bernoulli sample of current rows."""
    owners = versions.unique_projects(read_table(spark, base, "projects")).select("proj_id", "dept_id")
    kept = current(spark, base).sample(withReplacement=False, fraction=fraction, seed=seed)
    j = kept.join(owners, "proj_id")
    return j.groupBy("dept_id").agg(
        F.count(F.lit(1)).alias("sampled_rows"),
        (F.coalesce(F.sum("hours_per_week"), F.lit(0)) / F.lit(fraction)).cast("double").alias("est_hours"),
    )
