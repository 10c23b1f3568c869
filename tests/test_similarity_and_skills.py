import itertools
import random

import pytest
from pyspark.sql import functions as F


def brute(sets, t):
    out = {}
    for (a, sa), (b, sb) in itertools.combinations(sorted(sets.items()), 2):
        sa, sb = set(sa), set(sb)
        if not sa or not sb:
            continue
        j = len(sa & sb) / len(sa | sb)
        if j >= t - 1e-12:
            out[(a, b)] = j
    return out


def test_skill_cleaning_ignores_case_and_space(spark):
    df = spark.createDataFrame([(1, '{"skills": [" SQL", "sql", "Go "]}')], "emp_id long, profilejson string")
    from workledger.functions import profiles

    got = df.select(profiles.normalized_skills(profiles.parse_profile("profilejson")["skills"]).alias("s")).first().s
    assert got == ["sql", "go"]
