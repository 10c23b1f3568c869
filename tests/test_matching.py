"""One-to-one matching against exhaustive search over small invented tables."""

import itertools
import random

import numpy as np
import pandas as pd
import pytest
from pyspark import TaskContext

from workledger.operators import matching


def greatest_sum(gain: np.ndarray) -> int:
    """Best sum of any matching, by trying columns row after row with remembered results."""
    best = {frozenset(): 0}
    for row in gain:
        grown = dict(best)
        for used, value in best.items():
            for column in np.flatnonzero(row):
                if column not in used:
                    key = used | {column}
                    grown[key] = max(grown.get(key, 0), value + row[column])
        best = grown
    return max(best.values())


def test_best_columns_against_all_permutations():
    make = np.random.default_rng(3)
    for _ in range(60):
        gain = make.integers(0, 5, (4, 6))
        found = matching.best_columns(gain)
        assert len(set(found)) == 4
        assert gain[range(4), found].sum() == max(gain[range(4), p].sum() for p in itertools.permutations(range(6), 4))


def test_groups_are_matched_in_tasks_of_their_own(spark, monkeypatch):
    # Made up for the test: each group names the task that matched it instead of its best pairs.
    def task_of_group(key, seekers, holders):
        return pd.DataFrame({"seeker": seekers["id"], "holder": TaskContext.get().partitionId(), "fit": 1})

    monkeypatch.setattr(matching, "_match_group", task_of_group)
    monkeypatch.setattr(matching, "GROUP_SEEKERS", 10)
    seekers = spark.createDataFrame([(k, ["a"], []) for k in range(200)], "id long, items array<string>, barred array<long>")
    holders = spark.createDataFrame([(k, ["a"]) for k in range(400)], "id long, items array<string>")
    assert len({r.holder for r in matching.match_by_items(seekers, holders).collect()}) > 8


@pytest.mark.parametrize("holders_at_once", [10_000, 8])
def test_groups_of_holders_give_the_best_sum(spark, monkeypatch, holders_at_once):
    monkeypatch.setattr(matching, "GROUP_HOLDERS", holders_at_once)
    pick = random.Random(1)
    letters = "abcdefgh"
    seekers = [(k, pick.sample(letters, pick.randint(1, 6)), [pick.randrange(30)]) for k in range(4)]
    holders = [(k, pick.sample(letters + "xyz", pick.randint(0, 3))) for k in range(30)] + [(30, None)]
    found = matching.match_by_items(spark.createDataFrame(seekers, "id long, items array<string>, barred array<long>"), spark.createDataFrame(holders, "id long, items array<string>")).collect()
    gain = np.array([[0 if h in barred else len(set(items) & set(have or [])) for h, have in holders] for _, items, barred in seekers])
    assert all(gain[r.seeker, r.holder] == r.fit > 0 for r in found)
    assert len({r.seeker for r in found}) == len({r.holder for r in found}) == len(found)
    assert sum(r.fit for r in found) == greatest_sum(gain)


def test_blocks_of_seekers_come_close_to_the_best_sum(spark, monkeypatch):
    pick = random.Random(2)
    letters = [chr(97 + k) for k in range(20)]
    seekers = [(k, pick.sample(letters, pick.randint(1, 9)), []) for k in range(120)]
    holders = [(k, pick.sample(letters, 12 if k % 20 == 0 else 3)) for k in range(500)]
    sides = spark.createDataFrame(seekers, "id long, items array<string>, barred array<long>"), spark.createDataFrame(holders, "id long, items array<string>")
    best = sum(r.fit for r in matching.match_by_items(*sides).collect())
    monkeypatch.setattr(matching, "GROUP_SEEKERS", 40)
    assert 0.97 * best <= sum(r.fit for r in matching.match_by_items(*sides).collect()) <= best
