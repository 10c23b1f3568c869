"""Key connectors, suggested skills and the clustered layout against plain Python."""

import random

import numpy as np
import pytest

from workledger.operators import clustered_layout


@pytest.mark.parametrize("rows,files", [(3000, 64), (3000, 7), (5, 64), (0, 4)])
def test_clustered_files_hold_all_rows_and_few_are_opened(spark, scratch, rows, files):
    pick = random.Random(1)
    # A third of the rows name one project, some repeat, and some ids are null.
    data = [(pick.choice([None, *range(200)]), 7 if k % 3 == 0 else pick.choice([None, *range(300)]), f"x{k // 2}") for k in range(rows)]
    table = spark.createDataFrame(data, "emp long, proj long, note string")
    index = clustered_layout.write_clustered(table, f"{scratch}/out", "proj", "emp", files).collect()
    stored = spark.read.parquet(f"{scratch}/out")
    assert stored.columns == table.columns and sorted(map(str, stored.collect())) == sorted(map(str, table.collect()))
    assert sum(r.rows for r in index) == rows
    if rows:
        assert len(index) == min(rows, files) and max(r.rows for r in index) <= 2 * rows / len(index)
        hits = [r for r in data if r[0] == 5 and r[1] == 7]
        assert sorted(map(tuple, clustered_layout.search(spark, f"{scratch}/out", emp=5, proj=7).collect())) == sorted(hits)
    if files == 64 and rows > files:
        for name, column in (("emp", 0), ("proj", 1)):
            ids = {r[column] for r in data} - {None}
            opened = [sum(r[f"min_{name}"] is not None and r[f"min_{name}"] <= i <= r[f"max_{name}"] for r in index) for i in ids]
            assert np.mean(opened) <= len(index) / 3
