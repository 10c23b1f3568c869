"""Hard negatives, graph search and whitening against brute force over small invented vectors."""

import numpy as np
import pytest

from workledger.llm import hard_negatives, layered_graph, whitening

SCHEMA = "vec_id long, embedding array<float>, label int, `a.b` string, rank int"
BAD = [None, [], [None, 1.0], [float("nan"), 1.0], [float("inf"), 0.0], [0.0, 0.0, 0.0]]


def stored(spark, folder, vectors, labels, bad=True):
    """A table ``embeddings`` with extra columns and, last, rows that mustn't take part."""
    rows = [(k, [float(x) for x in v], label, "x", 1) for k, (v, label) in enumerate(zip(vectors, labels))]
    rows += [(len(rows) + k, v, 1, None, None) for k, v in enumerate(BAD)] if bad else []
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(f"{folder}/embeddings.parquet")
    return str(folder)


def invented(rows, width=11, seed=1):
    """Random vectors with many equal ones, so that scores tie."""
    make = np.random.default_rng(seed)
    vectors = make.standard_normal((rows, width)).astype(np.float32)
    vectors[rows // 2 : rows // 2 + 40] = vectors[3]
    return vectors, make.integers(0, 4, rows).tolist()


def expected_negatives(ids, vectors, labels, anchors, positives=5, negatives=3):
    """The definition in plain Python integers."""
    out = []
    for a in anchors:
        score = {j: sum(int(x) * int(y) for x, y in zip(vectors[a], vectors[j])) for j in range(len(ids)) if j != a}
        order = sorted(score, key=lambda j: (-score[j], ids[j]))
        for p in [j for j in order if labels[j] == labels[a]][:positives]:
            near = [j for j in order if labels[j] != labels[a] and 50 * score[p] <= 100 * score[j] <= 95 * score[p]][:negatives]
            out += [(ids[a], ids[p], k + 1, ids[j], score[p], score[j]) for k, j in enumerate(near)]
    return sorted(out)


def test_hard_negatives_of_stored_embeddings(spark, tmp_path):
    vectors, labels = invented(400)
    whole = np.floor(256 * vectors.astype(float)).astype(int).tolist() + [[], [0, 0, 0]]
    ids = [*range(400), 401, 405]  # an empty vector and a zero vector are finite
    shifted = [(label + 1) % 10 if k % 7 == 0 else label for k, label in zip(ids, [*labels, 1, 1])]
    found = hard_negatives.embedding_hard_negatives(spark, stored(spark, tmp_path, vectors, labels))
    assert sorted(map(tuple, found.collect())) == expected_negatives(ids, whole, shifted, range(0, 400, 50))


@pytest.mark.parametrize("largest", [3, 10**8, 10**17])
def test_hard_negatives_of_any_size_and_across_blocks(spark, monkeypatch, largest):
    make = np.random.default_rng(largest)
    vectors = [[int(x) for x in make.integers(-largest, largest, make.integers(1, 20))] for _ in range(90)]
    labels = make.integers(0, 3, 90).tolist()
    rows = spark.createDataFrame([*zip(range(90), labels, vectors), (4, labels[4], vectors[4]), (None, 1, [1]), (91, None, [1]), (92, 1, [None])], "vec_id long, label long, vector array<long>")
    for name, size in (("SHARD_ROWS", 32), ("BLOCK_ANCHORS", 7), ("ANCHORS_AT_ONCE", 3), ("ROWS_AT_ONCE", 10)):
        monkeypatch.setattr(hard_negatives, name, size)
    found = sorted(map(tuple, hard_negatives.hard_negatives(rows, rows.where("vec_id < 20")).collect()))
    limit = np.iinfo(np.int64)
    expected = expected_negatives(list(range(90)), vectors, labels, range(20))
    if largest < 10**17:
        assert found == expected
    else:
        # Scores beyond a long stand at its end; the others are exact.
        assert {r for r in expected if r[4] <= limit.max} <= set(found) and all(r[4] <= limit.max for r in found)


def test_graph_search_of_stored_embeddings(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(layered_graph, "SHARD_ROWS", 900)
    vectors, labels = invented(2400, width=24)
    vectors[5] *= 40  # one long vector is near to half of all others
    found = layered_graph.embedding_neighbours(spark, stored(spark, tmp_path, vectors, labels)).toPandas()
    exact = vectors.astype(float) @ vectors.astype(float).T
    hits = 0
    for query, rows in found.groupby("query_id"):
        rows = rows.sort_values("rank")
        assert list(rows["rank"]) == list(range(1, 21)) and query not in set(rows["vec_id"]) and query % 20 == 0
        assert np.allclose(rows["score"], exact[query, rows["vec_id"]], rtol=1e-12)
        best = sorted((j for j in range(len(vectors)) if j != query), key=lambda j: (-exact[query, j], j))[:20]
        hits += len(set(best) & set(rows["vec_id"]))
    assert len(found) == 120 * 20 and hits >= 0.95 * len(found)


def test_graph_search_returns_all_of_few_candidates(spark):
    rows = spark.createDataFrame([(1, [1.0, 0.0]), (2, [1.0, 0.0]), (2, [1.0, 0.0]), (3, [0.5]), (4, None), (None, [1.0])], "vec_id long, vector array<double>")
    found = layered_graph.nearest_by_graph(rows, rows, 5).orderBy("query_id", "rank").collect()
    assert list(map(tuple, found)) == [(1, 1, 2, 1.0), (1, 2, 3, 0.5), (2, 1, 1, 1.0), (2, 2, 3, 0.5), (3, 1, 1, 0.5), (3, 2, 2, 0.5)]


def test_whitening_of_stored_embeddings(spark, tmp_path):
    vectors, labels = invented(300, width=6)
    vectors[:, 4] = vectors[:, 3]  # one dimension adds no variance
    base = stored(spark, tmp_path, vectors, labels, bad=False)
    found = whitening.whitened_embeddings(spark, base).toPandas().sort_values(["vec_id", "component"])
    whole = np.floor(64 * vectors.astype(float)).astype(np.int64) + 1_000_000
    away = 300 * whole - whole.sum(axis=0)
    values, axes = np.linalg.eigh(np.cov(whole.T, bias=True))
    order = np.argsort(-values)[:5]
    expected = away / 300 @ axes[:, order] / np.sqrt(values[order])
    result = found["whitened"].to_numpy().reshape(300, 5)
    assert np.allclose(np.abs(result), np.abs(expected), atol=1e-8) and (found["n"] == 300).all()
    assert found["deviation"].to_numpy()[::5].tolist() == (away**2).sum(axis=1).tolist()
    assert np.allclose(found["explained"][:5], values[order] / values.sum()) and found["identity_error"].max() < 1e-9


def test_equal_eigenvalues_and_large_numbers_are_whitened(spark):
    corners = [(k, [s * 10**12 if i == j else 0 for j in range(4)]) for k, (i, s) in enumerate((i, s) for i in range(4) for s in (1, -1))]
    rows = spark.createDataFrame([*corners, (8, None), (9, [None])], "vec_id long, vector array<long>")
    found = whitening.whitened(rows, 3).toPandas()
    assert len(found) == 8 * 3 and found["identity_error"].max() < 1e-12 and np.allclose(found["explained"], 0.25)
    assert set(map(int, found["deviation"])) == {64 * 10**24}


def test_roots_are_isolated_exactly():
    # (x - 3)**2 (x - 4) (x - 1000) x
    polynomial = [0, *(int(round(c)) for c in np.poly([3, 3, 4, 1000])[::-1])]
    roots, digits = whitening.largest_roots(polynomial, 9)
    assert np.allclose([r / (1 << digits) for r in roots], [1000, 4, 3, 3], rtol=1e-15)


@pytest.mark.parametrize("job", [hard_negatives.embedding_hard_negatives, layered_graph.embedding_neighbours, whitening.whitened_embeddings])
def test_empty_tables_give_no_rows(spark, tmp_path, job):
    assert job(spark, stored(spark, tmp_path, [], [], bad=False)).collect() == []
