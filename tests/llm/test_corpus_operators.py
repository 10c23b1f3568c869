"""Near-duplicates, line templates, mixing, packing and search against brute force."""

import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.rows import SCHEMA, odd_rows, prose
from workledger.llm import components, lines, mixing, nearest, packing, simhash
from workledger.operators.components import connected_components


def smallest_reachable(nodes, links):
    best = {n: n for n in nodes}
    while True:
        before = dict(best)
        for a, b in links:
            best[a] = best[b] = min(best[a], best[b])
        if best == before:
            return best


def test_components_of_a_long_path_and_random_links(spark):
    pick = random.Random(3)
    links = [(k, k + 1) for k in range(100, 160)] + [(pick.randrange(60), pick.randrange(60)) for _ in range(40)]
    found = connected_components(spark.createDataFrame(links, "src long, dst long"))
    expected = smallest_reachable({n for e in links for n in e}, links)
    assert dict(map(tuple, found.collect())) == {n: c for n, c in expected.items() if n != c}
    forest = components.spanning_edges(np.array(links).T)
    assert dict(forest.T.tolist()) == {n: c for n, c in expected.items() if n != c}


def test_linked_prints_match_all_pairs(spark):
    pick = random.Random(5)
    base = [pick.getrandbits(64) for _ in range(60)] + [0, (1 << 64) - 1]
    prints = {b ^ sum(1 << k for k in pick.sample(range(64), n)) for b in base for n in (0, 0, 1, 2, 3, 4, 5)}
    nodes = dict(enumerate(sorted(prints)))
    links = [(a, b) for a, b in itertools.combinations(nodes, 2) if (nodes[a] ^ nodes[b]).bit_count() <= 3]
    table = spark.createDataFrame([(p - (1 << 64) if p >> 63 else p, n) for n, p in nodes.items()], "print long, node long")
    found = simhash.linked_prints(table).collect()
    assert smallest_reachable(nodes, [tuple(e) for e in found]) == smallest_reachable(nodes, links)


def test_near_duplicates_on_odd_rows(spark):
    text = prose("en", 400, 8)
    rows = odd_rows() + [(20, text, "en", "a", 1), (21, text + " end", "en", "a", 1), (22, text.upper(), "en", "a", 1)]
    docs = spark.createDataFrame(rows, SCHEMA)
    found = simhash.near_duplicates(docs).collect()
    groups = {r.doc_id: r.component_id for r in found}
    assert len(found) == len(rows) and groups[1] == groups[2] == groups[3] == 1 and groups[20] == groups[22] == 20
    kept = [r.doc_id for r in simhash.drop_near_duplicates(docs).collect()]
    assert sorted(kept, key=str) == sorted({g for g in groups.values() if g is not None} | {None}, key=str)
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_recurring_lines_stay_in_their_first_document(spark):
    own = [prose("en", 12, k) for k in range(4)]
    field = "Order 17 was sent to the river house on day 4 of the week by hand"
    varied = "the river stands open for every child who reads there and " + " ".join(WORD for WORD in ("water", "light", "house", "morning", "under", "with"))
    rows = [
        (1, f"{own[0]}\n{field}\n{varied}\nof it", None, None, 0), (2, f"{own[1]}\n{field.replace('17', '18')}\nof it", None, None, 0),
        (3, f"{field}", None, None, 0), (4, f"{own[2]}\n{varied.replace('morning', 'evening')}\n{own[2]}", None, None, 0),
        (5, None, None, None, None), (6, "", None, None, 0), (None, f"{field}\n{own[3]}", None, None, 0),
    ]
    docs = spark.createDataFrame(rows, SCHEMA)
    found = {r.doc_id: r.text for r in lines.drop_recurring_lines(docs).collect()}
    assert found == {1: rows[0][1], 2: f"{own[1]}\nof it", 3: "", 4: f"{own[2]}\n{own[2]}", 5: None, 6: "", None: rows[6][1]}
    assert lines.drop_recurring_lines(docs.limit(0)).count() == 0


def left_of(spark, *texts):
    docs = spark.createDataFrame([(k, text, None, None, 0) for k, text in enumerate(texts)], SCHEMA)
    return [r.text for r in lines.drop_recurring_lines(docs).orderBy("doc_id").collect()]


def test_words_may_vary_all_over_a_long_line(spark):
    words = prose("en", 40, 1).split()
    other = [f"{word}ish" if at in (5, 12, 19, 26, 33, 39) else word for at, word in enumerate(words)]
    assert left_of(spark, " ".join(words), " ".join(other)) == [" ".join(words), ""]


def test_short_lines_with_a_common_opening_are_different(spark):
    texts = ["Thank you for coming", "Thank you for nothing", "Thank you for your help", "Thank you for the fish"]
    assert left_of(spark, *texts, texts[0]) == [*texts, ""]


def test_lines_of_numbers_are_different(spark):
    # Made-up table rows: fields alone, and fields around a single constant word.
    numbers = ["2019 14 230", "1987 3 16", "7.5 8.1 99", "1 2 3 Bonn 5", "1 2 3 Kiel 5", "order 7 costs 12", "order 8 costs 15"]
    assert left_of(spark, *numbers, numbers[0]) == [*numbers[:-1], "", ""]


def test_short_lines_and_text_without_spaces_match_if_equal(spark):
    texts = ["Subscribe now", "今天天气很好我们去公园散步", "昨天天气很好我们去公园散步", "2019-04-01T10:00", "ok"]
    assert left_of(spark, *texts, *texts) == [*texts, "", "", "", "", "ok"]


def test_unrelated_lines_do_not_hide_a_template(spark):
    opening = "the river stands open for every"
    unrelated = [f"{opening} {' '.join(f'{word}{chr(97 + k)}' for word in prose('en', 9, k).split())}" for k in range(12)]
    varied = [f"{opening} child who reads there with {word} under morning light" for word in ("water", "houses", "bridges")]
    assert left_of(spark, *unrelated, *varied) == [*unrelated, varied[0], "", ""]


def lines_with_a_common_opening(count):
    opening = "the river stands open for every"
    unrelated = [f"{opening} {' '.join(f'{word}{chr(97 + k % 26)}{chr(97 + k // 26)}' for word in prose('en', 9, k).split())}" for k in range(count)]
    return [*unrelated, *(f"{line} " + "child reads there" for line in unrelated), *(f"{line} " + "child reads here" for line in unrelated)]


def test_many_different_lines_take_no_more_rounds(spark, monkeypatch):
    stored = []
    monkeypatch.setattr(lines, "cut_lineage", lambda table, store=lines.cut_lineage: stored.append(1) or store(table))
    texts = lines_with_a_common_opening(30)
    assert left_of(spark, *texts) == [*texts[:60], *[""] * 30]
    assert len(stored) <= 6


def test_groups_too_large_for_one_pass_match_the_same_lines(spark, monkeypatch):
    texts = lines_with_a_common_opening(3) + ["Thank you for coming", "Thank you for nothing"]
    expected = left_of(spark, *texts)
    monkeypatch.setattr(lines, "GROUP_LINES", 2)
    assert left_of(spark, *texts) == expected == [*texts[:6], "", "", "", *texts[9:]]


def brute_targets(sizes, weights=(1, 2, 3), most=3.0):
    order = sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: weights[k % len(weights)] for k, s in enumerate(order)}
    target, rest, free = dict.fromkeys(sizes, 0.0), float(sum(sizes.values())), set(sizes)
    while rest > 1e-9 and free:
        share = rest / sum(weight[s] for s in free)
        rest = 0.0
        for s in list(free):
            target[s] += share * weight[s]
            if target[s] >= most * sizes[s]:
                rest += target[s] - most * sizes[s]
                target[s] = most * sizes[s]
                free.discard(s)
    return target


@pytest.mark.parametrize("sizes", [{"a": 1000, "b": 10, "c": 50, None: 300, "B": 5}, {"a": 7}, {"a": 5, "b": 0}, {"x": 10, "y": 10, "z": 10}])
def test_source_targets_match_resharing(spark, sizes):
    found = mixing.source_targets(spark.createDataFrame(list(sizes.items()), "source string, source_size long")).collect()
    expected = brute_targets(sizes)
    assert {r.source: r.target for r in found} == pytest.approx(expected)


def test_mix_meets_targets_and_repeats(spark):
    rows = [(k, prose("en", 5 + k % 40, k), "en", "abc"[k % 7 % 3], 0) for k in range(900)] + odd_rows()[:4]
    docs = spark.createDataFrame(rows, SCHEMA)
    mixed = mixing.mix_copies(docs, mixing.word_count(F.col("text"))).select("doc_id", "source", "mix.*").collect()
    assert len(mixed) == len(rows) and all(0 <= r.copies <= 3 for r in mixed)
    for source in "abc":
        part = [r for r in mixed if r.source == source]
        assert sum(r["size"] * r.copies for r in part) == pytest.approx(part[0].target, rel=0.02)
    copies = sum(r.copies for r in mixed)
    assert mixing.mixed_documents(docs).count() == mixing.mixed_documents(docs).count() == copies
    assert mixing.mixed_documents(docs.limit(0)).count() == 0


def test_best_bounds_match_all_choices():
    pick = np.random.default_rng(2)
    for buckets in (1, 2, 3):
        histogram = pick.integers(0, 9, 11)
        histogram[0] = 0
        lengths = np.flatnonzero(histogram)
        padded = lambda bounds: sum(histogram[n] * min(b for b in bounds if b >= n) for n in lengths)
        best = min(padded([*some, lengths[-1]]) for n in range(buckets) for some in itertools.combinations(lengths[:-1], n))
        assert padded(packing.best_bounds(histogram, buckets)) == best
    assert packing.best_bounds(np.zeros(5, int), 3) == []


def test_packing_holds_every_token_once(spark):
    sizes = [(k, (k * 37) % 300) for k in range(400)] + [(1000, 5000), (7, 259), (None, 3), (1001, 0)]
    found = packing.pack(spark.createDataFrame(sizes, "doc_id long, n_tokens long"), max_length=128, buckets=4, batch_tokens=1024).collect()
    assert sum(r.length for r in found) == sum(n for _, n in sizes)
    full = [r for r in found if r.length]
    assert len({(r.padded_length, r.batch, r.slot) for r in full}) == len(full)
    assert all(r.length <= r.padded_length <= 128 and (r.slot + 1) * r.padded_length <= 1024 for r in full)
    assert len({r.padded_length for r in full}) == 4 and {r.start for r in full if r.doc_id == 1000} == set(range(0, 5000, 128))


def test_search_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(nearest, "SHARD_ROWS", 150)
    monkeypatch.setattr(nearest, "LEAF_ROWS", 16)
    pick = np.random.default_rng(4)
    vectors = pick.integers(-9, 9, (500, 6))
    vectors[100:180] = vectors[100]
    rows = [(int(k), [float(x) for x in v]) for k, v in enumerate(vectors)]
    table = spark.createDataFrame(rows, "vec_id long, vector array<double>")
    found = nearest.highest_products(table, table.where("vec_id % 25 = 0"), 7).collect()
    expected = []
    for q in range(0, 500, 25):
        ranked = sorted((-int(vectors[q] @ vectors[k]), k) for k in range(500) if k != q)[:7]
        expected += [(q, rank, k, -s) for rank, (s, k) in enumerate(ranked, 1)]
    assert sorted(map(tuple, found)) == expected
    assert nearest.highest_products(table.limit(0), table.limit(0), 7).count() == 0
    few = nearest.highest_products(table.where("vec_id < 3"), table.where("vec_id = 0"), 7)
    assert few.count() == 2


def test_large_components_keep_exact_scores(spark):
    pick = np.random.default_rng(6)
    vectors = [[int(x) for x in v] for v in pick.integers(-2000, 2000, (60, 5))]
    vectors[7][2], vectors[20][2] = 102_400_000_001, -(1 << 52) - 2
    vectors[33] = [1 << 60, 1 << 61, 0, 0, 0]
    rows = [(k, [float(x) for x in v]) for k, v in enumerate(vectors)]
    table = spark.createDataFrame(rows, "vec_id long, vector array<double>")
    found = nearest.highest_products(table, table, 4).collect()
    score = lambda q, k: max(min(sum(a * b for a, b in zip(vectors[q], vectors[k])), (1 << 63) - 1), -(1 << 63))
    expected = []
    for q in range(60):
        expected += [(q, rank, k, -s) for rank, (s, k) in enumerate(sorted((-score(q, k), k) for k in range(60) if k != q)[:4], 1)]
    assert sorted(map(tuple, found)) == expected
