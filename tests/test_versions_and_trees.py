import datetime as dt
import os
import random

from workledger.operators import hierarchy, versions
from workledger.operators.table_versions import VersionedTable
from workledger.sources.tables import TABLE_SCHEMAS

T0 = dt.datetime(2024, 1, 1)


def log_rows():
    # Made-up versions: id 1 has three versions (one re-delivered), id 2 one, id 3 two.
    return [
        (1, 10, 100, "dev", 20, T0, T0 + dt.timedelta(hours=1)),
        (1, 10, 100, "dev", 25, T0, T0 + dt.timedelta(days=3)),
        (1, 10, 100, "dev", 25, T0, T0 + dt.timedelta(days=3)),
        (1, 10, 100, "dev", None, T0, T0 + dt.timedelta(days=9)),
        (2, 11, 101, None, 40, None, T0 + dt.timedelta(hours=2)),
        (3, None, None, "qa", 8, T0, T0 + dt.timedelta(hours=5)),
        (3, None, 102, "qa", 9, T0, T0 + dt.timedelta(days=1)),
    ]


def frame(spark, rows):
    return spark.createDataFrame(rows, TABLE_SCHEMAS["assignments"])


def test_current_state_and_history(spark):
    log = frame(spark, log_rows())
    cur = {r.assign_id: r for r in versions.current_state(log).collect()}
    assert cur[1].hours_per_week is None and cur[1].loaded_at == T0 + dt.timedelta(days=9)
    assert cur[3].proj_id == 102 and len(cur) == 3
    hist = sorted(versions.version_history(log).collect(), key=lambda r: (r.assign_id, r.valid_from))
    assert [(r.assign_id, r.version_no, r.is_current) for r in hist] == [
        (1, 1, False), (1, 2, False), (1, 3, True), (2, 1, True), (3, 1, False), (3, 2, True)
    ]
    assert hist[0].valid_to == hist[1].valid_from
    dups = versions.exact_duplicates(log).collect()
    assert [(r.assign_id, r.copies) for r in dups] == [(1, 2)]


def test_merge_laws(spark):
    rows = log_rows()
    everything = sorted(map(tuple, versions.current_state(frame(spark, rows)).collect()))
    random.seed(3)
    for _ in range(3):
        shuffled = rows[:]
        random.shuffle(shuffled)
        target = frame(spark, shuffled[:3])
        for i in range(3, len(shuffled), 2):
            target = versions.merge_latest(target, frame(spark, shuffled[i:i + 2]))
        target = versions.merge_latest(target, frame(spark, shuffled))  # a replayed batch
        assert sorted(map(tuple, target.collect())) == everything


def test_versioned_table_replay(spark, scratch):
    rows = log_rows()
    table = VersionedTable(spark, os.path.join(scratch, "target"))
    table.replace(versions.current_state(frame(spark, rows[:2])), 1)
    table.merge(frame(spark, rows[2:5]), 2)
    first = sorted(map(tuple, table.read().collect()))
    table.merge(frame(spark, rows[2:5]), 2)  # the same batch again, same version
    assert sorted(map(tuple, table.read().collect())) == first
    table.merge(frame(spark, rows[5:]), 3)
    assert sorted(map(tuple, table.read().collect())) == sorted(map(tuple, versions.current_state(frame(spark, rows)).collect()))


def test_merges_write_their_own_rows_between_snapshots(spark, scratch):
    rows = log_rows()
    table = VersionedTable(spark, os.path.join(scratch, "merged"))
    table.replace(versions.current_state(frame(spark, rows[:2])), 0)
    for n in range(1, 19):
        table.merge(frame(spark, rows[n % len(rows):][:2]), n)
    assert table.committed() == [0, 16] and len(table.committed("changes")) == 18
    want = sorted(map(tuple, versions.current_state(frame(spark, rows)).collect()))
    assert sorted(map(tuple, table.read().collect())) == want
    table.merge(frame(spark, rows[16 % len(rows):][:2]), 16)  # a batch repeated after its snapshot
    assert sorted(map(tuple, table.read().collect())) == want


def brute_ancestors(parent):
    out = {}
    for n in parent:
        seen, cur, d = [], parent.get(n), 1
        while cur is not None and cur in parent and cur not in [a for a, _ in seen]:
            seen.append((cur, d))
            if cur == n:
                break
            cur, d = parent.get(cur), d + 1
        out[n] = seen
    return out


def test_closure_matches_brute_force(spark):
    random.seed(5)
    # Made-up forest with cycles, a self loop and parents that name no node.
    parent = {i: (random.choice([None, None] + list(range(40)) + [99, 98]) if i else None) for i in range(40)}
    parent[7] = 7
    parent[3], parent[4], parent[5] = 4, 5, 3
    nodes = spark.createDataFrame([(k, v) for k, v in parent.items()], "id long, up long")
    got = {}
    for r in hierarchy.ancestor_closure(nodes, "id", "up").collect():
        got.setdefault(r.node, set()).add((r.ancestor, r.distance))
    want = {n: set(v) for n, v in brute_ancestors(parent).items() if v}
    assert got == want
    roots = {r.node: (r.root, r.depth) for r in hierarchy.chain_roots(nodes, "id", "up").collect()}
    for n in parent:
        chain = brute_ancestors(parent)[n]
        top = ([n] + [a for a, _ in chain])[-1]
        ok = parent.get(top) is None and not any(a == n for a, _ in chain)
        assert roots.get(n) == ((top, len(chain)) if ok else None)
