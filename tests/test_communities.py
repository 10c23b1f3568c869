"""Communities against planted groups and a plain computation of the modularity."""

import random
from collections import Counter

import pytest

from workledger.operators.communities import communities


def modularity(links, member_label, group_label):
    members, groups = Counter(m for m, _ in links), Counter(g for _, g in links)
    inside = sum(m in member_label and member_label[m] == group_label.get(g) for m, g in links) / len(links)
    sizes = lambda counts, labels: Counter({x: sum(n for k, n in counts.items() if labels.get(k) == x) for x in set(labels.values())})
    by_member, by_group = sizes(members, member_label), sizes(groups, group_label)
    return inside - sum(by_member[x] * by_group[x] for x in by_member) / len(links) ** 2


def labels(table):
    return {r.id: r.label for r in table.collect()}


def test_planted_communities_are_found(spark):
    pick = random.Random(2)
    # Made-up teams: team t has people 100t.. and projects 10t..; one link in ten goes elsewhere.
    links = {(100 * t + p, 10 * (t if pick.random() < 0.9 else pick.randrange(5)) + pick.randrange(8)) for t in range(5) for p in range(30) for _ in range(5)}
    rows = [*links, *list(links)[:20], (None, 3), (7, None)]
    members, groups, found = communities(spark.createDataFrame(rows, "member long, group long"), least_gain=0.0)
    members, groups = labels(members), labels(groups)
    assert found == pytest.approx(modularity(links, members, groups))
    assert found >= modularity(links, {m: m // 100 for m, _ in links}, {g: g // 10 for _, g in links}) - 1e-9
    assert sum(Counter(members[m] for m in members if m // 100 == t).most_common(1)[0][1] for t in range(5)) >= 145
    # No one gains by moving alone.
    for m in random.Random(3).sample(sorted(members), 15):
        assert all(modularity(links, members | {m: x}, groups) <= found + 1e-12 for x in set(groups.values()))


def test_separate_groups_and_no_links(spark):
    rows = [(1, 10), (2, 10), (2, 11), (1, 11), (3, 12), (4, 12), (5, 13)]
    members, groups, found = communities(spark.createDataFrame(rows, "member long, group long"))
    members = labels(members)
    assert members[1] == members[2] and members[3] == members[4] and len(set(members.values())) == 3
    assert found == pytest.approx(modularity(rows, members, labels(groups)))
    members, groups, found = communities(spark.createDataFrame([], "member long, group long"))
    assert members.count() == groups.count() == 0 and found == 0


def test_size_estimates_stay_small(spark):
    # Made-up links without any structure, which take many rounds.
    pick = random.Random(5)
    links = [(pick.randrange(300), pick.randrange(100)) for _ in range(1500)]
    for table in communities(spark.createDataFrame(links, "member long, group long"))[:2]:
        assert len(str(table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())) < 12
