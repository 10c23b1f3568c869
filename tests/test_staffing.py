"""Effort kept current from changes, and overload alerts, against plain Python over invented logs."""

import datetime as dt
import random

import pytest

from workledger.operators import versions
from workledger.operators.effort_view import EffortView
from workledger.sources.tables import TABLE_SCHEMAS

START = dt.datetime(2024, 1, 1)


def invented_log(seed, rows=240, employees=6):
    """A made-up log in load order: versions that change hours, project and employee, nulls and repeats."""
    pick = random.Random(seed)
    log = []
    for k in range(rows):
        loaded = START + dt.timedelta(hours=9 * k + pick.random())
        log.append((pick.randrange(rows // 4), pick.choice([*range(employees), None]), pick.choice([1, 2, 3, None]), "dev", pick.choice([0, 5, 15, 25, None]), START, loaded))
        if k % 9 == 0:
            log.append(log[-1])
    return log


@pytest.mark.parametrize("parts", [1, 4])
def test_effort_view_follows_batches_and_repeats(spark, scratch, parts):
    log = invented_log(1)
    view = EffortView(spark, f"{scratch}/view")
    size = -(-len(log) // parts)
    frames = [spark.createDataFrame(log[k : k + size], TABLE_SCHEMAS["assignments"]) for k in range(0, len(log), size)]
    changes = []
    for number, batch in enumerate(frames, 1):
        view.update(batch, number)
        # A batch that is run again, as after a stop, gives the same.
        changes += view.update(batch, number).collect()
    assert view.update(frames[0], parts + 1).isEmpty()
    state = versions.current_state(spark.createDataFrame(log, TABLE_SCHEMAS["assignments"])).collect()
    expected = {}
    for r in state:
        if r.proj_id is not None:
            n, hours = expected.get(r.proj_id, (0, 0))
            expected[r.proj_id] = n + 1, hours + (r.hours_per_week or 0)
    assert {r.proj_id: (r.assignments, r.total_hours) for r in view.totals().collect()} == expected
    for project, total in expected.items():
        mine = [r for r in changes if r.proj_id == project]
        assert (sum(r.assignments_change for r in mine), sum(r.hours_change for r in mine)) == total


def expected_alerts(log, active, limit, span):
    """Replays the log row by row and looks at every overload's due moment."""
    current, history = {}, {}
    times = sorted({r[6] for r in log})
    for now in times:
        for r in log:
            if r[6] == now:
                current[r[0]] = r
        loads = {}
        for r in current.values():
            if r[1] is not None and r[2] in active:
                loads[r[1]] = loads.get(r[1], 0) + (r[4] or 0)
        for employee in set(loads) | set(history):
            history.setdefault(employee, []).append((now, loads.get(employee, 0)))
    alerts = set()
    for employee, moments in history.items():
        since = None
        for k, (at, load) in enumerate(moments):
            since = None if load <= limit else since or at
            until = moments[k + 1][0] if k + 1 < len(moments) else None
            if since and at <= since + span and (since + span < until if until else since + span <= at):
                alerts.add((employee, since, since + span, load))
    return alerts
