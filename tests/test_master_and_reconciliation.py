import os
import random
from datetime import date, datetime, timedelta
from workledger.functions.text import name_key_of
from workledger.plans import master_records
from workledger.plans.employees import employee_phone_digits
from workledger.sources.tables import TABLE_SCHEMAS, read_table


def made_up_employees(spark, base):
    """Employees made up so that many share an email, or a name and a phone number."""
    pick = random.Random(5)
    rows = [
        (k, pick.choice(["Ann  Lee", "ann lee", "Bo", None]),
         pick.choice([None, "", f"p{pick.randrange(60)}@x.org", f" P{pick.randrange(60)} at X.org"]), pick.choice([None, 1, 2]), None,
         pick.choice([None, date(2020, 1, 1 + k % 28)]), pick.choice([None, "ext", f"555-{pick.randrange(99):04}|+1 ()"]), None,
         datetime(2024, 1, 1) + timedelta(days=pick.randrange(5)))
        for k in range(200)
    ]
    spark.createDataFrame(rows, TABLE_SCHEMAS["employees"]).write.parquet(f"{base}/employees.parquet")
    return base


def test_master_records_equal_a_search_over_links(spark, sf001, odd, scratch):
    made_up = made_up_employees(spark, os.path.join(scratch, "made_up"))
    for base in (sf001, odd, made_up):
        emps = {r.emp_id: r for r in read_table(spark, base, "employees").collect()}
        sharing = {}
        for emp_id, row in emps.items():
            email = (row.email or "").strip().lower().replace(" at ", "@")
            if email:
                sharing.setdefault(email, set()).add(emp_id)
        for r in employee_phone_digits(spark, base).collect():
            if any(c.isdigit() for c in r.phone_digits) and emps[r.emp_id].full_name is not None:
                sharing.setdefault((name_key_of(emps[r.emp_id].full_name), r.phone_digits), set()).add(r.emp_id)
        near = {e: set() for e in emps}
        for members in sharing.values():
            for e in members:
                near[e] |= members
        expected, seen = {}, set()
        for start in sorted(emps):
            if start in seen:
                continue
            group, todo = {start}, [start]
            while todo:
                new = near[todo.pop()] - group
                group |= new
                todo += new
            seen |= group
            newest = sorted((emps[e] for e in group), key=lambda r: (r.updated_at or datetime.min, r.emp_id), reverse=True)
            values = [next((r[c] for r in newest if r[c] is not None), None) for c in master_records.SURVIVING_COLUMNS]
            expected[start] = (sorted(group), *values)
        target = os.path.join(scratch, "master", os.path.basename(base))
        got = {r.person_id: tuple(r)[1:] for r in master_records.employee_master_merge(spark, base, target).collect()}
        assert got == expected
        if base == made_up:
            assert max(len(v[0]) for v in expected.values()) > 5
        ids = {r.emp_id: r.person_id for r in spark.read.parquet(f"{target}/id_map").collect()}
        assert ids == {e: p for p, v in expected.items() for e in v[0]}
