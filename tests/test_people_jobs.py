"""Employee outputs, team skills, key people and releases, against plain Python over the stored tables."""

import hashlib
import json
import os
from collections import Counter, defaultdict

import pytest

from workledger.functions.text import name_key_of
from workledger.plans import employees, releases
from workledger.plans.assignment_log import current
from workledger.sources import csv_files


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="module")
def stored(spark, small):
    return {r.emp_id: r for r in spark.read.parquet(f"{small}/employees.parquet").collect()}


@pytest.fixture(scope="module")
def bookings(spark, small):
    return current(spark, small).collect()


def strict_object(text):
    try:
        value = json.loads(text)
    except (TypeError, ValueError):
        return None
    return value if isinstance(value, dict) else None


def test_parquet_outputs_keep_employees_and_add_profiles(spark, small, stored, scratch):
    parsed = employees.employees_parsed_parquet(spark, small, f"{scratch}/parsed")
    enriched = {r.emp_id: r for r in employees.employees_enriched_parquet(spark, small, f"{scratch}/enriched").collect()}
    rows = parsed.collect()
    assert parsed.columns[-3:] == ["profile_parsed", "experience", "skills"] and len(rows) == len(enriched) == len(stored)
    for r in rows:
        before, rich = stored[r.emp_id], enriched[r.emp_id]
        assert tuple(r)[:9] == tuple(rich)[:9] == tuple(before)
        assert rich.phone_array == (None if before.phone_numbers is None else before.phone_numbers.split("|"))
        profile = strict_object(before.profilejson)
        if profile is not None and before.profilejson.count('"experience"') == 1 and type(profile.get("experience")) is int:
            value = profile["experience"]
            assert rich.experience_years == str(value) and r.experience == (value if value < 2**31 else None)
        assert (r.profile_parsed is None) == (not before.profilejson)


def test_preview_holds_ten_stored_employees(spark, small, stored):
    rows = employees.employee_preview_sample(spark, small).collect()
    assert len({r.emp_id for r in rows}) == 10
    assert all((r.full_name, r.phone_numbers, r.profilejson) == (stored[r.emp_id].full_name, stored[r.emp_id].phone_numbers, stored[r.emp_id].profilejson) for r in rows)


def test_plain_csv_reader_infers_types(spark, tmp_path):
    for k in range(2):
        (tmp_path / f"part-{k}.csv").write_text(f"id,name,hours\n{k},n{k},1.5\n7,,2\n")
    one, both = (csv_files.read_csv(spark, str(path)) for path in (tmp_path / "part-1.csv", tmp_path))
    assert [f.dataType.simpleString() for f in both.schema] == ["int", "string", "double"]
    assert sorted(map(tuple, one.collect())) == [(1, "n1", 1.5), (7, None, 2.0)] and both.count() == 4


def test_release_hides_everyone_among_five(spark, small, stored, bookings, scratch):
    def group(e):
        return e.dept_id, e.hire_date and e.hire_date.year // 10 * 10

    alike = Counter(map(group, stored.values()))
    code = {e: hashlib.sha256(f"release-1:{e}".encode()).hexdigest() for e in stored}
    expected = {code[e.emp_id]: group(e) for e in stored.values() if alike[group(e)] >= 5}
    released = releases.hr_data_deidentified(spark, small, scratch)
    rows = released.collect()
    assert released.columns == ["person", "dept_id", "hire_decade", "experience"]
    assert {r.person: (r.dept_id, r.hire_decade) for r in rows} == expected and len(rows) == len(expected)
    booked = spark.read.parquet(f"{scratch}/assignments")
    assert not {"emp_id", "assign_id"} & set(booked.columns)
    assert Counter(r.person for r in booked.collect()) == Counter(code[r.emp_id] for r in bookings if code.get(r.emp_id) in expected)
    assert tuple(spark.read.parquet(f"{scratch}/summary").first()) == (len(expected), len(stored) - len(expected))


def test_shared_phones_and_names_list_their_employees(spark, small, stored, odd):
    for base in (small, odd):
        rows = spark.read.parquet(f"{base}/employees.parquet").collect()
        phones, names = defaultdict(set), defaultdict(list)
        for r in employees.phone_numbers_normalized(spark, base).collect():
            phones[r.phone_digits].add(r.emp_id)
        for r in rows:
            names[name_key_of(r.full_name)].append(r.emp_id)
        shared = {r.phone_digits: r.emp_ids for r in employees.shared_phone_numbers(spark, base).collect()}
        assert shared == {d: sorted(e) for d, e in phones.items() if d and len(e) > 1}
        alike = {r.name_key: (r.employees, r.emp_ids) for r in employees.employee_name_duplicates(spark, base).collect()}
        assert alike == {k: (len(e), sorted(e)) for k, e in names.items() if len(e) > 1}
    assert name_key_of(" JOSE\u0301  Li ") == name_key_of("jos\u00e9 li")


def test_census_counts_the_kinds_of_each_key(spark, small, stored):
    kinds = {int: "integer", float: "decimal", str: "string", bool: "boolean", type(None): "null", list: "array", dict: "object"}
    expected = Counter()
    for r in stored.values():
        if strict_object(r.profilejson) is not None:
            # Every object keeps all of its pairs, repeated keys included.
            pairs = json.loads(r.profilejson, object_pairs_hook=lambda found: {"pairs": found})["pairs"]
            expected.update({(k, kinds[type(v)]) for k, v in pairs})
    got = {(r.key_name, r.value_kind): r.employees for r in employees.profile_key_census(spark, small).collect()}
    assert got == dict(expected)


def test_drift_lists_experience_that_typing_loses(spark, small):
    typed = {r.emp_id: r.experience for r in employees.employee_profiles_typed(spark, small).collect()}
    written = {r.emp_id: r.experience_years for r in employees.employees_enriched_parquet(spark, small).collect()}
    expected = {e: (typed[e], w) for e, w in written.items() if w is not None and str(typed[e]) != w}
    got = {r.emp_id: (r.experience, r.experience_years) for r in employees.profile_experience_type_drift(spark, small).collect()}
    assert got == expected and any(t is None for t, _ in got.values())
