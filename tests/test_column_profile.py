"""Column profiles against plain Python over stored and empty tables."""

import datetime as dt
import re
from collections import Counter

from workledger.plans.column_profile import hr_column_profile, profile_columns
from workledger.sources.tables import HR_TABLES, TABLE_SCHEMAS, read_table


def as_text(value):
    if isinstance(value, dt.datetime):
        return value.strftime("%Y-%m-%d %H:%M:%S") + (f".{value.microsecond:06d}" if value.microsecond else "")
    return None if value is None else str(value)


def test_profiles_equal_counted_values(spark, odd):
    found = {(r.table_name, r.column_name): tuple(r)[2:] for r in hr_column_profile(spark, odd).collect()}
    for table in HR_TABLES:
        # Timestamps are read as UTC text, since Python's would follow this machine's zone.
        rows = read_table(spark, odd, table).toPandas().astype(object)
        for position, column in enumerate(rows.columns, 1):
            values = [v for v in rows[column] if v is not None and v == v]
            counts = Counter(values)
            ends = (as_text(f(values)) for f in (min, max)) if values else (None, None)
            got = found.pop((table, column))
            assert got[:4] == (position, len(rows) - len(values), len(counts), max(counts.values(), default=0)), column
            if not isinstance(values[0], float):
                assert got[4:] == tuple(ends), column
    assert not found


def test_empty_table_has_zeros(spark):
    found = profile_columns(spark.createDataFrame([], TABLE_SCHEMAS["projects"])).collect()
    assert len(found) == 6 and all(tuple(r)[2:] == (0, 0, 0, None, None) for r in found)


def test_each_column_is_counted_by_itself(spark, odd):
    plan = hr_column_profile(spark, odd)._jdf.queryExecution().executedPlan().toString()
    alone = [read.split(":")[0] for read in re.findall(r"ReadSchema: struct<([^>,]*)>", plan)]
    assert sorted(alone) == sorted(name for schema in TABLE_SCHEMAS.values() for name in schema.names)
