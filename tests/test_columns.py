import pytest
from pyspark.sql import functions as F

from workledger.functions import lists, profiles, strict_json
from workledger.functions.text import name_key, name_key_of

SPLITS = [("a|b", ["a", "b"]), ("a", ["a"]), ("a||b", ["a", "", "b"]), ("a|", ["a", ""]),
          (" a | b ", [" a ", " b "]), ("", [""]), (None, None), ("a;b", ["a;b"])]


@pytest.mark.parametrize("text,want", SPLITS)
def test_split_list(spark, text, want):
    got = spark.createDataFrame([(text,)], "t string").select(lists.split_list("t").alias("a")).first()["a"]
    assert got == want
    if text is not None:
        assert "|".join(got) == text


# Made-up profile texts covering valid, lenient and broken JSON.
PROFILES = [
    ('{"experience":5,"skills":["a","b"]}', (5, ["a", "b"]), "5"),
    ('{"skills":["a"]}', (None, ["a"]), None),
    ('{"experience":null,"skills":[]}', (None, []), None),
    ('{"experience":"5","skills":["a"]}', (None, ["a"]), "5"),
    ('{"experience":5.5,"skills":["a"]}', (None, ["a"]), "5.5"),
    ('{"experience":3000000000,"skills":["a"]}', (None, ["a"]), "3000000000"),
    ('{"experience":5,"skills":"a"}', (5, None), "5"),
    ('{"experience":5,"skills":[1,null,{"x":2}]}', (5, ["1", None, '{"x":2}']), "5"),
    ('{"experience":{"y": 5}}', (None, None), '{"y":5}'),
    ('{"Experience":5}', (None, None), None),
    ('{"experience":1,"experience":2}', (2, None), "1"),
    ("{'experience':5}", (5, None), "5"),
    ('{"experience":5} x', (5, None), "5"),
    ("not json", (None, None), None),
    ('[{"experience":5}]', (None, None), None),
    ("{}", (None, None), None),
    ('{"experience":1,"experience":"2"}', (None, None), "1"),
    ('{"experience":"2","experience":1}', (1, None), "2"),
    ('{"experience":1,"experience":3000000000}', (None, None), "1"),
    ('{"skills":["a"],"experience":3,"skills":"b"}', (3, None), "3"),
    ('{"skills":"b","skills":["a"]}', (None, ["a"]), None),
    ('{"experience": 5.50}', (None, None), "5.50"),
    ('{"experience":1e2,"skills":[]}', (None, []), "1e2"),
    ('{"old":{"experience":1.0},"experience":2.0}', (None, None), "2.0"),
    ('{"past":{"experience":5.0},"experience":5.00}', (None, None), "5.00"),
    ('{"a":[{"b":[1,{"experience":5.0}]}],"n":"say \\"x\\", \'experience\':5.000 }","experience" : 5.00,"experience":5.0}', (None, None), "5.00"),
    ("{'n':'{[\"','experience':1.50}", (None, None), "1.50"),
    ('{"experience":"5.0"}', (None, None), "5.0"),
    ('{"n":"' + "x, " * 9000 + '","experience":7.10}', (None, None), "7.10"),
]


@pytest.mark.parametrize("text,typed,by_path", PROFILES)
def test_profile_readings(spark, text, typed, by_path):
    df = spark.createDataFrame([(text,)], "t string").select(
        profiles.parse_profile("t").alias("p"), profiles.experience_by_path("t").alias("x")
    )
    r = df.first()
    assert (r.p.experience, r.p.skills) == typed
    assert r.x == by_path


@pytest.mark.parametrize("text", ["", None])
def test_profile_null_struct(spark, text):
    r = spark.createDataFrame([(text,)], "t string").select(profiles.parse_profile("t").alias("p")).first()
    assert r.p is None


@pytest.mark.parametrize("text,status", [
    ('{"a": 1}', "object"), ('  {"a": [1, 2]}\n', "object"), ('{"a":1,"a":2}', "object"),
    ("[1, 2]", "not_object"), ('"x"', "not_object"), ("", "empty"), ("   \n", "empty"),
    ("{'a': 1}", "invalid"), ('{"a": 1} tail', "invalid"), ('{"a": ', "invalid"), ("words", "invalid"),
    ('{"a": NaN}', "invalid"), (None, None),
])
def test_strict_status(text, status):
    assert strict_json.profile_status(text) == status


def test_key_kinds():
    kinds = strict_json.top_level_kinds('{"a": 1, "b": 1.5, "c": "x", "d": true, "e": null, "f": [], "g": {}, "a": "y"}')
    assert [(k["key_name"], k["value_kind"]) for k in kinds] == [
        ("a", "integer"), ("b", "decimal"), ("c", "string"), ("d", "boolean"), ("e", "null"),
        ("f", "array"), ("g", "object"), ("a", "string"),
    ]
    assert strict_json.top_level_kinds("[1]") is None


def test_strict_udfs_in_spark(spark):
    df = spark.createDataFrame([('{"a": 1}',), ("x",), (None,)], "t string")
    got = df.select(strict_json.json_status("t").alias("s"), strict_json.json_key_kinds("t").alias("k")).collect()
    assert [r.s for r in got] == ["object", "invalid", None]
    assert got[0].k[0].key_name == "a" and got[1].k is None


def test_name_key_laws(spark):
    composed, decomposed = "José  Åsa ", " josé Åsa"
    assert name_key_of(composed) == name_key_of(decomposed)
    assert name_key_of("STRASSE") == name_key_of("straße")
    assert name_key_of("Ann Lee") != name_key_of("Ann-Lee")
    got = spark.createDataFrame([(composed,), (decomposed,), (None,)], "n string").select(name_key("n").alias("k")).collect()
    assert got[0].k == got[1].k and got[2].k is None


# Made-up phone lists in the export's formats (555 numbers are reserved for fiction).
@pytest.mark.parametrize("phones,want", [
    ("555-0123|+1-555-0123", (2, 0, 0, False)),
    ("12-34|+1 (555) 0123 456 789 000", (2, 0, 2, False)),
    (" 555 0123 4 |  |(555) 0123 ext. 7", (3, 1, 1, False)),
    ("", (1, 1, 0, False)),
    ("+44 20 7946 0123;555.0123", (1, 0, 1, True)),
])
def test_phone_audit(spark, phones, want):
    cols = lists.phone_audit_columns(F.col("p"))
    r = spark.createDataFrame([(phones,)], "p string").select(*[c.alias(n) for n, c in cols.items()]).first()
    assert tuple(r) == want


def test_phone_items_and_digits(spark):
    # A made-up phone list with mixed separators and an extension.
    r = spark.createDataFrame([(" +1-555-0123 ; (555) 0199 Ext. 7||",)], "p string").select(
        lists.phone_items(F.col("p")).alias("items")
    ).first()
    assert r["items"] == ["+1-555-0123", "(555) 0199 Ext. 7"]
    d = spark.createDataFrame([(i,) for i in r["items"]], "i string").select(lists.phone_digits(F.col("i")).alias("d")).collect()
    assert [x.d for x in d] == ["+15550123", "5550199"]


def test_normalized_skills(spark):
    r = spark.createDataFrame([([" SQL", "sql ", None, "  ", "Go"],)], "s array<string>").select(
        profiles.normalized_skills(F.col("s")).alias("n")
    ).first()
    assert r.n == ["sql", "go"]


def test_schema_merge_rules():
    texts = [
        '{"a": 1, "b": [1, 2.5], "c": {"y": true, "x": "s"}, "d": [], "Z": null}',
        '{"a": 2, "b": [], "c": {"x": "t"}, "e": [{"n": 1}, {"m": "q"}], "f": 1, "g": 99999999999999999999}',
        '{"f": "one", "h": null}',
    ]
    kinds = {}
    for t in texts:
        for pk in strict_json.path_kinds(t):
            kinds.setdefault(pk["path"], set()).add(pk["kind"])
    got = strict_json.merge_types(kinds)
    assert got == {
        "Z": "STRING", "a": "BIGINT", "b": "ARRAY<DOUBLE>", "c": "STRUCT<x: STRING, y: BOOLEAN>",
        "c.x": "STRING", "c.y": "BOOLEAN", "d": "ARRAY<STRING>", "e": "ARRAY<STRUCT<m: STRING, n: BIGINT>>",
        "e[].m": "STRING", "e[].n": "BIGINT", "f": "STRING", "g": "DOUBLE", "h": "STRING",
    }


def test_schema_of_keys_with_dots_and_brackets():
    kinds = {pk["path"]: {pk["kind"]} for pk in strict_json.path_kinds('{"a.b": 1, "c[]": {"d.e": [true]}}')}
    assert strict_json.merge_types(kinds) == {"a.b": "BIGINT", "c[]": "STRUCT<d.e: ARRAY<BOOLEAN>>", "c[].d.e": "ARRAY<BOOLEAN>"}
