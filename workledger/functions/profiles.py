"""The JSON profile cell of an employee.

Two readings exist and they are not interchangeable:

* typed: a struct of ``experience`` and ``skills``.  ``experience`` is kept only
  when it is a JSON integer in 32-bit range; ``skills`` only when it is a list.
  A duplicated key takes its last value.
* by path: ``get_json_object(text, '$.experience')`` without a schema, always
  text.  A duplicated key takes its first value.

Both accept single quotes and ignore text after the object, and neither drops a
row or raises an error on bad input.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from workledger.functions.lists import strip_space

# A quoted JSON text, and the deepest nesting of lists and objects that is skipped.
QUOTED = r"""(?:"(?:[^"\\]|\\.)*+"|'(?:[^'\\]|\\.)*+')"""
NESTING = 16


def number_under_key(key: str) -> str:
    """Pattern of an object up to the first number under a top-level key, which is its group 1."""
    nested = r"\[\]"
    for _ in range(NESTING):
        nested = rf"""[\[{{](?:[^\[\]{{}}"']|{QUOTED}|{nested})*+[\]}}]"""
    named = rf"""["']{key}["']\s*+:\s*+"""
    earlier = rf"""(?!{named}){QUOTED}\s*+:(?:[^\[\]{{}}"',]|{QUOTED}|{nested})*+,\s*+"""
    return rf"""(?s)^\s*+\{{\s*+(?:{earlier})*+{named}(-?[0-9][0-9.eE+-]*+)"""


def parse_profile(text: Column | str) -> Column:
    """The typed profile struct; NULL for NULL or empty text."""
    c = F.col(text) if isinstance(text, str) else text

    def typed(profile: Column) -> Column:
        experience, skills = profile["experience"], profile["skills"]
        return F.when(profile.isNotNull(), F.struct(
            F.when(F.schema_of_variant(experience) == "BIGINT", F.try_variant_get(experience, "$", "int")).alias("experience"),
            F.when(F.schema_of_variant(skills).startswith("ARRAY"), F.try_variant_get(skills, "$", "array<string>")).alias("skills"),
        ))

    # Typed parsing would keep an earlier value where a repeated key ends in one of
    # another type, so types are checked afterwards.  The text is parsed once.
    untyped = F.from_json(c, "experience variant, skills variant")
    return F.get(F.transform(F.array(untyped), typed), F.lit(0))


def experience_by_path(text: Column | str) -> Column:
    """The value at ``$.experience`` as written, never cast."""
    c = F.col(text) if isinstance(text, str) else text
    value = F.get_json_object(c, "$.experience")
    # Decimals come back in a normal form (5.5 for 5.50), so they are looked up in the text.
    written = F.nullif(F.regexp_extract(c, number_under_key("experience"), 1), F.lit(""))
    return F.when(value.rlike(r"^-?[0-9]+(\.[0-9]+)?(E-?[0-9]+)?$") & value.rlike("[.E]"), F.coalesce(written, value)).otherwise(value)


def normalized_skills(skills: Column) -> Column:
    """Distinct skills of one list, trimmed and lower-cased, empties dropped."""
    cleaned = F.transform(F.filter(skills, lambda s: s.isNotNull()), lambda s: F.lower(strip_space(s)))
    return F.array_distinct(F.filter(cleaned, lambda s: s != ""))
