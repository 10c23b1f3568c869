"""Strict JSON (RFC 8259) checks of profile text.

Spark's JSON reader is lenient on purpose (single quotes, trailing text), so
it cannot say whether text is standard JSON.  These checks use Python's
``json`` decoder with non-standard constants rejected, called as
Arrow-batched pandas UDFs inside the tasks that hold the rows.
"""

from __future__ import annotations

import json
from collections import defaultdict
from functools import cache

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T

# RFC 8259 white space: space, tab, line feed, carriage return.
JSON_WHITESPACE = " \t\n\r"

# The step from a list to its elements, in a path whose other steps are names.
ANY_ELEMENT = 0

PATH_KINDS = T.ArrayType(T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("kind", T.StringType()),
]))

KEY_KINDS = T.ArrayType(T.StructType([
    T.StructField("key_name", T.StringType()),
    T.StructField("value_kind", T.StringType()),
]))


class _Members(list):
    """An object's members in text order, duplicates kept."""


def _reject(name: str):
    raise ValueError(f"not JSON: {name}")


def _integer(digits: str) -> int:
    """The integer; one too long for Python's conversion only has to stay beyond 64 bits."""
    return int(digits) if len(digits) < 1000 else 2**64


_DECODER = json.JSONDecoder(object_pairs_hook=_Members, parse_constant=_reject, parse_int=_integer)


def decode_strict(text: str):
    """Decode RFC 8259 text or raise ``ValueError``; objects become ``_Members``."""
    value, end = _DECODER.raw_decode(text, len(text) - len(text.lstrip(JSON_WHITESPACE)))
    if text[end:].strip(JSON_WHITESPACE):
        raise ValueError("trailing text")
    return value


def value_kind(value) -> str:
    if isinstance(value, _Members):
        return "object"
    if isinstance(value, list):
        return "array"
    if isinstance(value, bool):
        return "boolean"
    if isinstance(value, int):
        return "integer"
    if isinstance(value, float):
        return "decimal"
    if isinstance(value, str):
        return "string"
    return "null"


def value_kind_64(value) -> str:
    """Like :func:`value_kind`, but an integer outside 64 bits is a 'decimal'."""
    kind = value_kind(value)
    if kind == "integer" and not -(2**63) <= value < 2**63:
        return "decimal"
    return kind


def path_kinds(text: str | None) -> list[dict] | None:
    """Distinct (field path, value kind) pairs of every value in a strict JSON object.

    A path is a JSON list of its steps: a member's name, or 0 for any element of
    a list.  Names may hold any character, so joined text couldn't be split again.
    """
    if text is None or not text.strip():
        return None
    try:
        root = decode_strict(text)
    except (ValueError, RecursionError):
        return None
    if not isinstance(root, _Members):
        return None
    seen: dict[tuple, None] = {}
    stack = [((k,), v) for k, v in root]
    while stack:
        path, v = stack.pop()
        seen[(path, value_kind_64(v))] = None
        if isinstance(v, _Members):
            stack.extend(((*path, k), x) for k, x in v)
        elif isinstance(v, list):
            stack.extend(((*path, ANY_ELEMENT), x) for x in v)
    return [{"path": json.dumps(p), "kind": k} for p, k in seen]


def profile_status(text: str | None) -> str | None:
    """'object' for a strict JSON object, else 'empty', 'not_object' or 'invalid'."""
    if text is None:
        return None
    if not text.strip():
        return "empty"
    try:
        value = decode_strict(text)
    except (ValueError, RecursionError):
        return "invalid"
    return "object" if isinstance(value, _Members) else "not_object"


def top_level_kinds(text: str | None) -> list[dict] | None:
    """Distinct (key, kind) pairs of a strict JSON object's top-level members."""
    if text is None or not text.strip():
        return None
    try:
        value = decode_strict(text)
    except (ValueError, RecursionError):
        return None
    if not isinstance(value, _Members):
        return None
    seen = dict.fromkeys((k, value_kind(v)) for k, v in value)
    return [{"key_name": k, "value_kind": kind} for k, kind in seen]


@F.pandas_udf(T.StringType())
def json_status(texts: pd.Series) -> pd.Series:
    """Strict-JSON status of each text (see :func:`profile_status`)."""
    return texts.map(profile_status, na_action="ignore")


@F.pandas_udf(KEY_KINDS)
def json_key_kinds(texts: pd.Series) -> pd.Series:
    """Top-level (key, kind) pairs of each strict JSON object text."""
    return texts.map(top_level_kinds, na_action="ignore")


@F.pandas_udf(PATH_KINDS)
def json_path_kinds(texts: pd.Series) -> pd.Series:
    """(field path, value kind) pairs of each strict JSON object text."""
    return texts.map(path_kinds, na_action="ignore")


def merge_types(kinds_by_path: dict[str, set[str]]) -> dict[str, str]:
    """SQL type text of every named field from the kinds seen at each path.

    Fields are named by their members joined by '.', with '[]' for list elements
    (``certs[].name``).  Integers within 64 bits give BIGINT, any decimal (or
    larger integer) among numbers DOUBLE, booleans BOOLEAN, lists ARRAY<element>,
    objects STRUCT<members sorted by name>; strings, conflicts and paths seen only
    as null give STRING.
    """
    kinds = {tuple(json.loads(path)): found - {"null"} for path, found in kinds_by_path.items()}
    members = defaultdict(set)
    for *parent, name in kinds:
        if name != ANY_ELEMENT:
            members[tuple(parent)].add(name)

    @cache
    def type_of(path: tuple) -> str:
        found = kinds.get(path, set())
        if found == {"object"}:
            return "STRUCT<" + ", ".join(f"{m}: {type_of((*path, m))}" for m in sorted(members[path])) + ">"
        if found == {"array"}:
            return f"ARRAY<{type_of((*path, ANY_ELEMENT))}>"
        if found == {"integer"}:
            return "BIGINT"
        if found and found <= {"integer", "decimal"}:
            return "DOUBLE"
        return "BOOLEAN" if found == {"boolean"} else "STRING"

    result: dict[str, str] = {}
    work = [((name,), name) for name in members[()]]
    while work:
        path, field = work.pop()
        result[field] = type_of(path)
        while kinds.get(path) == {"array"}:
            path, field = (*path, ANY_ELEMENT), field + "[]"
        if kinds.get(path) == {"object"}:
            work += [((*path, m), f"{field}.{m}") for m in members[path]]
    return result
