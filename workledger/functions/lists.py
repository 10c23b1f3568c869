"""Delimited lists in a cell: phone lists joined by ``|``.

All of these are JVM-side expressions (``split``, higher-order array
functions), so they stay inside whole-stage code generation and need no
shuffle: the work for an employee happens in the row that holds it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A list cell joins its items with a literal pipe.
PIPE_PATTERN = r"\|"
# Items of a phone list are separated by a pipe; some rows use ';' instead.
PHONE_SEPARATORS = r"[|;]"
# Leading and trailing white space of any kind.
OUTER_SPACE = r"(?U)^\s+|\s+$"
# After removing spaces, hyphens, dots and parentheses, a readable phone number
# is an optional '+' and 7 to 15 digits.
PHONE_FILLER = r"(?U)[\s\-.()]"
READABLE_PHONE = r"^\+?[0-9]{7,15}\z"


def split_list(c: Column | str, pattern: str = PIPE_PATTERN) -> Column:
    """Split at every separator; nothing is trimmed or dropped, NULL stays NULL."""
    return F.split(F.col(c) if isinstance(c, str) else c, pattern, -1)


def strip_space(c: Column) -> Column:
    """Trim white space of any kind (Spark's ``trim`` only removes blanks)."""
    return F.regexp_replace(c, OUTER_SPACE, "")


def phone_audit_columns(phones: Column) -> dict[str, Column]:
    """Item counts of a pipe-separated phone list: items, empty, unreadable."""
    items = split_list(phones)
    trimmed = F.transform(items, strip_space)
    non_empty = F.filter(trimmed, lambda x: x != "")
    unreadable = F.filter(
        non_empty, lambda x: ~F.regexp_replace(x, PHONE_FILLER, "").rlike(READABLE_PHONE)
    )
    return {
        "n_items": F.size(items).cast("int"),
        "n_empty": (F.size(items) - F.size(non_empty)).cast("int"),
        "n_invalid": F.size(unreadable).cast("int"),
        "uses_semicolon": phones.contains(";"),
    }


def phone_items(phones: Column) -> Column:
    """Trimmed, non-empty items of a phone list split at ``|`` and ``;``."""
    return F.filter(F.transform(split_list(phones, PHONE_SEPARATORS), strip_space), lambda x: x != "")


def phone_digits(item: Column) -> Column:
    """Digits of a phone item before any extension, keeping a leading '+'."""
    before_ext = F.regexp_replace(item, r"(?is)ext.*$", "")
    return F.concat(
        F.when(item.startswith("+"), F.lit("+")).otherwise(F.lit("")),
        F.regexp_replace(before_ext, r"[^0-9]", ""),
    )
