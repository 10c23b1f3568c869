"""Keeping columns that an operator doesn't use out of its way."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame


def set_aside(table: DataFrame, *used: str) -> tuple[DataFrame, Callable[..., DataFrame]]:
    """Number the columns other than ``used``, so that no name can clash.

    Also returns a function that gives a table with these columns, in this order, their
    names back; the names of columns added at the end follow.
    """
    plain = table.toDF(*[name if name in used else f"other {k}" for k, name in enumerate(table.columns)])
    return plain, lambda result, *added: result.toDF(*table.columns, *added)
