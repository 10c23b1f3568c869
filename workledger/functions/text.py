"""Text keys that need Unicode rules Spark SQL has no function for.

Spark has no Unicode normalisation or full case folding, so these run as
Arrow-batched pandas UDFs: one vectorised call per batch of rows, executed in
the tasks that already hold the rows, with no shuffle.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T


def name_key_of(name: str | None) -> str | None:
    """NFC form, outer white space removed, inner runs made one space, case-folded."""
    if name is None:
        return None
    return " ".join(unicodedata.normalize("NFC", name).split()).casefold()


@F.pandas_udf(T.StringType())
def name_key(names: pd.Series) -> pd.Series:
    """Comparison key of a person's name: case, spacing and composition ignored."""
    return names.map(name_key_of, na_action="ignore")
