"""Cleaning of free-form text columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def missing_as_null(c: Column | str, *, empty_is_missing: bool = True) -> Column:
    """NULL when the value spells "missing": NULL, the word null in any letter
    case, and (unless ``empty_is_missing`` is False) the empty string. Any
    other value is kept exactly as stored, untrimmed."""
    col = _col(c)
    tokens = ["null", ""] if empty_is_missing else ["null"]
    return F.when(~F.lower(col).isin(*tokens), col)


def strip_units(c: Column | str) -> Column:
    """Read a quantity written with a unit (``13.4km``, ``25 minutes``) as a double.

    Missing spellings become NULL; otherwise every letter is removed,
    surrounding spaces are dropped and the rest is parsed as a number (NULL
    when it does not parse). Units are not converted.
    """
    col = missing_as_null(c, empty_is_missing=False)
    digits = F.trim(F.regexp_replace(col, "[A-Za-z]", ""))
    return digits.try_cast("double")
