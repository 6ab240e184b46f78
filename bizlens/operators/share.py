"""Shares of a total."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bizlens.functions.numeric import pct


def with_share(df: DataFrame, value: str, name: str, *, within: Sequence[str] = (), scale: int = 2) -> DataFrame:
    """Add ``name`` = 100 * value / (sum of value within ``within``), rounded.

    Meant for aggregated rows: the total is a window sum over the groups, so
    no second scan of the raw data is needed. With no ``within`` columns the
    window has one partition, which is fine only because its input is a small
    aggregate (hours, weekdays, plans, segments).
    """
    total = F.sum(value).over(Window.partitionBy(*within))
    return df.withColumn(name, pct(F.col(value), total, scale))
