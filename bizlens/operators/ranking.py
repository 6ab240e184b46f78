"""Top-k, extremes per key and as-of picks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def rows_at_extreme(df: DataFrame, keys: Sequence[str], value: str, *, largest: bool = False) -> DataFrame:
    """All rows whose ``value`` equals the smallest (or largest) ``value`` of their key.

    Ties and identical rows are all kept. The extreme is found with a partial
    aggregation (one small row per key and map task), then joined back on
    ``keys + [value]``: hashing on the value too spreads a hot key's rows over
    many tasks, where a window over the key would sort them all in one.
    """
    agg = F.max(value) if largest else F.min(value)
    extremes = df.groupBy(*keys).agg(agg.alias(value))
    return df.join(extremes, on=[*keys, value], how="inner")


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows under ``order`` (a total order, so the answer is unique).

    Spark plans ``orderBy().limit()`` as a per-partition top-k followed by a
    merge of at most ``k`` rows per partition.
    """
    return df.orderBy(*order).limit(k)


def top_per_group_with_ties(df: DataFrame, keys: Sequence[str], measure: str) -> DataFrame:
    """Rows whose ``measure`` equals the largest ``measure`` of their group, ties kept.

    Meant for already aggregated rows (a few per key), where a window over the
    key is cheap.
    """
    best = F.max(measure).over(Window.partitionBy(*keys))
    return df.withColumn("_best", best).where(F.col(measure) == F.col("_best")).drop("_best")


def last_by(df: DataFrame, keys: Sequence[str], order: Sequence[str], values: Sequence[str]) -> DataFrame:
    """One row per key: the ``values`` of the row that is last under ``order``.

    Implemented as ``max`` over a struct, which Spark aggregates partially on
    the map side, so a hot key costs one row per task before the shuffle.
    """
    packed = F.max(F.struct(*[F.col(c) for c in order], *[F.col(c).alias(f"_v_{c}") for c in values]))
    out = df.groupBy(*keys).agg(packed.alias("_last"))
    return out.select(*keys, *[F.col(f"_last._v_{c}").alias(c) for c in values])
