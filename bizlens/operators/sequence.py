"""Ordered event histories: deduplication, neighbours, runs and counts in windows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def distinct_events(df: DataFrame) -> DataFrame:
    """Drop identical rows of an entity's event history.

    Deduplication hashes on every column and combines copies on the map side,
    so a hot entity's raw rows are spread over many tasks; only the distinct
    events, at most one per state and day for each entity, are later shuffled
    by entity for the history windows. (Repartitioning by the entity first
    would save that second shuffle but send all raw rows of a hot entity to
    one task.)
    """
    return df.dropDuplicates()


def entity_window(entity: str, order: Sequence[str]) -> Window:
    return Window.partitionBy(entity).orderBy(*order)


def with_neighbours(df: DataFrame, entity: str, order: Sequence[str], columns: Sequence[str],
                    *, following: bool = True, preceding: bool = False) -> DataFrame:
    """Add ``next_<c>`` and/or ``prev_<c>`` for each column, under one window.

    All neighbour columns share a single window specification, so Spark sorts
    each entity's history once.
    """
    w = entity_window(entity, order)
    extra: dict[str, Column] = {}
    for c in columns:
        if following:
            extra[f"next_{c}"] = F.lead(c).over(w)
        if preceding:
            extra[f"prev_{c}"] = F.lag(c).over(w)
    return df.withColumns(extra)


def merge_runs(df: DataFrame, entity: str, state: str, start: str, end: str,
               carry: Sequence[str] = ()) -> DataFrame:
    """Merge back-to-back rows of one entity that share a non-NULL ``state``.

    Rows are ordered by (start, end, state). A run is a maximal sequence of
    consecutive rows with the same non-NULL state; a NULL state breaks runs and
    belongs to none. Returns one row per run: entity, state, start of its
    first row and end of its last row, plus the ``carry`` columns, which must
    be constant within an entity (for example its region).
    """
    w = entity_window(entity, [start, end, state])
    prev_state = F.lag(state).over(w)
    new_run = (F.col(state).isNull() | prev_state.isNull() | (prev_state != F.col(state))).cast("int")
    numbered = df.withColumn("_run", F.sum(new_run).over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return (
        numbered.where(F.col(state).isNotNull())
        .groupBy(entity, *carry, "_run", state)
        .agg(F.min(start).alias(start),
             F.max(F.struct(F.col(start), F.col(end))).getField(end).alias(end))
        .drop("_run")
    )
