"""Reading raw tables, writing result tables and locating shared storage."""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from bizlens.sources.schemas import SCHEMAS

TableInput = str | Mapping[str, DataFrame]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with the table's declared schema.

    The declared schema is enforced by the Parquet reader, so a file whose
    column types drift fails the read instead of silently changing results.
    """
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def load(spark: SparkSession, data: TableInput, name: str) -> DataFrame:
    """Resolve one input table.

    ``data`` is either a folder of Parquet tables or a mapping from table name
    to an existing DataFrame (handy for tests and for chaining jobs). Mapped
    DataFrames are cast to the declared schema so both paths see one type.
    """
    if isinstance(data, str):
        return read_table(spark, data, name)
    df = data[name]
    schema = SCHEMAS.get(name)
    if schema is None:
        return df
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


def register_views(spark: SparkSession, data_dir: str, names: list[str] | None = None) -> list[str]:
    """Register the tables of ``data_dir`` as temporary views for ``spark.sql``.

    Each view reads its Parquet table with the declared schema; nothing is
    loaded until a query runs. Returns the registered names.
    """
    chosen = names or sorted(SCHEMAS)
    for name in chosen:
        read_table(spark, data_dir, name).createOrReplaceTempView(name)
    return chosen


def stream_source(data_dir: str, name: str) -> str:
    """Path pattern under which a table's files are streamed.

    A stream source needs a folder or a pattern. This pattern matches the
    table's exact name only, whether it is one Parquet file or a folder of
    parts, and no sibling whose name begins like it.
    """
    return f"{data_dir.rstrip('/')}/{name}.parque[t]"


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet at ``path``, replacing any earlier version, and read it back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def shared_dir(spark: SparkSession, *parts: str) -> str:
    """A folder for written tables and streaming checkpoints.

    It lives under the cluster's shared ``spark.checkpoint.dir``. When the
    session names none (a local run), a folder under the SQL warehouse is
    chosen and registered as the checkpoint directory.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        warehouse = spark.conf.get("spark.sql.warehouse.dir", "spark-warehouse")
        base = f"{warehouse.rstrip('/')}/bizlens-checkpoints"
        spark.sparkContext.setCheckpointDir(base)
        base = spark.sparkContext.getCheckpointDir() or base
    return "/".join([base.rstrip("/"), *parts])


def fresh_dir(spark: SparkSession, *parts: str) -> str:
    """A new, unused folder under :func:`shared_dir` for one run of a job."""
    return shared_dir(spark, *parts, uuid.uuid4().hex)

