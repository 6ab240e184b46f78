"""Delivered orders per courier, maintained as dispatch records stream in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bizlens.functions.text import missing_as_null
from bizlens.sources.schemas import SCHEMAS
from bizlens.sources.tables import fresh_dir, stream_source
from bizlens.streaming.snapshots import BucketedTable, stream_into


def delivered_per_courier(dispatch: DataFrame) -> DataFrame:
    """Streaming plan: delivered records, deduplicated by order across all
    batches (repeated records are copies), counted per courier."""
    delivered = (dispatch.select("order_id", "runner_id", missing_as_null("cancellation").alias("cancellation"))
                 .where(F.col("cancellation").isNull()))
    return (delivered.dropDuplicates(["order_id"])
            .groupBy("runner_id").agg(F.count(F.lit(1)).alias("successful_count")))


def replace_couriers(previous: DataFrame | None, counts: DataFrame) -> DataFrame:
    """The stored counts with those of some couriers replaced."""
    current = counts if previous is None else previous.join(counts, "runner_id", "left_anti").unionByName(counts)
    return current.hint("rebalance", "bucket")


def run_courier_load(spark: SparkSession, source: str, table_path: str, checkpoint: str,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Process every dispatch file that has arrived under ``source`` and return
    the per-courier table.

    The stream's checkpoint holds the file offsets and the deduplication and
    count state (use the RocksDB state store at scale), so stopping and
    restarting neither loses nor double counts records. Each micro-batch
    replaces the rows of the couriers whose count it changed; readers always
    find a complete table.
    """
    reader = spark.readStream.schema(SCHEMAS["runner_orders"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    table = BucketedTable(spark, table_path, "runner_id", buckets=8)
    stream_into(table, delivered_per_courier(reader.parquet(source)), lambda counts: counts, replace_couriers, checkpoint, "update")
    current = table.read()
    return spark.createDataFrame([], "runner_id bigint, successful_count bigint") if current is None else current


def courier_load_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream ``runner_orders`` from ``data_dir`` into a fresh per-courier table."""
    root = fresh_dir(spark, "streams", "courier_load")
    base = data_dir.rstrip("/")
    return run_courier_load(spark, stream_source(base, "runner_orders"), f"{root}/table", f"{root}/checkpoint")
