"""A table in buckets, with a commit log, of which a merge rewrites only what it changes."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

Fold = Callable[[DataFrame | None, DataFrame], DataFrame]
_LOG = "version bigint, batch_id string, buckets array<int>, n_buckets int"


class BucketedTable:
    """A table whose rows are spread over buckets by a key.

    A merge writes the buckets that its rows touch to ``<root>/data/v=<n>`` and
    leaves the files of all others alone. Then it appends a line to
    ``<root>/_log`` that names the version, the batch and the buckets. The
    table consists of the latest logged version of each bucket, so readers
    never see half a merge and never miss a file, and a merge that failed is
    simply done again. The number of buckets is fixed by the first merge.
    """

    def __init__(self, spark: SparkSession, root: str, key: str, buckets: int = 64):
        self.spark, self.root, self.key, self.buckets = spark, root.rstrip("/"), key, buckets

    def _log(self) -> list:
        try:
            return sorted(self.spark.read.schema(_LOG).parquet(f"{self.root}/_log").collect())
        except AnalysisException:
            return []

    def applied_batches(self) -> set[str]:
        return {line["batch_id"] for line in self._log()}

    def _bucket(self, buckets: int) -> Column:
        return F.pmod(F.xxhash64(self.key), F.lit(buckets)).cast("int")

    def read(self, buckets: Iterable[int] | None = None) -> DataFrame | None:
        """The committed rows (of some ``buckets`` only, if given), or None if there are none."""
        latest = {bucket: line["version"] for line in self._log() for bucket in line["buckets"]}
        chosen = latest if buckets is None else latest.keys() & set(buckets)
        paths = [f"{self.root}/data/v={latest[b]}/bucket={b}" for b in sorted(chosen)]
        if not paths:
            return None
        return self.spark.read.option("basePath", f"{self.root}/data").parquet(*paths).drop("v", "bucket")

    def merge(self, changes: DataFrame, fold: Fold, batch_id: str) -> None:
        """Merge ``changes`` unless a batch of this name is in the log.

        ``fold`` gets the stored rows of the touched buckets (None at first)
        and the changes, both with their ``bucket``. It returns these buckets'
        new rows, at least one for each key in the changes, with the rows of a
        bucket in few partitions, as each partition writes its own files.
        """
        log = self._log()
        if batch_id in {line["batch_id"] for line in log}:
            return
        buckets = log[0]["n_buckets"] if log else self.buckets
        version = 1 + (log[-1]["version"] if log else 0)
        bucket = self._bucket(buckets)
        changes = changes.persist()  # used to find the buckets and to change them
        touched = [r[0] for r in changes.select(bucket).distinct().collect()]
        if touched:
            stored = self.read(touched)
            updated = fold(None if stored is None else stored.withColumn("bucket", bucket), changes.withColumn("bucket", bucket))
            updated.write.mode("overwrite").partitionBy("bucket").parquet(f"{self.root}/data/v={version}")
        changes.unpersist()
        line = self.spark.createDataFrame([(version, batch_id, sorted(touched), buckets)], _LOG)
        line.coalesce(1).write.mode("append").parquet(f"{self.root}/_log")


def touched_only(recompute: Callable[[DataFrame, list[str]], DataFrame], key: str, stored_columns: list[str]) -> Fold:
    """A fold that recomputes the touched buckets from their stored columns and the changes.

    ``recompute`` gets rows and the columns that tell their owners apart.
    Sorted into ranges of these, rows are shuffled once: each owner's are
    together for ``recompute`` and each bucket's for writing. Stored rows
    without a key have no owner and stay as they are.
    """
    def fold(previous: DataFrame | None, changes: DataFrame) -> DataFrame:
        owner = ["bucket", key]
        if previous is None:
            return recompute(changes.repartitionByRange(*owner), owner)
        stored = previous.where(F.col(key).isNotNull()).select("bucket", *stored_columns)
        updated = recompute(stored.unionByName(changes).repartitionByRange(*owner), owner)
        ownerless = previous.where(F.col(key).isNull())
        return updated if ownerless.isEmpty() else updated.unionByName(ownerless)

    return fold


def stream_into(table: BucketedTable, changes: DataFrame, prepare: Callable[[DataFrame], DataFrame], fold: Fold,
                checkpoint: str, output_mode: str = "append") -> None:
    """Merge everything that the stream ``changes`` has to offer into ``table``, a micro-batch at a time.

    A batch is named by the stream's checkpoint and its number there, so one
    that is replayed after a failure is merged once. Numbers of another
    checkpoint would mean other rows: that raises a ValueError.
    """
    source = checkpoint.rstrip("/")
    others = {batch.rpartition("#")[0] for batch in table.applied_batches()} - {source}
    if others:
        raise ValueError(f"the table at {table.root} belongs to the checkpoint {min(others)}, not to {source}")
    query = (changes.writeStream.outputMode(output_mode)
             .foreachBatch(lambda batch, number: table.merge(prepare(batch), fold, f"{source}#{number}"))
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def arrivals(spark: SparkSession, path: str, schema, batches: int) -> list[tuple[str, DataFrame]]:
    """The rows of a table in ``batches`` parts, in the order in which its files hold them.

    Large tables can so be merged in steps, and a stopped run goes on with the
    first part that isn't merged yet.
    """
    rows = spark.read.schema(schema).parquet(path)
    placed = rows.select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row"))
    sizes = placed.groupBy("_file").agg((F.max("_row") + 1).alias("_rows"))
    part = F.floor(F.col("_row") * batches / F.col("_rows"))
    numbered = placed.join(sizes, "_file").withColumn("_part", part)
    return [(f"{path}#{k + 1}/{batches}", numbered.where(F.col("_part") == k).select(*rows.columns)) for k in range(batches)]
