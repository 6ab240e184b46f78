"""Even shards of a corpus whose equal texts stay together.

Documents with equal texts form atomic groups. Groups are put in order of
their text's hash and summed into at most 16,384 cells, so what the search
looks at has a fixed size for any corpus. A binary search finds the smallest
capacity with which cutting greedily along that order yields no more than the
wanted number of shards. The cuts then respect that capacity, each as near as
possible to an even share of what is left.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bizlens.sources.tables import fresh_dir, write_table

CELL_BITS = 14
SHARDS = 16


def smallest_capacity(sizes: list[int], shards: int) -> int:
    """The least capacity at which consecutive ``sizes`` fit into ``shards`` runs."""
    ends = [0, *accumulate(sizes)]
    low, high = max(sizes, default=0), ends[-1]
    while low < high:
        middle = (low + high) // 2
        at = 0
        for _ in range(shards):
            at = bisect_right(ends, ends[at] + middle) - 1
        low, high = (low, middle) if at == len(sizes) else (middle + 1, high)
    return low


def contiguous_cuts(sizes: list[int], shards: int) -> list[int]:
    """Where to cut ``sizes`` into ``shards`` runs whose largest sum is as small as possible.

    Returns ``shards - 1`` positions; run k holds the items from cut k-1 up to cut k.
    """
    capacity = smallest_capacity(sizes, shards)
    ends = [0, *accumulate(sizes)]
    earliest = [len(sizes)]  # the first cut from which the rest still fits into the runs that are left
    for _ in range(shards - 1):
        earliest.append(bisect_left(ends, ends[earliest[-1]] - capacity))
    cuts, at = [], 0
    for left in range(shards, 1, -1):
        first, last = max(at, earliest[left - 1]), bisect_right(ends, ends[at] + capacity) - 1
        goal = ends[at] + (ends[-1] - ends[at]) / left
        near = min(max(bisect_left(ends, goal), first), last)
        if near > first and goal - ends[near - 1] < ends[near] - goal:
            near -= 1
        cuts.append(near)
        at = near
    return cuts


def shard_documents(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Assign every document to a shard so that shards hold nearly equal bytes.

    Returns one row per input row: ``doc_id``, ``size`` (bytes of the text plus
    one), ``text_crc32``, ``law`` ('bytes'), ``shard``, ``slot`` (position in
    the shard, without gaps) and ``grown_shard`` (NULL: shards follow from the
    sizes, so adding a shard moves documents). Null and empty texts are one
    group of size 1 a row. Repeated rows get slots of their own. Other columns
    are ignored; a column named like a result doesn't disturb it.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    buckets = max(1, (1 << CELL_BITS) // shards)
    root = fresh_dir(docs.sparkSession, "sharding")
    sized = write_table(docs.select(
        "doc_id", (F.octet_length(text) + 1).cast("bigint").alias("size"), F.crc32(text).alias("text_crc32"),
        F.shiftrightunsigned(F.xxhash64(text), 64 - CELL_BITS).alias("cell"),
        F.pmod(F.xxhash64("doc_id"), F.lit(buckets)).alias("bucket")), f"{root}/sizes")

    cells = sized.groupBy("cell").agg(F.sum("size").alias("size")).orderBy("cell").collect()
    cuts = contiguous_cuts([c["size"] for c in cells], shards)
    first_cells = [cells[c]["cell"] if c < len(cells) else 1 << CELL_BITS for c in cuts]
    starts = F.array(*[F.lit(c).cast("bigint") for c in first_cells]).cast("array<bigint>")
    placed = sized.withColumn("shard", F.size(F.filter(starts, lambda start: start <= F.col("cell"))))

    # rows before a bucket of the shard, then the row's place in its bucket: no task sorts a whole shard
    before = Window.partitionBy("shard").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = placed.groupBy("shard", "bucket").agg(F.count("*").alias("n")).select(
        "shard", "bucket", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    inside = Window.partitionBy("shard", "bucket").orderBy("doc_id", "text_crc32", "size")
    return placed.join(F.broadcast(offsets), ["shard", "bucket"]).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
        (F.col("before") + F.row_number().over(inside) - 1).alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"))


def shard_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole ``documents`` table of ``data_dir`` in 16 shards of nearly equal bytes."""
    return shard_documents(spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet"))
