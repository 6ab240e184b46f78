"""Near-duplicate documents by MinHash sketches, banding and exact verification.

1. Every text becomes its set of distinct five-word shingles. Texts with equal
   sets are one class from here on, so exact copies cost nothing further.
2. Each class gets a "fast similarity sketch": in round after round all
   shingles are hashed into the coordinates, and only coordinates still empty
   take part in the next round. After as many rounds as coordinates, each
   further round fills one coordinate with the set's smallest hash, so none
   stays empty, and the share of equal coordinates is as concentrated around
   the Jaccard similarity as with independent hash functions.
3. Classes that agree on all coordinates of a band are candidates. A pair at
   the threshold itself is missed with a chance of (1 - 0.75**4)**32, 5 in a
   million.
4. Groups of candidates are compared on their full shingle sets. A large group
   is cut into blocks and every pair of blocks is a task of its own, which
   returns a spanning forest of the confirmed links and never the pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bizlens.llm.components import connected_components
from bizlens.llm.memory import give_back_memory
from bizlens.llm.words import BASE, Words, mixed, shingles_of, words_of
from bizlens.sources.tables import fresh_dir, write_table

COORDINATES = 128
BAND_ROWS = 4
SHINGLE_WORDS = 5
MIN_PERCENT = 75
#: A block of a candidate group holds about this many documents and shingles at most.
BLOCK_DOCUMENTS = 1500
BLOCK_SHINGLES = 1_500_000

#: Rows of a group's matrices that are worked on at a time.
STRIP = 256

_EMPTY = np.uint64(2**64 - 1)


def distinct_shingles(words: Words, size: int = SHINGLE_WORDS) -> Words:
    """The sorted set of shingle hashes of each text."""
    found = shingles_of(words, size)
    sets = [np.unique(found.hashes[a:b]) for a, b in zip(found.bounds[:-1], found.bounds[1:])]
    bounds = np.concatenate(([0], np.cumsum([len(s) for s in sets], dtype=np.int64)))
    return Words(words.first, np.concatenate(sets) if sets else found.hashes, bounds)


def similarity_sketch(sets: Words, coordinates: int = COORDINATES) -> np.ndarray:
    """A row of ``coordinates`` values for each set; rows of empty sets are all ones."""
    n = len(sets.bounds) - 1
    owner = np.repeat(np.arange(n), np.diff(sets.bounds))
    sketch = np.full(n * coordinates, _EMPTY)
    items, owners = sets.hashes, owner
    for turn in range(2 * coordinates):
        hashed = mixed(items + np.uint64((turn + 1) * BASE % 2**64))
        if turn < coordinates:
            at = owners * coordinates + (hashed % np.uint64(coordinates)).astype(np.int64)
        else:
            at = owners * coordinates + (turn - coordinates)
        free = sketch[at] == _EMPTY
        np.minimum.at(sketch, at[free], hashed[free] >> np.uint64(1))
        open_sets = (sketch.reshape(n, coordinates) == _EMPTY).any(axis=1)
        more = open_sets[owners]
        items, owners = items[more], owners[more]
        if not len(items):
            break
    return sketch.reshape(n, coordinates)


def band_keys(sketch: np.ndarray, rows: int = BAND_ROWS) -> np.ndarray:
    """One 64-bit key for each band of ``rows`` coordinates; keys of different bands differ."""
    bands = sketch.shape[1] // rows
    keys = np.tile(np.arange(bands, dtype=np.uint64), (len(sketch), 1))
    for k in range(rows):
        keys = mixed(keys * np.uint64(BASE) + sketch[:, k * bands:(k + 1) * bands])
    return keys


def _set_keys(sets: Words) -> list[bytes | None]:
    """128 bits that equal sets share, whatever the order of their shingles; None for empty sets."""
    full = np.flatnonzero(np.diff(sets.bounds))
    out: list[bytes | None] = [None] * (len(sets.bounds) - 1)
    if len(full):
        sums = [np.add.reduceat(mixed(sets.hashes ^ np.uint64(salt)), sets.bounds[full]) for salt in (0x5BD1E995, 0x27D4EB2F)]
        for i, a, b in zip(full, *sums):
            out[i] = int(a).to_bytes(8, "big") + int(b).to_bytes(8, "big")
    return out


def _sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for words in words_of(batch.column(1)):
            sets = distinct_shingles(words)
            keys = band_keys(similarity_sketch(sets)).view(np.int64)
            sizes = np.diff(sets.bounds)
            edges = np.arange(0, keys.size + 1, keys.shape[1], dtype=np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(words.first, len(sizes)), pa.array(sizes, pa.int64()),
                 pa.array(_set_keys(sets), pa.binary()), pa.ListArray.from_arrays(edges, keys.ravel())],
                ["doc_id", "n_shingles", "set_key", "bands"])
    give_back_memory()


def confirmed_roots(sets: Words, ids: np.ndarray, min_percent: int = MIN_PERCENT) -> np.ndarray:
    """For each set, the smallest id that it reaches over links of at least
    ``min_percent`` Jaccard similarity, found on the full sets."""
    n, sizes = len(ids), np.diff(sets.bounds)
    owner = np.repeat(np.arange(n), sizes)
    order = np.argsort(sets.hashes, kind="stable")
    values, owner = sets.hashes[order], owner[order]
    edge = np.flatnonzero(np.concatenate(([True], values[1:] != values[:-1], [True])))
    spread = np.diff(edge)
    common = np.zeros((n, n), dtype=np.float32)
    # whatever else has a value for each pair exists for a strip of rows at a time
    strips = [slice(a, a + STRIP) for a in range(0, n, STRIP)]
    often = spread > 32
    # shingles that many sets share: one product of indicator matrices counts them for all pairs
    wide = np.flatnonzero(often)
    for first in range(0, len(wide), 1024):
        some = wide[first:first + 1024]
        column = np.repeat(np.arange(len(some)), spread[some])
        rows = np.concatenate([owner[edge[c]:edge[c + 1]] for c in some])
        has = np.zeros((n, len(some)), dtype=np.float32)
        has[rows, column] = 1
        for strip in strips:
            common[strip] += has[strip] @ has.T
    # the rest: neighbours at distance 1, 2, ... in the list of each shingle's owners
    rare = np.repeat(~often & (spread > 1), spread)
    values, owner = values[rare], owner[rare]
    for gap in range(1, 32):
        same = np.flatnonzero(values[gap:] == values[:-gap])
        if not len(same):
            break
        a, b = owner[same], owner[same + gap]
        np.add.at(common, (a, b), 1)
        np.add.at(common, (b, a), 1)
    linked = np.zeros((n, n), dtype=bool)
    for strip in strips:
        union = sizes[strip, None] + sizes[None, :] - common[strip]
        linked[strip] = 100 * common[strip].astype(np.float64) >= min_percent * union
    del common
    np.fill_diagonal(linked, True)
    rank = np.empty(n, dtype=np.int64)
    by_id = np.argsort(ids, kind="stable")
    rank[by_id] = np.arange(n)
    while True:
        lower = np.concatenate([np.where(linked[strip], rank[None, :], n).min(axis=1) for strip in strips])
        if (lower == rank).all():
            return ids[by_id][rank]
        rank = lower


def _link_group(table: pa.Table) -> pa.Table:
    """Confirmed links (id, smaller id) within each cell of a group of (cell, id, text) rows."""
    table = table.sort_by([("cell", "ascending"), ("id", "ascending")]).combine_chunks()
    cells, ids = table["cell"].to_numpy(), table["id"].to_numpy()
    parts = [distinct_shingles(w) for w in words_of(table["text"])]
    hashes = np.concatenate([p.hashes for p in parts])
    bounds = np.concatenate(([0], np.cumsum(np.concatenate([np.diff(p.bounds) for p in parts]))))
    edges = np.flatnonzero(np.concatenate(([True], cells[1:] != cells[:-1], [True])))
    a, b = [], []
    for first, last in zip(edges[:-1], edges[1:]):
        own = Words(0, hashes[bounds[first]:bounds[last]], bounds[first:last + 1] - bounds[first])
        roots = confirmed_roots(own, ids[first:last])
        moved = roots != ids[first:last]
        a.append(ids[first:last][moved])
        b.append(roots[moved])
    del parts, hashes, own, table
    give_back_memory()
    return pa.table({"a": np.concatenate(a), "b": np.concatenate(b)})


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Group documents (``doc_id`` bigint, ``text`` string) whose shingle sets are 75% alike.

    Returns one row per document: ``doc_id``, ``n_shingles`` (size of its set),
    ``component_id`` (the smallest doc_id reachable over links, itself
    included) and ``kept`` (it is that document). Texts that are null or have
    no words have an empty set and no links. A text with fewer than five words
    is one shingle. Rows without a doc_id are linked with nothing, have no
    component and are kept. Rows that repeat a doc_id count as one document
    and share its component. Other columns are ignored.
    """
    spark = docs.sparkSession
    root = fresh_dir(spark, "near_duplicates")
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    sketches = write_table(docs.mapInArrow(
        _sketch_batches, "doc_id bigint, n_shingles bigint, set_key binary, bands array<bigint>"), f"{root}/sketches")
    classes = write_table(
        sketches.where("set_key IS NOT NULL AND doc_id IS NOT NULL").groupBy("set_key").agg(
            F.min("doc_id").alias("id"), F.first("n_shingles").alias("size"), F.first("bands").alias("bands")),
        f"{root}/classes")

    banded = classes.select("id", F.explode("bands").alias("band"))
    hubs = banded.groupBy("band").agg(F.min("id").alias("hub"), F.max("id").alias("last")).where("hub < last")
    candidates = connected_components(
        banded.join(hubs.select("band", "hub"), "band").where("id != hub").select(F.col("id").alias("a"), F.col("hub").alias("b")))

    links = _confirmed_links(docs, classes, candidates)
    components = connected_components(links)
    return (sketches.select("doc_id", "n_shingles", "set_key")
            .join(classes.select("set_key", F.col("id").alias("node")), "set_key", "left")
            .join(components, "node", "left")
            .select("doc_id", "n_shingles",
                    F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "node", "doc_id")).alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))


def _confirmed_links(docs: DataFrame, classes: DataFrame, candidates: DataFrame) -> DataFrame:
    """Links between candidates of one group, confirmed on the texts' full shingle sets."""
    members = candidates.join(classes.groupBy("id").agg(F.max("size").alias("size")),
                              F.col("node") == F.col("id")).select("id", "component", "size")
    groups = members.groupBy("component").agg(F.ceil(F.greatest(
        F.count("*") / BLOCK_DOCUMENTS, F.sum("size") / BLOCK_SHINGLES)).alias("blocks"))
    total = members.agg(F.count("*"), F.sum("size")).first()
    tasks = 1 + max(total[0] // BLOCK_DOCUMENTS, (total[1] or 0) // BLOCK_SHINGLES)
    own, other = F.pmod(F.xxhash64("id"), F.col("blocks")), F.col("other")
    cell = F.xxhash64("component", F.least(own, other), F.greatest(own, other))
    placed = (members.join(groups, "component")
              .withColumn("other", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1)))
              .select("id", cell.alias("cell"),
                      F.when(F.col("blocks") == 1, F.pmod("cell", F.lit(tasks))).otherwise(F.col("cell")).alias("task")))
    return (docs.join(placed, docs["doc_id"] == placed["id"]).select("task", "cell", "id", "text")
            .groupBy("task").applyInArrow(_link_group, "a bigint, b bigint"))


def deduplicate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of the whole ``documents`` table in ``data_dir``."""
    return near_duplicates(spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet"))
