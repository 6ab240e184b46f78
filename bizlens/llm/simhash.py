"""Near-duplicate documents by SimHash fingerprints and their segments' bit counts.

1. Every text gets a 64-bit fingerprint: a bit is 1 if more than half of the
   text's shingle hashes have it. Equal fingerprints are one class from here on.
2. A fingerprint is cut into 32 segments of two bits, and the numbers of ones
   in them are its place in a grid. Two fingerprints differ in at least as many
   bits as their places are steps apart (their Manhattan distance), so near
   fingerprints have near places.
3. If two places are at most three steps apart, at most one of these steps lies
   in the first or in the second half of the segments. So each half has a grid
   of its own, in which a fingerprint visits its own cell and the cells one step
   up, and meets the residents of these cells.
4. Those who meet are compared by their whole places first and then bit by bit.

Counts are written in unary (0, 1, 2 as bits 00, 01, 11), so that a cell is half
a 64-bit number, a step up sets one bit, and the distance of two places is the
number of bits in which they differ. Distinct fingerprints that meet by chance
number about one for every 2**18 of all: every test is a few bit operations
inside the join, and only confirmed links leave it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bizlens.llm.components import connected_components
from bizlens.sources.tables import fresh_dir, write_table

SHINGLE_WORDS = 3
SEED = 42
#: Most bits in which linked fingerprints differ. The grids above are made for this number.
MAX_BITS = 3
#: Bytes of a text, or shingles, handled at a time.
PIECE = 1 << 20

#: A-Z become a-z, and white space becomes spaces.
_PLAIN = bytes(32 if b in b"\t\n\v\f\r" else b + 32 if 65 <= b <= 90 else b for b in range(256))
#: The lower bit of each segment.
_LOW = 0x5555555555555555


def _runs_of_words(text: bytes, overlap: int) -> Iterator[list[bytes]]:
    """The words of a text in runs, each beginning with the last ``overlap`` words of the run before."""
    text = text.translate(_PLAIN)
    start, last = 0, []
    while start < len(text):
        end = text.find(b" ", start + PIECE)
        end = len(text) if end < 0 else end
        words = last + text[start:end].split()
        yield words
        start, last = end, words[-overlap:] if overlap else []


def fingerprint(text: str | None, size: int = SHINGLE_WORDS) -> int:
    """The 64 majority bits of the text's shingle hashes; 0 for a text without words."""
    ones, total, short = np.zeros(64, dtype=np.int64), 0, []
    for words in _runs_of_words((text or "").encode(), size - 1):
        short = words if len(words) < size else []
        hashes = np.array([xxhash.xxh64_intdigest(b" ".join(words[k:k + size]), SEED)
                           for k in range(len(words) - size + 1)], dtype=">u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
        total += len(hashes)
    if not total and short:
        return xxhash.xxh64_intdigest(b" ".join(short), SEED)
    return int.from_bytes(np.packbits(2 * ones > total).tobytes(), "big")


def _fingerprint_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = np.array([fingerprint(text.as_py()) for text in batch.column(1)], dtype=np.uint64)
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))], ["doc_id", "fingerprint"])


def place(fingerprint: Column) -> Column:
    """The numbers of ones in the two-bit segments of a fingerprint, each in unary."""
    upper = F.shiftrightunsigned(fingerprint, 1)
    both, any_ = fingerprint.bitwiseAND(upper), fingerprint.bitwiseOR(upper)
    return F.shiftleft(both.bitwiseAND(F.lit(_LOW)), 1).bitwiseOR(any_.bitwiseAND(F.lit(_LOW)))


def _differing(a: str, b: str) -> Column:
    return F.bit_count(F.col(a).bitwiseXOR(F.col(b)))


def near_fingerprints(classes: DataFrame) -> DataFrame:
    """Pairs (``a``, ``b``) of ids from ``classes`` (``id`` and a distinct ``fingerprint``) at most three bits apart.

    A pair may come twice, as both halves can bring it together.
    """
    halves = F.explode(F.array(F.lit(0xFFFFFFFF), F.lit(-0x100000000)))
    residents = (classes.select("id", "fingerprint", place(F.col("fingerprint")).alias("place"), halves.alias("half"))
                 .withColumn("cell", F.col("place").bitwiseAND(F.col("half"))))
    # the bits that one more 1 in a segment would set: the lower one if it is unset, else the upper one
    free = F.bitwise_not("cell").bitwiseAND(F.shiftleft(F.col("cell").bitwiseAND(F.lit(_LOW)), 1).bitwiseOR(F.lit(_LOW)))
    visitors = (residents.withColumn("free", free.bitwiseAND(F.col("half")))
                .withColumn("bit", F.explode(F.sequence(F.lit(-1), F.lit(63))))
                .withColumn("step", F.when(F.col("bit") < 0, F.lit(0).cast("bigint"))
                            .otherwise(F.call_function("shiftleft", F.lit(1).cast("bigint"), F.col("bit"))))
                .where("bit < 0 OR (free & step) != 0")
                .select(F.col("id").alias("other"), F.col("fingerprint").alias("other_fingerprint"),
                        F.col("place").alias("other_place"), "half", F.col("cell").bitwiseOR(F.col("step")).alias("cell"),
                        (F.col("bit") < 0).alias("at_home")))
    near = ((~F.col("at_home") | (F.col("other") < F.col("id"))) & (_differing("place", "other_place") <= MAX_BITS)
            & (_differing("fingerprint", "other_fingerprint") <= MAX_BITS))
    return residents.join(visitors, ["half", "cell"]).where(near).select(F.col("id").alias("a"), F.col("other").alias("b"))


def simhash_groups(docs: DataFrame) -> DataFrame:
    """Group documents (``doc_id`` bigint, ``text`` string) whose fingerprints differ in three bits or fewer.

    Returns one row per input row: ``doc_id``, ``fingerprint`` (16 hexadecimal
    digits) and ``component_id``, the smallest doc_id reachable over links,
    itself included. Null texts and texts without words have the fingerprint
    zero, which is linked like any other. A text with fewer than three words is
    one shingle; repeated shingles count each time. Rows without a doc_id have
    a fingerprint but no links and no component. Rows that repeat a doc_id with
    different texts link whatever either text is near. Other columns are ignored.
    """
    root = fresh_dir(docs.sparkSession, "simhash")
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    marked = write_table(docs.mapInArrow(_fingerprint_batches, "doc_id bigint, fingerprint bigint"), f"{root}/fingerprints")
    known = marked.where("doc_id IS NOT NULL")
    classes = write_table(known.groupBy("fingerprint").agg(F.min("doc_id").alias("id")), f"{root}/classes")
    # one id may stand for several fingerprints if its rows have different texts
    repeated = known.groupBy("doc_id").agg(F.min("fingerprint").alias("x"), F.max("fingerprint").alias("y")).where("x < y")
    same_id = (known.join(repeated, "doc_id", "left_semi").join(classes, "fingerprint")
               .select(F.col("doc_id").alias("a"), F.col("id").alias("b")))
    components = connected_components(near_fingerprints(classes.select("id", "fingerprint")).union(same_id))
    labels = (classes.join(components, F.col("id") == F.col("node"), "left")
              .select("fingerprint", F.coalesce("component", "id").alias("component")))
    return marked.join(labels, "fingerprint", "left").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.when(F.col("doc_id").isNotNull(), F.col("component")).alias("component_id"))


def group_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of the whole ``documents`` table in ``data_dir``."""
    return simhash_groups(spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet"))
