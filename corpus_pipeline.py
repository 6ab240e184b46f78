"""Preparing a text corpus for training, from raw documents to packed sequences.

Each stage takes the documents that its predecessor kept and returns those to
go on with; the last returns the packed sequences' pieces.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bizlens.llm import near_duplicates, packing, phrase_index, quality, surrogates
from bizlens.sources.tables import fresh_dir, write_table


def reject_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents judged low in quality or toxic."""
    labels = spark.read.parquet(f"{sf_dir.rstrip('/')}/labels.parquet")
    return quality.judged(docs, labels).where("kept").select("doc.*")


def numbered(docs: DataFrame) -> DataFrame:
    """Write every row as the struct ``doc`` with a ``row`` number of its own, as ids may be null or repeated."""
    return write_table(docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("doc")),
                       fresh_dir(docs.sparkSession, "numbered"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each group of near copies, the one with the smallest doc_id."""
    rows = numbered(docs)
    groups = near_duplicates.near_duplicates(rows.select(F.col("row").alias("doc_id"), "doc.text"))
    copies = groups.where("NOT kept").select("component_id").distinct()
    members = (groups.join(copies, "component_id", "left_semi").select(F.col("doc_id").alias("row"), "component_id")
               .join(rows.select("row", "doc.doc_id"), "row"))
    members = write_table(members, fresh_dir(spark, "copies"))
    first = members.groupBy("component_id").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row"))["row"].alias("row"))
    dropped = members.select("row").join(first, "row", "left_anti")
    return rows.join(dropped, "row", "left_anti").select("doc.*")


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that repeat benchmark items."""
    benchmark = spark.read.parquet(f"{sf_dir.rstrip('/')}/benchmark.parquet")
    rows = numbered(docs)
    found = phrase_index.contamination(rows.select(F.col("row").alias("doc_id"), "doc.text"), benchmark)
    dirty = found.where("contaminated").select(F.col("doc_id").alias("row"))
    return rows.join(dirty, "row", "left_anti").select("doc.*")


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data and secrets by surrogates; ``n_chars`` follows the new text."""
    replaced = surrogates.with_surrogates(docs)
    new = {"text": F.col("text"), "n_chars": F.char_length("text").cast("bigint")}
    return replaced.select(*[new[c].alias(c) if c in new else F.col("doc")[c].alias(c) for c in docs.columns])


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into training sequences."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER))


STAGES = [
    ("quality classifier", reject_low_quality),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("personal data", hide_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``sf_dir``, writing each result for the next stage."""
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    root = fresh_dir(spark, "corpus_pipeline")
    for number, (_, stage) in enumerate(STAGES):
        docs = write_table(stage(spark, docs, sf_dir), f"{root}/{number}")
    return docs
