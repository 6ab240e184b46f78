"""Fill-in-the-middle training texts: a text cut in three, with its middle moved to the end.

A text consists of units (lines, unless told otherwise). Their number bounds
two cut points, which a keyed hash of the document's id draws, so every run
cuts a document in the same places. The cut itself is one match of a pattern
made for the row: possessive groups with counted quantifiers take as many
units as the prefix and the middle have, and the rest is the suffix. The
replacement of that match puts the three parts in their new order. Possessive
groups never go back over what they took, so long texts need neither a deep
stack nor more than linear time.

Everything is a column expression on one row: there is no shuffle and no Python.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: A line with its line feed, or the last line without one.
LINE = r"[^\n]*\n|[^\n]+"
#: What stands before the prefix, the suffix and the middle.
MARKS = ("<P>", "<S>", "<M>")
PLAIN, PREFIX_FIRST, SUFFIX_FIRST = "plain", "psm", "spm"


def _draw(number: int, seed: int) -> Column:
    """The ``number``-th 32-bit value (from 0) that ``seed`` and the document's id give."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    return F.conv(F.substring(digest, 8 * number + 1, 8), 16, 10).cast("bigint")


def _any_mark(marks: tuple[str, str, str]) -> str:
    return "|".join(map(re.escape, marks))


def fill_in_middle(docs: DataFrame, *, seed: int = 7, moved_percent: int = 100, suffix_first_percent: int = 50,
                   unit: str = LINE, marks: tuple[str, str, str] = MARKS) -> DataFrame:
    """Rearrange ``moved_percent`` of the documents (``doc_id``, ``text``) for infilling.

    Returns one row per input row: ``doc_id``, ``n`` (units of the text),
    ``form``, ``output`` (the new text) and the parts ``prefix``, ``middle``
    and ``suffix``. The form is ``psm`` (prefix, suffix, middle), ``spm``
    (suffix, prefix, middle) or ``plain``: the text as it was, with NULL parts.
    Empty and null texts stay plain and have the output ``""``, and so do texts
    that contain one of ``marks``, as they couldn't be told apart again. Rows
    without a doc_id are all cut by the same draws; repeated rows give equal
    results. Other columns are ignored. ``unit`` is a regular expression whose
    matches, one after another, make up any text.
    """
    text, n = F.col("text"), F.col("n")
    found = docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    found = found.withColumn("n", F.regexp_count("text", F.lit(unit)).cast("bigint"))
    cuts = [_draw(k, seed) % (n + 1) for k in range(2)]
    plain = (text == "") | text.rlike(_any_mark(marks)) | (_draw(2, seed) % 100 >= moved_percent)
    found = found.select(
        "doc_id", "text", "n", F.least(*cuts).alias("a"), F.greatest(*cuts).alias("b"),
        F.when(plain, PLAIN).when(_draw(3, seed) % 100 < suffix_first_percent, SUFFIX_FIRST).otherwise(PREFIX_FIRST).alias("form"))
    pattern = F.format_string(rf"(?s)\A((?:{unit.replace('%', '%%')}){{%d}}+)((?:{unit.replace('%', '%%')}){{%d}}+)(.*)\z",
                              F.col("a"), F.col("b") - F.col("a"))
    p, s, m = (re.sub(r"([\\$])", r"\\\1", mark) for mark in marks)
    order = F.when(F.col("form") == SUFFIX_FIRST, f"{s}$3{p}$1{m}$2").otherwise(f"{p}$1{s}$3{m}$2")
    moved = found.select("doc_id", "n", "form", F.when(F.col("form") == PLAIN, text)
                         .otherwise(F.regexp_replace(text, pattern, order)).alias("output"))
    return _with_parts(moved, marks)


def _with_parts(moved: DataFrame, marks: tuple[str, str, str]) -> DataFrame:
    """Add the parts of each ``output``, read from the output and its ``form`` alone."""
    parts = F.when(F.col("form") != PLAIN, F.split("output", _any_mark(marks)))
    second, third = F.col("_parts")[1], F.col("_parts")[2]
    first_suffix = F.col("form") == SUFFIX_FIRST
    return moved.withColumn("_parts", parts).select(
        "doc_id", "n", "form", "output", F.when(first_suffix, third).otherwise(second).alias("prefix"),
        F.col("_parts")[3].alias("middle"), F.when(first_suffix, second).otherwise(third).alias("suffix"))


def original_text() -> Column:
    """The text before it was rearranged, from the columns of :func:`fill_in_middle`."""
    return F.when(F.col("form") == PLAIN, F.col("output")).otherwise(F.concat("prefix", "middle", "suffix"))


def infill_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rearrange the whole ``documents`` table; texts are returned as lengths and digests."""
    docs = spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet")
    return fill_in_middle(docs).select(
        "doc_id", "n", "form", F.char_length("prefix").cast("bigint").alias("prefix_chars"),
        F.char_length("middle").cast("bigint").alias("middle_chars"), F.sha2("output", 256).alias("output_sha256"),
        F.sha2(original_text(), 256).alias("restored_sha256"))
