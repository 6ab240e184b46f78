"""Collocations: the phrases of two or three words that each language holds together best.

The search grows phrases word by word, best first, and stops when no phrase
that it hasn't counted can still enter a language's list:

1. Words are counted, then the pairs of neighbours that are both frequent, as a
   phrase is never more frequent than its parts.
2. A phrase that begins with a pair occurs at most as often as the pair. Cut
   after its first word, it can therefore score at most pair / first word, and
   likewise, cut before its last word, at most last pair / last word. These two
   bounds cost nothing, as both counts are known.
3. Each language starts with a threshold that enough pairs reach. Only phrases
   whose bounds reach it are counted, and those that could displace a pair
   above it. If too few phrases survive, the threshold falls and the search
   goes on for these languages alone, down to zero if need be.

Which words and pairs to look at is told to all tasks by a bitmap of fixed
size. Where two share a place in it, more is counted than needed and nothing is
lost. Words are told apart by 64-bit hashes of language and word.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bizlens.llm.words import BASE, BLOCK_BYTES, ByteHasher, mixed, text_bytes
from bizlens.sources.tables import fresh_dir, write_table

TOP, LEAST_COUNT, COVERED_PERCENT = 2000, 10, 50
#: A score of this many millionths means that the parts never occur apart.
SCALE = 1_000_000
#: The bitmap has 2**25 bytes of eight flags each.
PLACE_BITS = 25
#: A task hands counts on when it holds this many different ones.
HELD = 1_000_000

FREQUENT, STARTS, ENDS, SETTLES = 1, 2, 4, 8

_BREAK = re.compile(rb"[.,;:!?\x0A-\x0D]")
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_IS_BREAK = np.array([bool(_BREAK.match(bytes([b]))) for b in range(256)])
_IS_WORD = ~_IS_BREAK
_IS_WORD[[9, 32]] = False


def _blocks(data: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[int, int]]:
    """Byte ranges of about a block each, which end between texts or after a mark that parts phrases."""
    first, end = int(bounds[0]), int(bounds[-1])
    while first < end:
        goal = first + BLOCK_BYTES
        last = end
        if goal < end:
            last = int(bounds[np.searchsorted(bounds, goal)])
            mark = _BREAK.search(data, goal, last)
            last = mark.end() if mark else last
        yield first, last
        first = last


def words_in_pieces(texts: pa.Array, langs: pa.Array) -> Iterator[tuple]:
    """For each block of texts: its bytes, each word's hash, start, end and text, and whether the next word
    follows in the same piece of text."""
    data, bounds = text_bytes(texts)
    names, edges = text_bytes(langs)
    of_lang = ByteHasher(names).ranges(edges[:-1], edges[1:])
    for first, last in _blocks(data, bounds):
        block = _LOWER[data[first:last]]
        inside = np.zeros(len(block) + 2, dtype=bool)
        inside[1:-1] = _IS_WORD[block]
        cut = np.zeros(len(block) + 1, dtype=bool)
        cut[bounds[np.searchsorted(bounds, first):np.searchsorted(bounds, last, side="right")] - first] = True
        starts = np.flatnonzero(inside[1:] & (~inside[:-1] | cut))
        ends = np.flatnonzero(inside[:-1] & (~inside[1:] | cut))
        text = np.searchsorted(bounds, starts + first, side="right") - 1
        piece = np.cumsum(_IS_BREAK[block], dtype=np.int32)[starts]
        follows = (text[1:] == text[:-1]) & (piece[1:] == piece[:-1])
        hashes = mixed(ByteHasher(block).ranges(starts, ends) * np.uint64(BASE) + of_lang[text])
        yield block, hashes, starts, ends, text, follows


def pair_keys(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return mixed(first * np.uint64(BASE) + second)


def _summed(columns: list[np.ndarray]) -> list[np.ndarray]:
    """Rows with equal values in the first column as one row, with their last column added up."""
    order = np.argsort(columns[0], kind="stable")
    keys = columns[0][order]
    edge = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
    return [*(c[order[edge]] for c in columns[:-1]), np.add.reduceat(columns[-1][order], edge)]


def _tallied(parts: Iterator[list[np.ndarray]], names: list[str]) -> Iterator[pa.RecordBatch]:
    """Counts of many small parts, added up while they fit in memory."""
    def out(columns):
        return pa.RecordBatch.from_arrays([pa.array(c.view(np.int64) if c.dtype == np.uint64 else c) for c in columns], names)

    held, size, summed = [], 0, 0
    for columns in parts:
        if not len(columns[0]):
            continue
        held.append(_summed(columns))
        size += len(held[-1][0])
        if size > 2 * max(summed, HELD // 4):
            held = [_summed([np.concatenate(c) for c in zip(*held)])]
            size = summed = len(held[0][0])
            if size > HELD:
                yield out(held[0])
                held, size, summed = [], 0, 0
    if held:
        yield out(_summed([np.concatenate(c) for c in zip(*held)]))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (lang, word, hash, n), and for each language one without word and hash that counts all its words."""
    for batch in batches:
        langs, totals = batch.column(0), np.zeros(batch.num_rows, dtype=np.int64)
        for block, hashes, starts, ends, text, _ in words_in_pieces(batch.column(1), langs):
            if not len(hashes):
                continue
            totals += np.bincount(text, minlength=len(totals))
            keys, at, n = _summed([hashes, np.arange(len(hashes)), np.ones(len(hashes), dtype=np.int64)])
            held = block.tobytes()
            words = [held[a:b] for a, b in zip(starts[at].tolist(), ends[at].tolist())]
            yield pa.RecordBatch.from_arrays([langs.take(pa.array(text[at])), pa.array(words, pa.binary()).cast(pa.string()),
                                              pa.array(keys.view(np.int64)), pa.array(n)], ["lang", "word", "hash", "n"])
        yield pa.RecordBatch.from_arrays([langs, pa.nulls(len(langs), pa.string()), pa.nulls(len(langs), pa.int64()),
                                          pa.array(totals)], ["lang", "word", "hash", "n"])


def _flags(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    return bitmap[(hashes >> np.uint64(64 - PLACE_BITS)).astype(np.int64)]


def _count_pairs(bitmap) -> Callable:
    """Counts of neighbours that are both frequent: (pair, first, second, n)."""
    def parts(batches):
        for batch in batches:
            for _, hashes, _, _, _, follows in words_in_pieces(batch.column(1), batch.column(0)):
                frequent = _flags(bitmap.value, hashes) != 0
                at = np.flatnonzero(follows & frequent[1:] & frequent[:-1])
                yield [pair_keys(hashes[at], hashes[at + 1]), hashes[at], hashes[at + 1], np.ones(len(at), dtype=np.int64)]

    return lambda batches: _tallied(parts(batches), ["pair", "first", "second", "n"])


def _count_triples(bitmap) -> Callable:
    """Counts of three words in a row, given as two pairs, that may reach the threshold or displace a pair above it."""
    def parts(batches):
        for batch in batches:
            for _, hashes, _, _, _, follows in words_in_pieces(batch.column(1), batch.column(0)):
                pairs = pair_keys(hashes[:-1], hashes[1:])
                flags = np.where(follows, _flags(bitmap.value, pairs), 0)
                left, right = flags[:-1], flags[1:]
                wanted = ((left & STARTS != 0) & (right & ENDS != 0)) | ((left | right) & SETTLES != 0)
                at = np.flatnonzero(wanted & (left & right & FREQUENT != 0))
                yield [pair_keys(pairs[at], pairs[at + 1]), pairs[at], pairs[at + 1], np.ones(len(at), dtype=np.int64)]

    return lambda batches: _tallied(parts(batches), ["triple", "left", "right", "n"])


def _bitmap(marks: DataFrame):
    """Broadcast the ``flags`` of all ``hash`` values as a bitmap; its size doesn't depend on their number."""
    place = F.shiftrightunsigned("hash", 64 - PLACE_BITS)
    shifted = F.call_function("shiftleft", F.col("flags").cast("bigint"), (place % 8 * 8).cast("int"))
    rows = marks.groupBy((place / 8).cast("int").alias("at")).agg(F.bit_or(shifted).alias("bits")).toArrow()
    bits = np.zeros(1 << (PLACE_BITS - 3), dtype="<i8")
    bits[rows["at"].to_numpy()] = rows["bits"].to_numpy()
    return marks.sparkSession.sparkContext.broadcast(bits.view(np.uint8))


def _score(n: Column | str, left: Column | str, right: Column | str) -> Column:
    """``n * n / (left * right)`` in whole millionths, rounded down, without loss for counts of up to 15 digits."""
    n, left, right = (F.col(c).cast("decimal(15,0)") if isinstance(c, str) else c.cast("decimal(15,0)") for c in (n, left, right))
    return F.call_function("div", n * n * F.lit(SCALE).cast("decimal(7,0)"), left * right)


def _thresholds(pairs: DataFrame, wanted: int) -> DataFrame:
    """For each language the score that ``wanted`` of its pairs reach, or 0 if it has fewer."""
    down = Window.partitionBy("lang").orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, 0)
    reached = pairs.groupBy("lang", "score").agg(F.count("*").alias("n")).withColumn("n", F.sum("n").over(down))
    return reached.groupBy("lang").agg(
        F.coalesce(F.max(F.when(F.col("n") >= wanted, F.col("score"))), F.lit(0)).alias("threshold"))


def _phrases_above(docs: DataFrame, pairs: DataFrame, thresholds: DataFrame, least_count: int,
                   covered_percent: int, root: str) -> DataFrame:
    """All phrases that reach their language's threshold and aren't covered by a longer one."""
    n, t = F.col("n"), F.col("threshold")
    known = pairs.join(thresholds, "lang")
    flags = (F.lit(FREQUENT) + F.when(_score("n", "n", "first_n") >= t, STARTS).otherwise(0)
             + F.when(_score("n", "n", "second_n") >= t, ENDS).otherwise(0) + F.when(F.col("score") >= t, SETTLES).otherwise(0))
    bitmap = _bitmap(known.select(F.col("pair").alias("hash"), flags.alias("flags")))
    triples = write_table(docs.mapInArrow(_count_triples(bitmap), "triple bigint, left bigint, right bigint, n bigint")
                          .groupBy("left", "right").agg(F.sum("n").alias("a")).where(F.col("a") >= least_count), f"{root}/triples")
    bitmap.unpersist()

    covering = (triples.select(F.col("left").alias("pair"), "a").union(triples.select("right", "a"))
                .groupBy("pair").agg(F.max("a").alias("longer")))
    two = (known.where(F.col("score") >= t).join(covering, "pair", "left")
           .where(F.col("longer").isNull() | (100 * F.col("longer") < covered_percent * n))
           .select("lang", "first", "second", F.lit(None).cast("bigint").alias("third"), n.alias("a"),
                   F.col("first_n").alias("l"), F.col("second_n").alias("r"), "score"))
    left = known.select(F.col("pair").alias("left"), "lang", "threshold", "first", "first_n", F.col("n").alias("left_n"))
    right = known.select(F.col("pair").alias("right"), "first", "second", F.col("second_n").alias("third_n"), F.col("n").alias("right_n"))
    cuts = [F.struct(_score("a", l, r).alias("score"), F.lit(k).alias("k"), F.col(l).alias("l"), F.col(r).alias("r"))
            for k, (l, r) in enumerate([("first_n", "right_n"), ("left_n", "third_n")], 1)]
    three = (triples.join(left, "left").join(right.withColumnsRenamed({"first": "middle", "second": "third"}), "right")
             .withColumn("cut", F.least(*cuts)).where(F.col("cut.score") >= t)
             .select("lang", "first", F.col("middle").alias("second"), "third", "a", "cut.l", "cut.r", "cut.score"))
    return write_table(two.union(three), f"{root}/phrases")


def collocations(docs: DataFrame, *, top: int = TOP, least_count: int = LEAST_COUNT,
                 covered_percent: int = COVERED_PERCENT) -> DataFrame:
    """The ``top`` phrases of two or three words for each ``lang`` of ``docs`` (``lang``, ``text``).

    Upper-case A-Z counts as lower case. Texts fall into pieces at ``.,;:!?``
    and line ends, and pieces into words at spaces and tabs; phrases lie within
    a piece. A phrase that occurs ``a`` times, at least ``least_count``, is cut
    into a first part that occurs ``l`` times and a rest that occurs ``r``
    times. Its score is a*a / (l*r) in whole millionths, for the cut where that
    is lowest (the first of equals). A phrase is left out if a longer one of at
    least ``least_count`` occurrences contains it and has at least
    ``covered_percent`` of its occurrences.

    Returns ``lang``, ``rank`` (from 1; by score, then ``a``, both falling, then
    phrase), ``phrase``, ``a``, ``l``, ``r``, ``n`` (all words of the language)
    and ``score``. A null ``lang`` is ``und``. Null and empty texts have no
    words; repeated rows count each time. Other columns are ignored.
    """
    spark = docs.sparkSession
    root = fresh_dir(spark, "collocations")
    docs = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"),
                       F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    counted = write_table(docs.mapInArrow(_count_words, "lang string, word string, hash bigint, n bigint")
                          .groupBy("lang", "word", "hash").agg(F.sum("n").alias("n"))
                          .where(F.col("word").isNull() | (F.col("n") >= least_count)), f"{root}/words")
    words = counted.where("word IS NOT NULL")
    bitmap = _bitmap(words.select("hash", F.lit(FREQUENT).alias("flags")))
    pairs = (docs.mapInArrow(_count_pairs(bitmap), "pair bigint, first bigint, second bigint, n bigint")
             .groupBy("pair", "first", "second").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count))
    pairs = (pairs.join(words.select(F.col("hash").alias("first"), "lang", F.col("n").alias("first_n")), "first")
             .join(words.select(F.col("hash").alias("second"), F.col("n").alias("second_n")), "second")
             .withColumn("score", _score("n", "first_n", "second_n")))
    pairs = write_table(pairs, f"{root}/pairs")
    bitmap.unpersist()

    found, open_langs, wanted, turn = None, None, 2 * top, 0
    while True:
        thresholds = _thresholds(pairs, wanted)
        if open_langs is not None:
            thresholds = thresholds.join(open_langs, "lang", "left_semi")
        thresholds = write_table(thresholds, f"{root}/{turn}/thresholds")
        phrases = _phrases_above(docs, pairs, thresholds, least_count, covered_percent, f"{root}/{turn}")
        numbers = phrases.groupBy("lang").agg(F.count("*").alias("found"))
        state = write_table(thresholds.join(numbers, "lang", "left").withColumn(
            "settled", (F.col("threshold") == 0) | (F.coalesce("found", F.lit(0)) >= top)), f"{root}/{turn}/state")
        settled = phrases.join(state.where("settled"), "lang", "left_semi")
        found = settled if found is None else found.union(settled)
        open_langs = state.where("NOT settled").select("lang")
        if open_langs.isEmpty():
            break
        wanted, turn = 8 * wanted, turn + 1
    return _ranked(found, words, top).join(
        counted.where("word IS NULL").select("lang", "n"), "lang").select(
        "lang", "rank", "phrase", "a", "l", "r", "n", "score")


def _ranked(phrases: DataFrame, words: DataFrame, top: int) -> DataFrame:
    """The first ``top`` phrases of each language, spelled out. Parts of a language are cut to ``top`` first."""
    for column in ("first", "second", "third"):
        phrases = phrases.join(words.select(F.col("hash").alias(column), F.col("word").alias(f"{column}_word")), column,
                               "left" if column == "third" else "inner")
    phrases = phrases.select("*", F.concat_ws(" ", "first_word", "second_word", "third_word").alias("phrase"),
                             F.pmod(F.xxhash64("first", "second", "third"), F.lit(64)).alias("part"))
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    for keys in (["lang", "part"], ["lang"]):
        phrases = phrases.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order)).cast("bigint")) \
            .where(F.col("rank") <= top)
    return phrases


def mine_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """The best phrases of each language in the whole ``documents`` table of ``data_dir``."""
    return collocations(spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet"))
