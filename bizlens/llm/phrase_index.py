"""A distributed positional inverted index, and benchmark contamination found with it.

The index is stored in segments of a few megabytes of text. A segment lists,
for each term, the positions at which it stands in the segment's documents.
Phrases are looked up in all segments at once: the positions of a phrase's
rarest term give the possible starts, and the lists of the other terms, shifted
by their offsets in the phrase and taken from rare to frequent, rule out all
but the exact matches. As segments hold whole documents and have a bounded
size, no term is too frequent for a task.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bizlens.llm.words import BY_LETTERS, Words, words_of
from bizlens.sources.tables import fresh_dir, write_table

WINDOW = 13
#: An item's share of a document's words, as one of so many, from which it is contaminated.
ONE_IN = 20
#: Phrase words that are sent to the executors at a time; more phrases take more passes.
BLOCK_WORDS = 4_000_000

INDEX_SCHEMA = """segment bigint, doc_ids array<{id}>, starts array<int>, n_words array<int>,
                  terms array<bigint>, ends array<int>, positions array<int>"""


@dataclass
class Postings:
    """``positions[ends[i - 1]:ends[i]]`` are the places of ``terms[i]``, both in ascending order.

    Documents follow each other with one place left free, so no phrase runs
    from one into the next.
    """

    terms: np.ndarray
    ends: np.ndarray
    positions: np.ndarray

    @staticmethod
    def of(words: Words, only: np.ndarray | None = None) -> Postings:
        """The postings of some texts, of the sorted terms ``only`` if given."""
        places = np.arange(len(words.hashes)) + np.repeat(np.arange(len(words.bounds) - 1), np.diff(words.bounds))
        hashes = words.hashes
        if only is not None:
            kept = np.flatnonzero(_find(only, hashes) >= 0)
            hashes, places = hashes[kept], places[kept]
        order = np.argsort(hashes, kind="stable")
        terms, counts = np.unique(hashes, return_counts=True)
        return Postings(terms, np.cumsum(counts), places[order])

    def phrase_starts(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(phrase number, place) of every exact match of the rows of ``phrases``."""
        none = np.zeros(0, dtype=np.int64)
        number = np.arange(len(phrases))
        if not len(self.terms) or not len(phrases):
            return none, none
        term = _find(self.terms, phrases.ravel()).reshape(phrases.shape)
        possible = (term >= 0).all(axis=1)
        number, term = number[possible], term[possible]
        if not len(number):
            return none, none
        first = np.concatenate(([0], self.ends[:-1]))
        frequency = (self.ends - first)[term]
        offsets = np.argsort(frequency, axis=1, kind="stable")
        term = np.take_along_axis(term, offsets, axis=1)
        # starts from the rarest term's list
        size = np.take_along_axis(frequency, offsets[:, :1], axis=1).ravel()
        owner = np.repeat(np.arange(len(number)), size)
        inside = np.arange(len(owner)) - np.repeat(np.cumsum(size) - size, size)
        start = self.positions[first[term[owner, 0]] + inside] - offsets[owner, 0]
        stays = start >= 0
        owner, start = owner[stays], start[stays]
        # every list in one sorted array, so that all lists are intersected at once
        keys = np.repeat(np.arange(len(self.terms)), self.ends - first) << 32 | self.positions
        for k in range(1, phrases.shape[1]):
            stays = _find(keys, term[owner, k] << 32 | start + offsets[owner, k]) >= 0
            owner, start = owner[stays], start[stays]
        return number[owner], start

    def near_places(self, terms: np.ndarray, within: int) -> np.ndarray:
        """Places of the rarest of ``terms`` around which all of them stand within ``within`` places, in any order."""
        at = _find(self.terms, np.unique(terms))
        if (at < 0).any() or not len(at):
            return np.zeros(0, dtype=np.int64)
        first = np.concatenate(([0], self.ends[:-1]))
        lists = sorted((self.positions[first[t]:self.ends[t]].astype(np.int64) for t in at), key=len)
        found = np.zeros(len(lists[0]), dtype=bool)
        for back in range(within):  # the window may begin up to within - 1 places before the rarest term
            begin = lists[0] - back
            fits = ~found
            for places in lists[1:]:
                following = np.searchsorted(places, begin)
                fits &= (following < len(places)) & (places[np.minimum(following, len(places) - 1)] < begin + within)
            found |= fits
        return lists[0][found]


def _find(values: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Index of each wanted value in sorted ``values``, or -1."""
    if not len(values):
        return np.full(len(wanted), -1)
    at = np.minimum(np.searchsorted(values, wanted), len(values) - 1)
    return np.where(values[at] == wanted, at, -1)


def index_documents(docs: DataFrame, path: str, terms: np.ndarray | None = None) -> DataFrame:
    """Write the index of ``docs`` (``doc_id``, ``text``) to ``path`` and read it back.

    With ``terms`` (sorted hashes), only their postings are stored.
    """
    spark = docs.sparkSession
    only = spark.sparkContext.broadcast(terms)

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segment = TaskContext.get().partitionId() << 32
        for batch in batches:
            for words in words_of(batch.column(1), BY_LETTERS):
                n = np.diff(words.bounds)
                found = Postings.of(words, only.value)
                row = [batch.column(0).slice(words.first, len(n)), pa.array(words.bounds[:-1] + np.arange(len(n)), pa.int32()),
                       pa.array(n, pa.int32()), pa.array(found.terms.view(np.int64)), pa.array(found.ends, pa.int32()),
                       pa.array(found.positions, pa.int32())]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([segment])] + [pa.ListArray.from_arrays(pa.array([0, len(x)], pa.int32()), x) for x in row],
                    ["segment", "doc_ids", "starts", "n_words", "terms", "ends", "positions"])
                segment += 1

    kind = docs.schema["doc_id"].dataType.simpleString()
    return write_table(docs.select("doc_id", F.col("text").cast("string").alias("text"))
                       .mapInArrow(build, INDEX_SCHEMA.format(id=kind)), path)


def _segments(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, np.ndarray, np.ndarray, Postings]]:
    """(segment, document starts, document lengths, postings) of the rows of an index."""
    for batch in batches:
        numbers = batch.column("segment").to_pylist()
        for i, segment in enumerate(numbers):
            own = {k: batch.column(k)[i].values.to_numpy(zero_copy_only=False)
                   for k in ("starts", "n_words", "terms", "ends", "positions")}
            yield segment, own["starts"], own["n_words"], Postings(
                own["terms"].view(np.uint64), own["ends"].astype(np.int64), own["positions"].astype(np.int64))


@dataclass
class Phrases:
    """Windows of some items' words: matrices of equal width, with the item (a number) of each row."""

    items: list
    windows: list[tuple[np.ndarray, np.ndarray]]
    terms: np.ndarray

    @staticmethod
    def of(items: list, texts: pa.Array, window: int = WINDOW) -> Phrases:
        """Every ``window`` consecutive words of each text; a shorter text that has words is one window."""
        by_width: dict[int, list[tuple[int, np.ndarray]]] = {}
        terms = [np.zeros(0, dtype=np.uint64)]
        for words in words_of(texts, BY_LETTERS):
            terms.append(words.hashes)
            for k, (a, b) in enumerate(zip(words.bounds[:-1], words.bounds[1:])):
                if width := min(window, b - a):
                    rows = np.lib.stride_tricks.sliding_window_view(words.hashes[a:b], width)
                    by_width.setdefault(int(width), []).append((words.first + k, rows))
        return Phrases(items, [(np.concatenate([rows for _, rows in some]),
                                np.repeat([item for item, _ in some], [len(rows) for _, rows in some]))
                               for _, some in sorted(by_width.items())], np.unique(np.concatenate(terms)))


def phrase_blocks(items: DataFrame, window: int = WINDOW) -> Iterator[Phrases]:
    """The windows of ``items`` (``item_id``, ``text``), of a bounded number of words at a time."""
    ids, texts, size, begun = [], [], 0, False
    for row in items.select("item_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")).toLocalIterator():
        ids.append(row["item_id"])
        texts.append(row["text"])
        size += len(row["text"]) // 2 + 1  # a text has no more words than that
        if size >= BLOCK_WORDS:
            yield Phrases.of(ids, pa.array(texts, pa.string()), window)
            ids, texts, size, begun = [], [], 0, True
    if ids or not begun:
        yield Phrases.of(ids, pa.array(texts, pa.string()), window)


def exact_matches(index: DataFrame, phrases: Phrases) -> DataFrame:
    """Where phrases stand in the indexed documents.

    One row per document with a match: ``segment`` and ``place`` (its row of
    the index and number there), ``spans`` (disjoint runs of matched words,
    first and last) and ``items`` (ids of the items with a match, as text).
    """
    shared = index.sparkSession.sparkContext.broadcast(phrases)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        phrases = shared.value
        for segment, starts, n_words, postings in _segments(batches):
            places, items, lengths = [], [], []
            for windows, owners in phrases.windows:
                number, start = postings.phrase_starts(windows)
                places.append(start)
                items.append(owners[number])
                lengths.append(np.full(len(start), windows.shape[1]))
            if not sum(map(len, places)):
                continue
            place, item, length = map(np.concatenate, (places, items, lengths))
            doc = np.searchsorted(starts, place, side="right") - 1
            # documents without words share their start with no match, as a place is left free after each
            covered = np.zeros(int(starts[-1] + n_words[-1]) + 2, dtype=np.int64)
            np.add.at(covered, place, 1)
            np.add.at(covered, place + length, -1)
            hit = np.concatenate(([0], np.cumsum(covered) > 0)).astype(np.int8)
            edge = np.diff(hit)
            first, last = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1) - 1
            owner = np.searchsorted(starts, first, side="right") - 1
            pairs = np.unique(np.stack([doc, item]), axis=1)
            names: dict[int, list] = {}
            for d, i in pairs.T.tolist():
                if phrases.items[i] is not None:
                    names.setdefault(d, []).append(str(phrases.items[i]))
            runs: dict[int, list] = {}
            for d, a, b in zip(owner.tolist(), (first - starts[owner]).tolist(), (last - starts[owner]).tolist()):
                runs.setdefault(d, []).append({"first": a, "last": b})
            docs = sorted(runs)
            yield pa.RecordBatch.from_arrays(
                [pa.array([segment] * len(docs), pa.int64()), pa.array(docs, pa.int32()),
                 pa.array([runs[d] for d in docs], pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32())]))),
                 pa.array([names.get(d, []) for d in docs], pa.list_(pa.string()))],
                ["segment", "place", "spans", "items"])

    return index.mapInArrow(search, "segment bigint, place int, spans array<struct<first: int, last: int>>, items array<string>")


def proximity_matches(index: DataFrame, phrases: Phrases, within: int) -> DataFrame:
    """Documents in which all words of a phrase stand within ``within`` places, in any order.

    Returns ``segment``, ``place`` and ``item`` (id, as text), each once.
    """
    shared = index.sparkSession.sparkContext.broadcast(phrases)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        phrases = shared.value
        for segment, starts, _, postings in _segments(batches):
            found = set()
            for windows, owners in phrases.windows:
                for terms, item in zip(windows, owners):
                    places = postings.near_places(terms, within)
                    docs = np.searchsorted(starts, places, side="right") - 1
                    found |= {(d, str(phrases.items[item])) for d in docs.tolist()}
            docs, items = zip(*sorted(found)) if found else ((), ())
            yield pa.RecordBatch.from_arrays([pa.array([segment] * len(docs), pa.int64()), pa.array(docs, pa.int32()),
                                              pa.array(items, pa.string())], ["segment", "place", "item"])

    return index.mapInArrow(search, "segment bigint, place int, item string")


def contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """How much of each document stands in benchmark items.

    Every 13 consecutive words of an item count, or the whole of a shorter
    one. Returns one row per document: ``doc_id``, ``n_words``, ``n_hit`` (words
    inside a match), ``n_items`` (items with a match), ``items_sha256`` (of
    their ids, sorted as text and joined by commas) and ``contaminated`` (a
    twentieth of its words or more are hit). Words are runs of ASCII letters
    and digits and of other characters beyond ASCII; A-Z count as lower case.
    Null and empty texts have no words and no hits. Items without an id count
    as hits but aren't listed; a repeated item id is listed once. Repeated
    documents each get their row. Other columns are ignored.
    """
    root = fresh_dir(docs.sparkSession, "phrase_index")
    blocks = phrase_blocks(benchmark)
    first, second = next(blocks), next(blocks, None)
    # with a single block, the postings of its own terms are all that can be asked for
    index = index_documents(docs, root, first.terms if second is None else None)
    found = exact_matches(index, first)
    for phrases in chain([second] if second else [], blocks):
        found = found.unionByName(exact_matches(index, phrases))
    merged = found.groupBy("segment", "place").agg(
        F.sort_array(F.flatten(F.collect_list("spans"))).alias("spans"),
        F.sort_array(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"))
    reach = F.aggregate("spans", F.expr("struct(0 AS hit, -1 AS last)"), lambda a, s: F.struct(
        (a["hit"] + F.greatest(s["last"] - F.greatest(s["first"] - 1, a["last"]), F.lit(0))).alias("hit"),
        F.greatest(a["last"], s["last"]).alias("last")))
    every = index.select("segment", F.posexplode(F.arrays_zip("doc_ids", "n_words")).alias("place", "doc"))
    n_hit = F.coalesce(F.col("hits.hit"), F.lit(0)).cast("bigint")
    items = F.coalesce("items", F.expr("CAST(array() AS array<string>)"))
    return every.join(merged.withColumn("hits", reach), ["segment", "place"], "left").select(
        F.col("doc.doc_ids").alias("doc_id"), F.col("doc.n_words").cast("bigint").alias("n_words"), n_hit.alias("n_hit"),
        F.size(items).cast("bigint").alias("n_items"), F.sha2(F.concat_ws(",", items), 256).alias("items_sha256"),
        ((n_hit > 0) & (ONE_IN * n_hit >= F.col("doc.n_words"))).alias("contaminated"))


def find_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contamination of the whole ``documents`` table by the ``benchmark`` table in ``data_dir``."""
    base = data_dir.rstrip("/")
    return contamination(spark.read.parquet(f"{base}/documents.parquet"), spark.read.parquet(f"{base}/benchmark.parquet"))
