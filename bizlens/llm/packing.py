"""Packing tokenized documents into training sequences of a fixed length.

Documents are packed in blocks of several thousand, each within one task. A
document's full windows are sequences of their own. For what is left of each,
combinations of two or three lengths that fill a window exactly are
enumerated, and non-negative least squares finds how often to use each so that
together they use up the block's length histogram. The repeat counts are
rounded and dealt out. The few documents that remain fill windows one after
another and are cut where a window is full, so at most one sequence of a block
has padding.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bizlens.llm.memory import kept_between_tasks
from bizlens.llm.split_automaton import pieces_of

TOKENIZER = "byte_bpe_50k.json"
WINDOW = 2048
#: Ends every document.
END_ID = 1
#: A block is packed when it has so many tokens; only a single document can hold more.
BLOCK_TOKENS = 12_000_000
#: In combinations of three, the shortest length is a multiple of this, which keeps their number small.
STEP = 16
ROUNDS = 150
#: Encodings of pieces are dropped and made anew beyond this number.
MOST_PIECES = 1_000_000


class CachedEncoder:
    """Token ids of whole texts, encoding each distinct piece of text once."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark's tasks use the cores
        from tokenizers import Tokenizer

        self.library = Tokenizer.from_file(path)
        self.special = tuple(t.content for t in self.library.get_added_tokens_decoder().values())
        self._known: dict[int, bytes] = {}

    def _ids(self, texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, dtype="<u4").tobytes() for e in self.library.encode_batch_fast(texts, add_special_tokens=False)]

    def encode(self, texts: pa.Array) -> Iterator[bytes]:
        """Each text's ids, as little-endian 32-bit numbers."""
        for pieces in pieces_of(texts, self.special):
            hashes, first, which = np.unique(pieces.hashes, return_index=True, return_inverse=True)
            if len(self._known) > MOST_PIECES:
                self._known = {}
            hashes = hashes.tolist()
            new = [k for k, value in enumerate(hashes) if value not in self._known]
            if new:
                raw, at = pieces.data.tobytes(), first[new]
                # pieces of texts that aren't plain may be cut inside a character; they aren't used
                texts_of_new = [raw[a:b].decode("utf-8", "replace") for a, b in zip(pieces.starts[at].tolist(), pieces.ends[at].tolist())]
                self._known.update(zip([hashes[k] for k in new], self._ids(texts_of_new)))
            encoded = [self._known[value] for value in hashes]
            sizes = np.concatenate(([0], np.cumsum(np.fromiter(map(len, encoded), np.int64, len(encoded))[which])))
            ids = b"".join(map(encoded.__getitem__, which.tolist()))
            ends = sizes[pieces.bounds].tolist()
            for k, plain in enumerate(pieces.plain.tolist()):
                yield ids[ends[k]:ends[k + 1]] if plain else self._ids([texts[pieces.first + k].as_py()])[0]


def combinations(present: np.ndarray, window: int = WINDOW) -> np.ndarray:
    """Rows of two or three of the ``present`` lengths that add up to ``window``; 0 fills rows of two."""
    has = np.zeros(window + 1, dtype=bool)
    has[present] = True
    small = present[present <= window // 2]
    rows = [np.stack([np.zeros_like(small), small, window - small], axis=1)]
    for a in present[(present % STEP == 0) & (present <= window // 3)]:
        b = present[(present >= a) & (present <= (window - a) // 2)]
        rows.append(np.stack([np.full_like(b, a), b, window - a - b], axis=1))
    rows = np.concatenate(rows)
    return rows[has[rows[:, 2]]]


def repeat_counts(rows: np.ndarray, histogram: np.ndarray) -> np.ndarray:
    """Non-negative least squares: how often to use each combination so that together they match the histogram.

    Accelerated projected gradient steps; a row's gradient is the sum of what
    is missing at its lengths.
    """
    goal = histogram.astype(np.float64)
    goal[0] = 0

    def used(x: np.ndarray) -> np.ndarray:
        out = np.bincount(rows.ravel(), np.repeat(x, 3), len(goal))
        out[0] = 0
        return out

    x = np.ones(len(rows))
    norm = 1.0
    for _ in range(12):  # the largest eigenvalue limits the step
        x = used(x)[rows].sum(axis=1)
        norm = np.linalg.norm(x)
        x /= norm
    x = ahead = np.zeros(len(rows))
    speed = 1.0
    for _ in range(ROUNDS):
        after = np.maximum(0, ahead + (goal - used(ahead))[rows].sum(axis=1) / (1.05 * norm))
        faster = (1 + np.sqrt(1 + 4 * speed * speed)) / 2
        ahead = after + (speed - 1) / faster * (after - x)
        x, speed = after, faster
    return x


def pack_lengths(lengths: np.ndarray, window: int = WINDOW) -> tuple[np.ndarray, ...]:
    """Place documents of the given token counts: arrays of (document, start, length, sequence, offset).

    Every token lies in exactly one piece, and sequences are filled without gaps.
    """
    whole = lengths // window
    doc = np.repeat(np.arange(len(lengths)), whole)
    sequences = len(doc)
    start = (np.arange(sequences) - np.repeat(np.cumsum(whole) - whole, whole)) * window
    parts = [(doc, start, np.full(sequences, window), np.arange(sequences), np.zeros(sequences, dtype=np.int64))]

    rest = lengths - whole * window
    order = np.argsort(rest, kind="stable")
    histogram = np.bincount(rest, minlength=window + 1)
    first = np.cumsum(histogram) - histogram
    taken = np.zeros_like(histogram)
    taken[0] = histogram[0]
    rows = combinations(np.flatnonzero(histogram[1:]) + 1, window)
    if len(rows):
        repeats = repeat_counts(rows, histogram)
        for k in np.argsort(-repeats, kind="stable"):
            if repeats[k] < 0.05:
                break
            own, times = np.unique(rows[k][rows[k] > 0], return_counts=True)
            n = min(max(1, round(repeats[k])), *((histogram[own] - taken[own]) // times))
            if not n:
                continue
            offset = 0
            for length in rows[k][rows[k] > 0]:
                at = first[length] + taken[length]
                parts.append((order[at:at + n], whole[order[at:at + n]] * window, np.full(n, length),
                              sequences + np.arange(n), np.full(n, offset)))
                taken[length] += n
                offset += length
            sequences += n

    left = order[np.arange(len(order)) - first[rest[order]] >= taken[rest[order]]][::-1]
    ends = np.cumsum(rest[left])
    begins = ends - rest[left]
    cut = (begins // window + 1) * window
    head = np.minimum(ends, cut) - begins
    parts.append((left, whole[left] * window, head, sequences + begins // window, begins % window))
    over = np.flatnonzero(ends > cut)
    parts.append((left[over], whole[left[over]] * window + head[over], (ends - cut)[over],
                  sequences + cut[over] // window, np.zeros(len(over), dtype=np.int64)))
    return tuple(np.concatenate(column) for column in zip(*parts))


def pack_documents(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Tokenize and pack all documents into sequences of at most 2048 tokens.

    ``tokenizer`` is the path of a tokenizer file, the same on all machines.
    Returns one row per piece: ``doc_id``, ``start`` (the document's tokens
    before it), ``length``, ``ids`` (little-endian 32-bit numbers),
    ``doc_tokens``, ``sequence_id`` and ``offset`` (place in the sequence). Every
    document ends with the id 1, so null and empty texts are one token.
    Repeated rows are packed each. Other columns are ignored.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        end = np.array([END_ID], dtype="<u4").tobytes()
        base = TaskContext.get().partitionId() << 40
        ids: list = []
        texts: list[bytes] = []
        size = 0

        def packed() -> Iterator[pa.RecordBatch]:
            nonlocal base, ids, texts, size
            lengths = np.array([len(t) // 4 for t in texts])
            doc, start, length, sequence, offset = pack_lengths(lengths)
            own = pa.array(ids, kind)
            for a in range(0, len(doc), 4096):
                some = slice(a, a + 4096)
                yield pa.RecordBatch.from_arrays(
                    [own.take(pa.array(doc[some])), pa.array(start[some]), pa.array(length[some]),
                     pa.array([texts[d][4 * s:4 * (s + n)] for d, s, n in zip(doc[some].tolist(), start[some].tolist(), length[some].tolist())], pa.binary()),
                     pa.array(lengths[doc[some]]), pa.array(base + sequence[some]), pa.array(offset[some])],
                    ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])
            base += int(sequence.max()) + 1
            ids, texts, size = [], [], 0

        kind = None
        with kept_between_tasks(tokenizer, lambda: CachedEncoder(tokenizer)) as encoder:
            for batch in batches:
                kind = batch.column(0).type
                for name, text in zip(batch.column(0).to_pylist(), encoder.encode(batch.column(1))):
                    ids.append(name)
                    texts.append(text + end)
                    size += len(text) // 4 + 1
                    if size >= BLOCK_TOKENS:
                        yield from packed()
            if ids:
                yield from packed()

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")).mapInArrow(
        pack, f"doc_id {id_type}, start bigint, length bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint")


def pack_corpus(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Where every token of the ``documents`` table in ``data_dir`` goes, with a checksum of each piece's ids.

    ``tokenizers`` is the folder of tokenizer files, by default the one that TOKENIZER_DIR names.
    """
    path = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], TOKENIZER)
    packed = pack_documents(spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet"), path)
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
