"""Token counts from a byte-level BPE tokenizer compiled into finite-state transducers.

One transducer cuts texts into pieces (:mod:`bizlens.llm.split_automaton`).
The other reads a piece byte by byte; each transition is annotated with the
number of tokens by which the encoding grows or shrinks. It is compiled from
the vocabulary as texts need it, and each process keeps what it has compiled.

Its states rest on a property of BPE: the encoding of a text that ends with
token t is the encoding of what stands before t, followed by t, and t can follow
another token if the two together are encoded as just these two. So it is
enough to know, for every place from which a vocabulary entry could still be
under way, how far that entry has come, which token ended there and how many
tokens there have been since.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from bizlens.llm.split_automaton import Pieces, pieces_of

TOKENIZER = "byte_bpe_50k.json"
LIMIT = 1024
#: Compiled states and remembered pieces are dropped and built anew beyond these numbers.
MOST_STATES = 400_000
MOST_PIECES = 1_500_000


def byte_letters() -> dict[str, int]:
    """The characters by which byte-level vocabularies write bytes: printable ones stand for themselves."""
    shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {chr(b): b for b in shown} | {chr(256 + k): b for k, b in enumerate(hidden)}


class CountingTransducer:
    """Counts the tokens of pieces; ``merges`` lists pairs of byte strings, the first merged first."""

    def __init__(self, merges: list[tuple[bytes, bytes]]):
        self._rank = {pair: k for k, pair in enumerate(merges)}
        tokens = [bytes([b]) for b in range(256)] + [a + b for a, b in merges]
        self._tokens = list(dict.fromkeys(tokens))
        self._child: dict[int, int] = {}
        self._entry = [-1]
        for number, token in enumerate(self._tokens):
            node = 0
            for byte in token:
                node = self._child.setdefault(node << 8 | byte, len(self._entry))
                if node == len(self._entry):
                    self._entry.append(-1)
            self._entry[node] = number
        self._follows: dict[tuple[int, int], bool] = {}
        self._reset()

    def _reset(self) -> None:
        self._numbers: dict[tuple, int] = {}
        self._states: list[tuple] = []
        self._steps: dict[int, tuple[int, int]] = {}
        self._number(((0, -1, 0),))

    def _number(self, state: tuple) -> int:
        number = self._numbers.setdefault(state, len(self._states))
        if number == len(self._states):
            self._states.append(state)
        return number

    def _encoded(self, text: bytes) -> list[bytes]:
        parts = [text[k:k + 1] for k in range(len(text))]
        while len(parts) > 1:
            best = min(zip(parts, parts[1:]), key=lambda pair: self._rank.get(pair, len(self._rank)))
            if best not in self._rank:
                break
            merged, k = [], 0
            while k < len(parts):
                if tuple(parts[k:k + 2]) == best:
                    merged.append(parts[k] + parts[k + 1])
                    k += 2
                else:
                    merged.append(parts[k])
                    k += 1
            parts = merged
        return parts

    def _can_follow(self, last: int, token: int) -> bool:
        known = self._follows.get((last, token))
        if known is None:
            pair = [self._tokens[token]] if last < 0 else [self._tokens[last], self._tokens[token]]
            known = self._follows[last, token] = self._encoded(b"".join(pair)) == pair
        return known

    def _compile(self, number: int, byte: int) -> tuple[int, int]:
        """Add the transition from a state for a byte: (next state, tokens gained)."""
        under_way, ended, gained = [], -1, 0
        for node, last, since in self._states[number]:
            node = self._child.get(node << 8 | byte, 0)
            if node:
                under_way.append((node, last, since))
                token = self._entry[node]
                if ended < 0 <= token and self._can_follow(last, token):
                    ended, gained = token, 1 - since
        state = tuple((node, last, since + gained) for node, last, since in under_way) + ((0, ended, 0),)
        step = self._steps[number << 8 | byte] = self._number(state), gained
        return step

    def count(self, piece: bytes) -> int:
        """Number of tokens of a piece."""
        if len(self._states) > MOST_STATES:
            self._reset()
        steps, state, total = self._steps, 0, 0
        for byte in piece:
            state, gained = steps.get(state << 8 | byte) or self._compile(state, byte)
            total += gained
        return total


class TokenCounter:
    """Token counts of whole texts by a tokenizer file of the ``tokenizers`` library."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        with open(path, encoding="utf-8") as file:
            described = json.load(file)
        letters = byte_letters()
        read = lambda text: bytes(letters[c] for c in text)
        pairs = [pair.split(" ") if isinstance(pair, str) else pair for pair in described["model"]["merges"]]
        self.transducer = CountingTransducer([(read(a), read(b)) for a, b in pairs])
        self.special = tuple(t["content"] for t in described["added_tokens"])
        self.library = Tokenizer.from_file(path)
        self._known: dict[int, int] = {}

    def _piece_counts(self, pieces: Pieces) -> np.ndarray:
        hashes, first, which = np.unique(pieces.hashes, return_index=True, return_inverse=True)
        if len(self._known) > MOST_PIECES:
            self._known = {}
        known, raw = self._known, pieces.data.tobytes()
        counts = np.empty(len(hashes), dtype=np.int64)
        for k, (value, a, b) in enumerate(zip(hashes.tolist(), pieces.starts[first].tolist(), pieces.ends[first].tolist())):
            n = known.get(value)
            if n is None:
                n = known[value] = self.transducer.count(raw[a:b])
            counts[k] = n
        return counts[which]

    def counts(self, texts: pa.Array) -> np.ndarray:
        out = np.zeros(len(texts), dtype=np.int64)
        for pieces in pieces_of(texts, self.special):
            sums = np.concatenate(([0], np.cumsum(self._piece_counts(pieces))))
            n = sums[pieces.bounds[1:]] - sums[pieces.bounds[:-1]]
            for k in np.flatnonzero(~pieces.plain):
                n[k] = len(self.library.encode(texts[pieces.first + int(k)].as_py(), add_special_tokens=False).ids)
            out[pieces.first:pieces.first + len(n)] = n
        return out


_COUNTERS: dict[str, TokenCounter] = {}


def token_count(text: Column | str, tokenizer: str) -> Column:
    """Number of tokens of a text; ``tokenizer`` is the file's path, the same on all machines. Null counts as empty."""

    @F.arrow_udf(LongType())
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        from bizlens.llm import token_counts

        known = token_counts._COUNTERS
        if tokenizer not in known:
            known[tokenizer] = token_counts.TokenCounter(tokenizer)
        for texts in batches:
            yield pa.array(known[tokenizer].counts(texts))

    return count(text)


def count_tokens(docs: DataFrame, tokenizer: str, limit: int = LIMIT) -> DataFrame:
    """Token counts of all documents.

    Returns one row per input row: ``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens``
    and ``over_limit`` (more tokens than ``limit``). Null texts are empty and
    have no tokens. Other columns are ignored.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return docs.select("doc_id", F.octet_length(text).cast("bigint").alias("n_bytes"),
                       token_count(text, tokenizer).alias("n_tokens")).withColumn("over_limit", F.col("n_tokens") > limit)


def count_corpus_tokens(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Token counts of the ``documents`` table in ``data_dir``.

    ``tokenizers`` is the folder of tokenizer files, by default the one that TOKENIZER_DIR names.
    """
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    return count_tokens(spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet"), os.path.join(folder, TOKENIZER))
