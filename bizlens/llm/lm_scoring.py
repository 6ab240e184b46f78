"""Scoring texts with a log-bilinear neural language model.

The model predicts a token from the two before it. It adds the vectors of
both, each weighted by its distance, and compares the sum with a vector for
every outcome. The vocabulary grows with the training texts, so the outcomes
form two levels. The most frequent ones and branches of rarer ones compete
first; then the words of the chosen branch do. The product of the two
softmaxes is the token's probability, for a cost that grows with the square
root of the vocabulary. Words outside the vocabulary share one outcome, split
among them by their counts, so that all probabilities together are 1.

Learning uses noise-contrastive estimation: the model learns to tell real
tokens from ones drawn from the word frequencies, which needs no sum over the
outcomes. Training is data-parallel and takes several rounds, each over its
own share of the documents, so that every text is learnt once. In a round, all
tasks begin with the same vectors; those that a task changed are then averaged
with the other tasks' by their numbers of tokens.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from copy import copy
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bizlens.llm.words import Words, words_of
from bizlens.sources.tables import fresh_dir, write_table

#: The vocabulary has so many words for each unit of the cube root of the training tokens:
#: 4,800 words for 3.4 million tokens, 800,000 (160 MB of vectors) for 16 trillion.
GROWTH = 32
#: Words whose counts every executor holds (4 MB), or the vocabulary if it is larger; counts of others are joined.
KNOWN_COUNTS = 1 << 18
#: Rarer words are told apart in the context by their endings, in so many groups.
ENDINGS = 256
#: Outcomes that compete on the first level by themselves; rarer ones do so in branches.
SINGLE = 256
DIMENSIONS = 24
NOISE = 64
BATCH = 4096
RATE = 0.08
ROUNDS = 2

#: Outcomes: the end of a text, any word outside the vocabulary, then the vocabulary.
END, RARE = 0, 1
#: Stands for the end of a text among the word hashes.
END_HASH = np.uint64(0x454E44)


@dataclass
class Vocabulary:
    """Hashes of the most frequent tokens in ascending order, with their counts and outcomes."""

    hashes: np.ndarray
    counts: np.ndarray
    outcomes: np.ndarray

    @staticmethod
    def of(hashes: np.ndarray, counts: np.ndarray, size: int) -> Vocabulary:
        """From tokens in order of falling counts; the first ``size`` words have outcomes of their own."""
        words = hashes != END_HASH
        outcomes = np.where(words, RARE, END)
        best = np.flatnonzero(words)[:size]
        outcomes[best] = RARE + 1 + np.arange(len(best))
        order = np.argsort(hashes)
        return Vocabulary(hashes[order], counts[order], outcomes[order])

    @property
    def start(self) -> int:
        """The context before a text, numbered after the last outcome."""
        return max(int(self.outcomes.max(initial=0)), RARE) + 1

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Index of each hash, or -1."""
        if not len(self.hashes):
            return np.full(len(hashes), -1)
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return np.where(self.hashes[at] == hashes, at, -1)


class LogBilinear:
    """The model's vectors, all in one ``table``; ``frequency`` holds each outcome's share of the training tokens.

    The table's rows are the contexts (outcomes, the start of a text, endings),
    the two distances' weights, and the competitors: single outcomes and
    branches on the first level, then the words of every branch. The last
    column holds the competitors' biases.
    """

    def __init__(self, frequency: np.ndarray):
        outcomes = len(frequency)
        self.start = outcomes
        self.contexts = outcomes + 1 + ENDINGS
        self.single = min(SINGLE, outcomes)
        deep = frequency[self.single:]
        self.width = max(1, math.isqrt(len(deep)))
        first = np.arange(0, len(deep), self.width)
        branches = np.add.reduceat(deep, first) if len(deep) else deep
        self.top = self.single + len(branches)
        # each group's shares sum to 1, so a group's noise lies between two whole numbers of their running sum
        self.share = np.concatenate([frequency[:self.single], branches,
                                     deep / np.repeat(branches, self.width)[:len(deep)]])
        self.chance = np.cumsum(self.share)
        self.expected = np.log(NOISE * self.share).astype(np.float32)
        self.competitors = self.contexts + 2
        random = np.random.default_rng(7)
        self.table = (random.standard_normal((self.competitors + len(self.share), DIMENSIONS + 1)) * 0.1).astype(np.float32)
        self.table[self.contexts:self.competitors] = 1
        self.table[:self.competitors, -1] = 0
        self.table[self.competitors:, -1] = np.log(self.share)

    def group(self, number: int) -> tuple[int, int]:
        """First and last competitor (exclusive) of the first level (0) or of a branch (from 1)."""
        if not number:
            return 0, self.top
        first = self.top + (number - 1) * self.width
        return first, min(first + self.width, len(self.share))

    def levels(self, outcome: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[tuple[int, np.ndarray]]]:
        """Each outcome's competitors on both levels, and for each branch that occurs the places of its outcomes."""
        branch = (outcome - self.single) // self.width
        above = np.where(outcome < self.single, outcome, self.single + branch)
        deep = np.flatnonzero(outcome >= self.single)
        deep = deep[np.argsort(branch[deep], kind="stable")]
        numbers, first = np.unique(branch[deep], return_index=True)
        runs = np.split(deep, first[1:]) if len(deep) else []
        return above, self.top + outcome - self.single, list(zip((numbers + 1).tolist(), runs))

    def predicted(self, near: np.ndarray, far: np.ndarray) -> np.ndarray:
        """The vectors expected after each context, with a one that takes in the bias."""
        weights = self.table[self.contexts:self.competitors]
        out = self.table.take(near, axis=0) * weights[0] + self.table.take(far, axis=0) * weights[1]
        out[:, -1] = 1
        return out

    def train(self, near: np.ndarray, far: np.ndarray, outcome: np.ndarray, squares: np.ndarray,
              random: np.random.Generator) -> None:
        """One pass over the tokens, first on the first level, then in each branch."""
        above, below, branches = self.levels(outcome)
        for number, places in [(0, random.permutation(len(outcome)))] + branches:
            row = below if number else above
            for a in range(0, len(places), BATCH):
                part = places[a:a + BATCH]
                self._learn(near[part], far[part], row[part], number, squares, random)

    def _learn(self, near: np.ndarray, far: np.ndarray, row: np.ndarray, number: int, squares: np.ndarray,
               random: np.random.Generator) -> None:
        """An AdaGrad step of noise-contrastive estimation within one group.

        The tokens of a batch share their noise, which makes it a matrix product.
        """
        first, last = self.group(number)
        noise = np.clip(np.searchsorted(self.chance, number + random.random(NOISE)), first, last - 1)
        weights = self.table[self.contexts:self.competitors]
        c1, c2 = self.table.take(near, axis=0), self.table.take(far, axis=0)
        h = c1 * weights[0] + c2 * weights[1]
        h[:, -1] = 1
        t, q = (self.table.take(self.competitors + x, axis=0) for x in (row, noise))
        real = np.einsum("ij,ij->i", h, t) - self.expected[row]
        fake = h @ q.T - self.expected[noise]
        up, down = _logistic(-real), _logistic(fake)
        dh = up[:, None] * t - down @ q
        dh[:, -1] = 0
        rows, step = _summed(
            np.concatenate([near, far, [self.contexts, self.contexts + 1], self.competitors + row, self.competitors + noise]),
            np.concatenate([dh * weights[0], dh * weights[1], [(dh * c1).sum(0), (dh * c2).sum(0)],
                            up[:, None] * h, -(down.T @ h)]))
        step /= BATCH
        squares[rows] += step * step
        self.table[rows] += RATE * step / np.sqrt(squares[rows] + 1e-10)

    def _log_sums(self, near: np.ndarray, far: np.ndarray, number: int) -> np.ndarray:
        """Log of the softmax's sum over a group for each context."""
        first, last = self.group(number)
        rivals = self.table[self.competitors + first:self.competitors + last].T
        out = np.empty(len(near), np.float32)
        for a in range(0, len(near), BATCH):
            scores = self.predicted(near[a:a + BATCH], far[a:a + BATCH]) @ rivals
            top = scores.max(axis=1)
            out[a:a + BATCH] = top + np.log(np.exp(scores - top[:, None]).sum(axis=1))
        return out

    def _scores(self, near: np.ndarray, far: np.ndarray, row: np.ndarray) -> np.ndarray:
        out = np.empty(len(near), np.float64)
        for a in range(0, len(near), 1 << 16):
            part = slice(a, a + (1 << 16))
            out[part] = np.einsum("ij,ij->i", self.predicted(near[part], far[part]), self.table[self.competitors + row[part]])
        return out

    def log_probabilities(self, near: np.ndarray, far: np.ndarray, outcome: np.ndarray) -> np.ndarray:
        """Natural log of each outcome's probability; on the first level, contexts that recur are summed over once."""
        contexts, which = np.unique(near * self.contexts + far, return_inverse=True)
        above, below, branches = self.levels(outcome)
        out = self._scores(near, far, above) - self._log_sums(*np.divmod(contexts, self.contexts), 0)[which]
        for number, places in branches:
            x1, x2 = near[places], far[places]
            out[places] += self._scores(x1, x2, below[places]) - self._log_sums(x1, x2, number)
        return out


def _logistic(x: np.ndarray) -> np.ndarray:
    """1 / (1 + exp(-x)), in place."""
    x *= 0.5
    np.tanh(x, out=x)
    x += 1
    x *= 0.5
    return x


def _summed(rows: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct row numbers and the sum of ``values`` for each."""
    order = np.argsort(rows, kind="stable")
    rows = rows[order]
    first = np.flatnonzero(np.concatenate(([True], rows[1:] != rows[:-1])))
    return rows[first], np.add.reduceat(values.take(order, axis=0), first, axis=0)


def with_ends(words: Words) -> Words:
    """The same texts with an end token after the last word of each."""
    at = words.bounds[1:]
    return Words(words.first, np.insert(words.hashes, at, END_HASH), words.bounds + np.arange(len(words.bounds)),
                 np.insert(words.tails, at, 0))


def model_input(words: Words, found: np.ndarray, vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each token, the contexts one and two places before it and its outcome."""
    outcome = np.full(len(found), RARE)
    outcome[found >= 0] = vocabulary.outcomes[found[found >= 0]]
    start = vocabulary.start
    endings = start + 1 + (words.tails.astype(np.int64) * 40503 >> 6) % ENDINGS
    own = np.where(outcome == RARE, endings, outcome)
    near = np.concatenate(([start], own[:-1]))
    starts = words.bounds[:-1]
    near[starts] = start
    far = np.concatenate(([start], near[:-1]))
    far[starts] = start
    return near, far, outcome


def _count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for words in words_of(batch.column(0)):
            tokens, counts = np.unique(with_ends(words).hashes, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(tokens.view(np.int64)), pa.array(counts, pa.int64())], ["token", "n"])


def _learn(docs: DataFrame, vocabulary: Vocabulary, frequency: np.ndarray) -> LogBilinear:
    """Train on all documents, a share in each round, which starts from the average of the last one."""
    model = LogBilinear(frequency)
    columns = [f"v{k}" for k in range(model.table.shape[1])]
    for number in range(ROUNDS):
        shared = docs.sparkSession.sparkContext.broadcast((vocabulary, model))
        texts = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(ROUNDS)) == number).select("text")
        averages = [(F.sum(c) / F.sum("tokens")).cast("float").alias(c) for c in columns]
        rows = (texts.mapInArrow(_train_batches(shared, number, columns),
                                 ", ".join(["place int", "tokens bigint"] + [f"{c} double" for c in columns]))
                .groupBy("place").agg(*averages).toPandas())
        model.table[rows["place"].to_numpy()] = rows[columns].to_numpy(np.float32)
        shared.destroy()
    return model


def _train_batches(shared, number: int, columns: list[str]):
    """Trains on a task's texts and returns the vectors that have changed, times the task's tokens."""

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, start = shared.value
        model = copy(start)
        model.table = start.table.copy()
        squares, random, tokens = np.zeros_like(model.table), np.random.default_rng(11 + number), 0
        for batch in batches:
            for words in words_of(batch.column(0)):
                words = with_ends(words)
                near, far, outcome = model_input(words, vocabulary.find(words.hashes), vocabulary)
                model.train(near, far, outcome, squares, random)
                tokens += len(outcome)
        changed = np.flatnonzero(squares.any(axis=1)).astype(np.int32)
        for a in range(0, len(changed), 1 << 14):
            places = changed[a:a + (1 << 14)]
            vectors = model.table[places].astype(np.float64) * tokens
            yield pa.RecordBatch.from_arrays(
                [pa.array(places), pa.array(np.full(len(places), tokens)), *map(pa.array, vectors.T)], ["place", "tokens", *columns])

    return train


def _score_batches(shared, total: int, distinct: int, rare_mass: float):
    """Scores each text; words without a known count are listed for a join."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, model = shared.value
        row = TaskContext.get().partitionId() << 40
        known_logs = np.log10(vocabulary.counts + 1.0)
        for batch in batches:
            for words in words_of(batch.column(1)):
                words = with_ends(words)
                found = vocabulary.find(words.hashes)
                near, far, outcome = model_input(words, found, vocabulary)
                known = found >= 0
                count_log = np.where(known, known_logs[found], 0) if len(known_logs) else np.zeros(len(found))
                neural = model.log_probabilities(near, far, outcome) / np.log(10)
                neural += np.where(outcome == RARE, count_log - np.log10(rare_mass), 0)
                sums = [np.add.reduceat(x, words.bounds[:-1]) for x in (known.astype(np.int64), count_log, neural)]
                n = np.diff(words.bounds)
                missing = words.hashes[~known].view(np.int64)
                edges = np.concatenate(([0], np.cumsum(~known)))[words.bounds].astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row + np.arange(len(n))), batch.column(0).slice(words.first, len(n)), pa.array(n),
                     pa.array(sums[0]), pa.array(sums[1] - n * np.log10(total + distinct + 1.0)), pa.array(sums[2]),
                     pa.ListArray.from_arrays(edges, missing)],
                    ["row", "doc_id", "n_tokens", "n_known", "base_score", "score", "missing"])
                row += len(n)

    return score


def held_out_rows(doc_id: Column | str = "doc_id") -> Column:
    """A fixed seventh of the documents, which the model doesn't learn from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 7 == 2, F.lit(False))


def score_documents(docs: DataFrame) -> DataFrame:
    """Train on all but a seventh of the documents and score every text.

    Returns one row per input row: ``doc_id``, ``held_out`` (not learnt from),
    ``n_tokens`` (words and the end), ``n_known`` (those seen in training),
    ``train_tokens``, ``base_score`` (log10 probability from add-one word
    frequencies) and ``score`` (from the neural model). Null and empty texts
    consist of an end. Without training texts every token is unseen. Rows
    without a doc_id are learnt from. Other columns are ignored.
    """
    spark = docs.sparkSession
    root = fresh_dir(spark, "lm_scoring")
    docs = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    training = docs.where(~held_out_rows())
    counts = write_table(training.select("text").mapInArrow(_count_batches, "token bigint, n bigint")
                         .groupBy("token").agg(F.sum("n").alias("n")), f"{root}/counts")
    total, distinct = (int(x or 0) for x in counts.agg(F.sum("n"), F.count("*")).first())
    size = round(GROWTH * total ** (1 / 3))
    top = counts.orderBy(F.desc("n"), "token").limit(max(KNOWN_COUNTS, size + 1)).toPandas()
    vocabulary = Vocabulary.of(top["token"].to_numpy(np.int64).view(np.uint64), top["n"].to_numpy(np.int64), size)

    sums = np.bincount(vocabulary.outcomes, vocabulary.counts, vocabulary.start)
    sums[RARE] += total - sums.sum()
    frequency = (sums + 1) / (total + len(sums))
    # counts of all words that share the rare outcome, one more for each and for an unseen one
    rare_mass = sums[RARE] + distinct - int((vocabulary.outcomes != RARE).sum()) + 1
    model = _learn(training, vocabulary, frequency)

    shared = spark.sparkContext.broadcast((vocabulary, model))
    scored = write_table(docs.mapInArrow(
        _score_batches(shared, total, distinct, rare_mass),
        "row bigint, doc_id {}, n_tokens bigint, n_known bigint, base_score double, score double, missing array<bigint>"
        .format(docs.schema["doc_id"].dataType.simpleString())), f"{root}/scored")
    seen = (scored.select("row", F.explode("missing").alias("token")).join(counts, "token")
            .groupBy("row").agg(F.count("*").alias("more"), F.sum(F.log10(F.col("n") + 1)).alias("logs")))
    logs = F.coalesce("logs", F.lit(0.0))
    return scored.join(seen, "row", "left").select(
        "doc_id", held_out_rows().alias("held_out"), "n_tokens",
        (F.col("n_known") + F.coalesce("more", F.lit(0))).alias("n_known"), F.lit(total).cast("bigint").alias("train_tokens"),
        (F.col("base_score") + logs).alias("base_score"), (F.col("score") + logs).alias("score"))


def score_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the whole ``documents`` table in ``data_dir``."""
    return score_documents(spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet"))
