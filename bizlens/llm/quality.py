"""Document quality by a classifier and the record of the site a document comes from.

Low quality and toxicity are learnt apart from labelled documents; either makes
a document unwanted. Both classifiers add up weights of words and of traits of
form, such as a high share of punctuation. Each step adds the one that explains
most of what is still unexplained, so a word that only happens to stand beside a
telling one gets no weight, and then fits all weights anew. Learning ends when
what is left could be chance, given how many words there are to choose from.

A document's site and the site's section then correct its probability. A
section's rate of unwanted documents is the mean of its documents'
probabilities, shrunk towards its site's rate, and that towards the global
rate: the fewer documents, the more. How much is estimated from how widely the
rates of large groups differ ("empirical Bayes").
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from bizlens.llm.words import BY_LETTERS, text_bytes, words_of
from bizlens.sources.tables import fresh_dir, write_table

#: The classifier learns from at most so many labelled documents, picked by a hash of their id.
TRAINING_DOCUMENTS = 20_000
RIDGE = 0.1
#: Weights are fitted until none moves further than this.
SETTLED = 0.01
SHARES = (0.03, 0.05, 0.08, 0.12, 0.2, 0.3, 0.45, 0.6)

_CAPITALS = np.zeros(256, dtype=np.int64)
_CAPITALS[65:91] = 1
_MARKS = np.zeros(256, dtype=np.int64)
_MARKS[[b for b in range(33, 127) if not chr(b).isalnum()]] = 1


@dataclass
class Evidence:
    """Weights of features, sorted by feature, and the log odds of a document without any."""

    features: np.ndarray
    weights: np.ndarray
    base: float

    def log_odds(self, features: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """For each text; a feature counts once, however often it occurs."""
        n = len(bounds) - 1
        if not len(self.features) or not len(features):
            return np.full(n, self.base)
        at = np.minimum(np.searchsorted(self.features, features), len(self.features) - 1)
        hit = np.flatnonzero(self.features[at] == features)
        text = np.searchsorted(bounds, hit, side="right") - 1
        text, feature = np.divmod(np.unique(text * len(self.features) + at[hit]), len(self.features))
        return self.base + np.bincount(text, self.weights[feature], n)


def features_of(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(number of the first text, features, bounds) of a block of texts at a time.

    Features are the words and, as small numbers, the shares that capitals,
    punctuation and words equal to the one before them reach in the text. A
    word is listed as often as it occurs.
    """
    data, edges = text_bytes(texts)
    for words in words_of(texts, BY_LETTERS):
        n = len(words.bounds) - 1
        own = edges[words.first:words.first + n + 1]
        block = data[own[0]:own[-1]]
        again = np.zeros(len(words.hashes), dtype=np.int64)
        again[1:] = words.hashes[1:] == words.hashes[:-1]
        counted = [(_CAPITALS[block], own - own[0]), (_MARKS[block], own - own[0]), (again, words.bounds)]
        shares = np.stack([np.diff(np.concatenate(([0], np.cumsum(x)))[at]) / np.maximum(np.diff(at), 1) for x, at in counted])
        reached = (shares[:, None, :] >= np.array(SHARES)[None, :, None]).reshape(-1, n)
        text, form = np.nonzero(reached.T)
        bounds = words.bounds + np.concatenate(([0], np.cumsum(reached.sum(axis=0))))
        yield words.first, np.insert(words.hashes, words.bounds[text], form.astype(np.uint64)), bounds


def _surprise(seen: np.ndarray, expected: np.ndarray) -> np.ndarray:
    return np.where(seen > 0, seen * np.log(np.maximum(seen, 1e-300) / np.maximum(expected, 1e-300)), 0)


def learn(features: np.ndarray, bounds: np.ndarray, unwanted: np.ndarray) -> Evidence:
    """Logistic regression on the presence of those features that tell more than chance would."""
    n = len(unwanted)
    rate = (unwanted.sum() + 0.5) / (n + 1)
    base = float(np.log(rate / (1 - rate)))
    if not len(features) or unwanted.all() or not unwanted.any():
        return Evidence(np.zeros(0, dtype=np.uint64), np.zeros(0), base)
    order = np.argsort(features, kind="stable")
    names, first, size = np.unique(features[order], return_index=True, return_counts=True)
    owners = np.repeat(np.arange(n, dtype=np.int32), np.diff(bounds))[order]  # the texts with each feature, one after another
    del order
    seen = np.add.reduceat(unwanted[owners], first)
    # the best of so many features (those in as many texts or more) reaches this by chance
    by_chance = np.log(np.cumsum(np.bincount(size)[::-1])[::-1])[size]
    weights, score, used = np.zeros(len(names)), np.full(n, base), []
    chance = lambda score: 1 / (1 + np.exp(-score))
    while len(used) < len(names):
        expected = np.add.reduceat(chance(score)[owners], first)
        gain = _surprise(seen, expected) + _surprise(size - seen, size - expected) - by_chance
        gain[used] = 0
        best = int(np.argmax(gain))
        if gain[best] <= 0:
            break
        used.append(best)
        moved = np.inf
        while moved > SETTLED:  # steps of at most 1 always lower the loss, so this ends
            p = chance(score)
            step = float(np.clip((unwanted - p).sum() / (p * (1 - p)).sum(), -1, 1))
            base += step
            score += step
            moved = abs(step)
            for k in reversed(used):
                own = owners[first[k]:first[k] + size[k]]
                p = chance(score[own])
                pull = (unwanted[own] - p).sum() - RIDGE * weights[k]
                step = float(np.clip(pull / ((p * (1 - p)).sum() + RIDGE), -1, 1))
                weights[k] += step
                score[own] += step
                moved = max(moved, abs(step))
    used = np.sort(np.array(used, dtype=np.int64))
    return Evidence(names[used], weights[used], base)


def train_evidence(docs: DataFrame, labels: DataFrame) -> list[Evidence]:
    """Learn from the labelled documents what ones of low quality and what toxic ones look like.

    A target without any label is left out.
    """
    chosen = (labels.select("doc_id", (F.col("quality") == 0).cast("double").alias("poor"), (F.col("toxic") == 1).cast("double").alias("toxic"))
              .where("doc_id IS NOT NULL AND coalesce(poor, toxic) IS NOT NULL")
              .groupBy("doc_id").agg(F.max("poor").alias("poor"), F.max("toxic").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_DOCUMENTS))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, features, bounds in features_of(batch.column(2)):
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(bounds) - 1), batch.column(1).slice(first, len(bounds) - 1),
                     pa.array([np.unique(features[a:b]).tobytes() for a, b in zip(bounds[:-1], bounds[1:])], pa.binary())],
                    ["poor", "toxic", "features"])

    rows = (docs.select("doc_id", "text").join(chosen, "doc_id").select("poor", "toxic", "text")
            .mapInArrow(extract, "poor double, toxic double, features binary").toArrow())
    targets = [rows[c].to_numpy() for c in ("poor", "toxic")]
    size = pc.binary_length(rows["features"]).to_numpy().astype(np.int64) // 8
    features = np.frombuffer(b"".join(rows["features"].to_pylist()), dtype=np.uint64)
    del rows
    evidence = []
    for unwanted in targets:
        known = ~np.isnan(unwanted)
        if known.any():
            own = features if known.all() else features[np.repeat(known, size)]
            evidence.append(learn(own, np.concatenate(([0], np.cumsum(size[known]))), unwanted[known]))
    return evidence


def either(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Log odds that at least one of two independent things holds, from the log odds of each."""
    return np.logaddexp(np.logaddexp(a, b), a + b)


def log_odds(evidence: list[Evidence], text: Column) -> Column:
    """The classifiers' log odds that a text is unwanted."""

    @F.arrow_udf(DoubleType())
    def score(texts: pa.Array) -> pa.Array:
        out = [reduce(either, [e.log_odds(features, bounds) for e in evidence]) if evidence else np.zeros(len(bounds) - 1)
               for _, features, bounds in features_of(texts)]
        return pa.array(np.concatenate(out) if out else np.zeros(0))

    return score(text)


def shrunk_rates(groups: DataFrame, parent: Column) -> DataFrame:
    """Add ``rate``: the groups' mean of ``total`` over ``n``, shrunk towards ``parent``.

    The weight of the parent's rate, in documents, follows from how far the
    groups' means lie apart beyond what chance explains.
    """
    p = F.least(F.greatest(parent, F.lit(1e-6)), F.lit(1 - 1e-6))
    noise = p * (1 - p)
    apart = groups.agg(((F.sum(F.col("n") * F.pow(F.col("total") / F.col("n") - p, 2)) - F.sum(noise)) / F.sum("n")).alias("between"),
                       F.avg(noise).alias("noise")).first()
    between = max(apart["between"] or 0.0, 1e-6)
    weight = min(max((apart["noise"] or 0.0) / between - 1, 1.0), 1e6)
    return groups.withColumn("rate", (F.col("total") + weight * p) / (F.col("n") + weight))


def judged(docs: DataFrame, labels: DataFrame, site: str = "source", section: str = "lang") -> DataFrame:
    """Every row of ``docs`` as the struct ``doc``, with the columns of :func:`judge_quality` beside it."""
    spark = docs.sparkSession
    name = lambda c: F.coalesce(F.col(c).cast("string"), F.lit(""))
    docs = docs.select(F.struct("*").alias("doc"), "doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
                       name(site).alias("site"), name(section).alias("section"))
    evidence = train_evidence(docs, labels)
    chance = lambda odds: 1 / (1 + F.exp(-odds))
    scored = docs.withColumn("evidence", log_odds(evidence, F.col("text")))
    sections = write_table(scored.groupBy("site", "section").agg(F.count("*").alias("n"), F.sum(chance(F.col("evidence"))).alias("total")),
                           fresh_dir(spark, "quality"))
    overall = sections.agg(F.sum("total") / F.sum("n")).first()[0] or 0.5
    sites = shrunk_rates(sections.groupBy("site").agg(F.sum("n").alias("n"), F.sum("total").alias("total")), F.lit(overall))
    rates = shrunk_rates(sections.join(sites.select("site", F.col("rate").alias("site_rate")), "site"), F.col("site_rate"))
    prior = lambda rate: F.log(rate / (1 - rate))
    return (scored.join(rates.select("site", "section", "site_rate", F.col("rate").alias("section_rate")), ["site", "section"])
            .withColumn("unwanted", chance(F.col("evidence") + prior(F.col("section_rate")) - prior(F.lit(overall))))
            .withColumn("kept", F.col("unwanted") < 0.5))


def judge_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Judge every document by its text and by the record of its site and section.

    Returns one row per input row: ``doc_id``, ``evidence`` (log odds that the
    text is unwanted), ``site_rate`` and ``section_rate`` (shares of unwanted
    documents, shrunk), ``unwanted`` (probability) and ``kept``. ``source`` is
    the site, ``lang`` its section; rows without them form groups of their own.
    Null texts are empty. ``labels`` (``doc_id``, ``quality``, ``toxic``) may
    cover any part of the documents; where a document has several, an unwanted
    one counts. Without labels of both kinds every document is kept or rejected
    by the known rate alone.
    """
    return judged(docs, labels).select("doc_id", "evidence", "site_rate", "section_rate", "unwanted", "kept")


def judge_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge the whole ``documents`` table in ``data_dir`` after learning from its ``labels`` table."""
    base = data_dir.rstrip("/")
    return judge_quality(spark.read.parquet(f"{base}/documents.parquet"), spark.read.parquet(f"{base}/labels.parquet"))
