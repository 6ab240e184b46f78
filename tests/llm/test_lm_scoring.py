import math
import zlib
from collections import Counter

import numpy as np

from bizlens.llm.lm_scoring import SINGLE, LogBilinear, score_documents
from tests.llm.texts import ODD, documents, sentence


def test_counts_and_base_scores_match_a_direct_count(spark):
    texts = ODD + [sentence(k % 12, 40) for k in range(40)]
    tokens = [(t or "").encode().lower().split() + [None] for t in texts]
    held_out = [zlib.crc32(str(k).encode()) % 7 == 2 for k in range(len(texts))]
    counts = Counter(w for t, out in zip(tokens, held_out) if not out for w in t)
    total, distinct = sum(counts.values()), len(counts)
    rows = {r["doc_id"]: r for r in score_documents(documents(spark, texts)).collect()}
    for k, words in enumerate(tokens):
        base = sum(math.log10((counts[w] + 1) / (total + distinct + 1)) for w in words)
        row = rows[k]
        assert (row["held_out"], row["n_tokens"], row["n_known"], row["train_tokens"]) == (
            held_out[k], len(words), sum(counts[w] > 0 for w in words), total)
        assert math.isclose(row["base_score"], base, rel_tol=1e-9) and row["score"] < 0


def test_probabilities_sum_to_one_and_learning_uses_the_context():
    random = np.random.default_rng(1)
    outcomes = SINGLE + 150  # the rarer ones lie in branches, the last of which isn't full
    near = random.integers(SINGLE - 20, SINGLE + 10, 60_000)
    outcome = near + 10  # each token is followed by one other
    frequency = (np.bincount(outcome, minlength=outcomes) + 1) / (len(outcome) + outcomes)
    model = LogBilinear(frequency)
    squares = np.zeros_like(model.table)
    for _ in range(4):
        model.train(near, near, outcome, squares, random)
    for context in (3, SINGLE, model.start):
        every = model.log_probabilities(np.full(outcomes, context), np.full(outcomes, context), np.arange(outcomes))
        assert abs(np.exp(every).sum() - 1) < 1e-3
    for deep in (outcome >= SINGLE, outcome < SINGLE):
        learnt = model.log_probabilities(near[deep][:500], near[deep][:500], outcome[deep][:500]).mean()
        assert learnt > np.log(frequency[outcome[deep][:500]]).mean() + 0.5


def test_without_training_texts_every_token_is_unseen(spark):
    assert score_documents(documents(spark, [])).count() == 0
    held_out = next(k for k in range(100) if zlib.crc32(str(k).encode()) % 7 == 2)
    row = score_documents(documents(spark, ["two words"] * (held_out + 1)).where(f"doc_id = {held_out}")).first()
    assert (row["n_tokens"], row["n_known"], row["train_tokens"], row["base_score"]) == (3, 0, 0, 0) and row["score"] < 0
