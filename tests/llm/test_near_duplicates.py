import numpy as np

from bizlens.llm.near_duplicates import MIN_PERCENT, Words, confirmed_roots, near_duplicates, similarity_sketch
from tests.llm.texts import ODD, documents, sentence


def _shingles(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def _roots(sets):
    roots = list(range(len(sets)))
    for _ in sets:
        for a, x in enumerate(sets):
            for b, y in enumerate(sets):
                if 100 * len(x & y) >= MIN_PERCENT * len(x | y) > 0:
                    roots[a] = roots[b] = min(roots[a], roots[b])
    return roots


def test_groups_match_brute_force(spark):
    texts = list(ODD)
    for k in range(6):
        words = sentence(k, 60).split()
        texts += [" ".join(words), " ".join(words[:-3] + ["new"] * 3), " ".join(words[:30] + ["odd"] * 30), " ".join(words).upper()]
    sets = [_shingles(t) for t in texts]
    rows = sorted(tuple(r) for r in near_duplicates(documents(spark, texts)).collect())
    assert rows == [(k, len(s), r, k == r) for k, (s, r) in enumerate(zip(sets, _roots(sets)))]


def test_empty_table(spark):
    assert near_duplicates(documents(spark, ["x"]).limit(0)).collect() == []


def test_sketches_estimate_similarity_and_have_no_gaps():
    random = np.random.default_rng(3)
    common, a, b = (random.integers(0, 2**63, n).astype(np.uint64) for n in (600, 200, 200))
    sets = [np.concatenate([common, a]), np.concatenate([common, b]), common[:1]]
    sketch = similarity_sketch(Words(0, np.concatenate(sets), np.cumsum([0, *map(len, sets)])))
    assert abs((sketch[0] == sketch[1]).mean() - 0.6) < 0.2  # four standard deviations
    assert (sketch != np.uint64(2**64 - 1)).all()


def test_links_in_a_large_group_match_direct_comparison():
    random = np.random.default_rng(5)
    base = random.integers(0, 2**63, 40).astype(np.uint64)
    sets = [np.unique(np.where(random.random(40) < random.random() * 0.3, random.integers(0, 2**63, 40), base).astype(np.uint64))
            for _ in range(60)]
    roots = confirmed_roots(Words(0, np.concatenate(sets), np.cumsum([0, *map(len, sets)])), np.arange(60))
    assert roots.tolist() == _roots([set(s.tolist()) for s in sets])
