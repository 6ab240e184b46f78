import random

import xxhash
from pyspark.sql import functions as F

from bizlens.llm import simhash
from bizlens.llm.simhash import fingerprint, near_fingerprints, simhash_groups
from tests.llm.texts import ODD, documents, sentence


def _direct(text):
    """The same fingerprint, bit by bit."""
    words = "".join(c.lower() if c.isascii() else c for c in text or "").encode().split()
    shingles = [b" ".join(words[k:k + 3]) for k in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64(s, seed=42).intdigest() for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def _smallest_reachable(values):
    """For (id, fingerprint) pairs, the smallest id over links of at most three bits."""
    root = {k: k for k, _ in values}
    for _ in values:
        for a, x in values:
            for b, y in values:
                if (x ^ y).bit_count() <= 3:
                    root[a] = root[b] = min(root[a], root[b])
    return root


def test_fingerprints_match_a_direct_count(monkeypatch):
    texts = ODD + [sentence(k, k) for k in range(1, 40)] + ["a\x0bb\x0cc\x1cd e f g h", "same same same same"]
    assert [fingerprint(t) for t in texts] == [_direct(t) for t in texts]
    monkeypatch.setattr(simhash, "PIECE", 7)
    assert [fingerprint(t) for t in texts] == [_direct(t) for t in texts]


def test_spark_hashes_words_alike(spark):
    assert spark.range(1).select(F.xxhash64(F.lit("one two é"))).first()[0] % 2**64 == fingerprint("one two é")


def test_finds_every_near_pair(spark):
    draw = random.Random(4)
    values = {draw.getrandbits(64) for _ in range(5)} | {0, 2**64 - 1, 1, 2**63, 3 << 62}
    for value in list(values):
        for _ in range(25):
            other = value
            for bit in draw.sample(range(64), draw.randint(1, 5)):
                other ^= 1 << bit
            values.add(other)
    values = list(enumerate(sorted(values)))
    classes = spark.createDataFrame([(k, v - 2**64 if v >= 2**63 else v) for k, v in values], "id bigint, fingerprint bigint")
    found = {tuple(sorted(r)) for r in near_fingerprints(classes).collect()}
    assert found == {(a, b) for a, x in values for b, y in values if a < b and (x ^ y).bit_count() <= 3}


def test_groups_match_brute_force(spark):
    texts = list(ODD)
    for k in range(5):
        words = sentence(k, 300).split()
        texts += [" ".join(words), " ".join(words[:-1] + ["new"]), " ".join(words[:150] + ["odd"] * 150), " ".join(words).upper()]
    values = [(k, _direct(t)) for k, t in enumerate(texts)]
    root = _smallest_reachable(values)
    rows = sorted(tuple(r) for r in simhash_groups(documents(spark, texts)).collect())
    assert rows == [(k, f"{v:016x}", root[k]) for k, v in values]
    assert len(set(root.values())) < len(texts) - 5


def test_missing_and_repeated_ids_and_empty_table(spark):
    a, b = sentence(1, 50), sentence(2, 50)
    docs = spark.createDataFrame([(None, a), (9, a), (4, a), (9, b), (7, b), (7, b)], "doc_id bigint, text string")
    rows = sorted(((r["doc_id"] or 0, r["component_id"]) for r in simhash_groups(docs).collect()))
    assert rows == [(0, None), (4, 4), (7, 4), (7, 4), (9, 4), (9, 4)]
    assert simhash_groups(docs.limit(0)).collect() == []
