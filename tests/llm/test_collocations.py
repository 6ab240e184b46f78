import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa

from bizlens.llm import collocations as mining
from bizlens.llm.collocations import collocations, words_in_pieces
from tests.llm.texts import ODD, documents, sentence


def _pieces(text):
    lower = "".join(c.lower() if c.isascii() else c for c in text or "")
    return [[w for w in re.split("[ \t]+", piece) if w] for piece in re.split("[.,;:!?\n\x0b\x0c\r]", lower)]


def _by_counting_everything(docs, top, least, covered):
    counts, sizes = defaultdict(Counter), Counter()
    for lang, text in docs:
        for words in _pieces(text):
            sizes[lang or "und"] += len(words)
            for size in (1, 2, 3):
                counts[lang or "und"].update(tuple(words[k:k + size]) for k in range(len(words) - size + 1))
    out = []
    for lang, f in counts.items():
        frequent = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        hidden = {p[k:k + 2] for p, a in frequent.items() if len(p) == 3 for k in (0, 1) if 100 * a >= covered * f[p[k:k + 2]]}
        rows = []
        for p, a in frequent.items():
            if p not in hidden:
                score, _, l, r = min((10**6 * a * a // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
                rows.append((-score, -a, " ".join(p).encode(), l, r))
        out += [(lang, k, p.decode(), -a, l, r, sizes[lang], -s) for k, (s, a, p, l, r) in enumerate(sorted(rows)[:top], 1)]
    return sorted(out)


def _corpus():
    draw = random.Random(8)
    words = sentence(3, 60).split()
    weights = [1 / (k + 1) for k in range(len(words))]
    docs = [(draw.choice(["en", "fr", None]), " ".join(w + draw.choice(["", "", "", ",", "\n", "\t"]) for w in draw.choices(words, weights, k=80)))
            for _ in range(150)]
    docs += [("en", "The quick Brown fox. the quick brown fox jumps") for _ in range(12)] + [("fr", "a a a a a") for _ in range(4)]
    return docs + [("en", t) for t in ODD] + [("de", None), ("de", "zu wenig")]


def test_matches_a_count_of_all_phrases(spark):
    docs = _corpus()
    table = spark.createDataFrame([(k, *d) for k, d in enumerate(docs)], "n bigint, lang string, text string").repartition(3)
    for top, least, covered in ((2000, 10, 50), (15, 3, 70), (1, 2, 1)):
        rows = collocations(table, top=top, least_count=least, covered_percent=covered).collect()
        assert sorted(map(tuple, rows)) == _by_counting_everything(docs, top, least, covered)


def test_the_threshold_falls_until_enough_phrases_survive(spark, monkeypatch):
    """The best pairs are all covered by phrases of three words, which score lower."""
    groups = [[f"{kind}{k}" for kind in "xyz"] for k in range(40)]
    docs = [("en", text) for x, y, z in groups for text in (f"{x} {y} {z}", f"{x} {y} {z}", f"{x} {y}", f"{y} {z}")]
    turns = []
    plain = mining._thresholds
    monkeypatch.setattr(mining, "_thresholds", lambda pairs, wanted: turns.append(wanted) or plain(pairs, wanted))
    table = spark.createDataFrame(docs, "lang string, text string")
    rows = collocations(table, top=20, least_count=2).collect()
    assert sorted(map(tuple, rows)) == _by_counting_everything(docs, 20, 2, 50)
    assert len(turns) > 1


def test_empty_tables_and_texts(spark):
    assert collocations(documents(spark, ["x"]).limit(0)).collect() == []
    assert collocations(documents(spark, [None, "", " . "])).collect() == []


def test_words_do_not_depend_on_blocks(monkeypatch):
    texts, langs = pa.array([t or "" for _, t in _corpus()]), pa.array([l or "und" for l, _ in _corpus()])

    def found():
        return [(block[a:b].tobytes(), h, t) for block, hashes, starts, ends, text, _ in words_in_pieces(texts, langs)
                for a, b, h, t in zip(starts, ends, hashes, text)]

    whole = found()
    monkeypatch.setattr(mining, "BLOCK_BYTES", 50)
    assert found() == whole
    assert [w.decode() for w, _, _ in whole] == [w for _, t in _corpus() for piece in _pieces(t) for w in piece]


def test_tally_adds_up_whatever_it_holds(monkeypatch):
    monkeypatch.setattr(mining, "HELD", 40)
    draw = np.random.default_rng(1)
    parts = [[draw.integers(0, 90, 30).astype(np.uint64), np.ones(30, dtype=np.int64)] for _ in range(20)]
    sums = Counter()
    for batch in mining._tallied(iter(parts), ["key", "n"]):
        for key, n in zip(*(c.to_pylist() for c in batch.columns)):
            sums[key] += n
    assert sums == Counter(int(k) for keys, _ in parts for k in keys)
