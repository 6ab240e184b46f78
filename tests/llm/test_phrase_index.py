import hashlib
import re

import numpy as np
import pyarrow as pa

from bizlens.llm.phrase_index import Postings, contamination
from bizlens.llm.words import BY_LETTERS, words_of
from tests.llm.texts import ODD, documents, sentence

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def _words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def test_contamination_matches_brute_force(spark):
    items = [(1, sentence(1, 30)), (2, "Short, item!"), (3, None), (4, ""), (None, sentence(9, 14)), (1, sentence(5, 13))]
    texts = ODD + [sentence(2, 50) + " " + sentence(1, 30)[20:] + ". " + sentence(3, 10), "a short ITEM", "a short. tem",
                   sentence(9, 14), sentence(1, 30), sentence(4, 400) + " short item", sentence(5, 13).upper()]
    windows = [(k, w[a:a + 13]) for k, t in items for w in [_words(t)] if w for a in range(max(1, len(w) - 12))]
    expected = []
    for k, text in enumerate(texts):
        words, hit, found = _words(text), set(), set()
        for item, window in windows:
            for a in range(len(words) - len(window) + 1):
                if words[a:a + len(window)] == window:
                    hit |= set(range(a, a + len(window)))
                    found |= {str(item)} - {"None"}
        expected.append((k, len(words), len(hit), len(found), hashlib.sha256(",".join(sorted(found)).encode()).hexdigest(),
                         0 < len(hit) and 20 * len(hit) >= len(words)))
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    assert sorted(map(tuple, contamination(documents(spark, texts), benchmark).collect())) == expected


def test_proximity_ignores_order_and_respects_distance():
    words = next(words_of(pa.array(["alpha x x beta x gamma", "gamma alpha beta"]), BY_LETTERS))
    terms = next(words_of(pa.array(["alpha beta gamma"]), BY_LETTERS)).hashes
    postings = Postings.of(words)
    assert len(postings.near_places(terms, 3)) == 1 and len(postings.near_places(terms, 6)) == 2
    assert len(postings.phrase_starts(np.array([terms]))[0]) == 0


def test_no_phrase_starts_before_the_first_word():
    words = next(words_of(pa.array(["alpha beta", "alpha alpha beta"]), BY_LETTERS))
    phrase = next(words_of(pa.array(["alpha alpha beta"]), BY_LETTERS)).hashes
    assert Postings.of(words).phrase_starts(np.array([phrase]))[1].tolist() == [3]
