import os
import random

import numpy as np
import pyarrow as pa

from bizlens.llm.packing import TOKENIZER, WINDOW, pack_documents, pack_lengths
from bizlens.llm.token_counts import TokenCounter, count_tokens
from tests.llm.texts import ODD, documents, sentence

PATH = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def test_counts_equal_the_library(spark):
    draw = random.Random(2)
    parts = ["a", "s", "'", "re", "ll", "ve", " ", "  ", "\n", "\t", "12", "é", "ß", "!", "²", "ñ", "The", "\u00a0", "<|endoftext|>"]
    texts = ODD + ["".join(draw.choice(parts) for _ in range(draw.randint(0, 50))) for _ in range(400)]
    counter = TokenCounter(PATH)
    expected = [len(counter.library.encode(t or "", add_special_tokens=False).ids) for t in texts]
    assert counter.counts(pa.array(texts)).tolist() == expected
    rows = sorted(map(tuple, count_tokens(documents(spark, texts), PATH, limit=20).collect()))
    assert rows == [(k, len((t or "").encode()), n, n > 20) for k, (t, n) in enumerate(zip(texts, expected))]


def test_packed_tokens_are_the_documents_tokens(spark):
    texts = ODD + [sentence(k, 30 * k) for k in range(30)]
    library = TokenCounter(PATH).library
    pieces, sequences = {}, {}
    for r in pack_documents(documents(spark, texts), PATH).collect():
        assert len(r["ids"]) == 4 * r["length"]
        pieces.setdefault(r["doc_id"], []).append((r["start"], r["ids"]))
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for k, text in enumerate(texts):
        ids = np.frombuffer(b"".join(x for _, x in sorted(pieces[k])), dtype="<u4").tolist()
        assert ids == library.encode(text or "", add_special_tokens=False).ids + [1]
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= WINDOW


def test_at_most_one_sequence_has_padding():
    for lengths in ([1], [WINDOW], [WINDOW + 1] * 7, np.random.default_rng(4).geometric(1 / 700, 5000)):
        doc, start, length, sequence, offset = pack_lengths(np.asarray(lengths))
        assert (np.bincount(doc, length) == lengths).all()
        assert (np.bincount(sequence, length) < WINDOW).sum() <= 1
