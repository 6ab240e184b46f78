"""Small documents made up for the tests, odd ones among them."""

import random

COLUMNS = "doc_id bigint, text string, source string, lang string, score string, kept string"


def sentence(seed: int, words: int) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choice("bdfgklmnprst") + draw.choice("aeiou") for _ in range(draw.randint(1, 3)))
                    for _ in range(words))


def documents(spark, texts):
    """Texts as documents 0, 1, ...; two columns are named like results of operators."""
    rows = [(k, text, None if k % 5 == 0 else f"site{k % 2}", "en", "x", "y") for k, text in enumerate(texts)]
    return spark.createDataFrame(rows, COLUMNS)


ODD = [None, "", "   \n\t", "one", "ONE", "Été à Zürich", "a b c d", "word " * 3000, "日本語 テキスト", "it's I'll '' 'rex  end \n"]
