import hashlib
import re

from pyspark.sql import functions as F

from bizlens.llm.infilling import fill_in_middle, original_text
from tests.llm.texts import ODD, documents, sentence


def _by_hand(doc_id, text, seed=7, rate=100):
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = hashlib.sha256(f"{seed}:{doc_id}".encode()).hexdigest()
    draws = [int(digest[8 * k:8 * k + 8], 16) for k in range(4)]
    a, b = sorted(h % (len(lines) + 1) for h in draws[:2])
    if not text or re.search("<[PSM]>", text) or draws[2] % 100 >= rate:
        return doc_id, len(lines), "plain", text
    p, m, s = "".join(lines[:a]), "".join(lines[a:b]), "".join(lines[b:])
    if draws[3] % 100 < 50:
        return doc_id, len(lines), "spm", f"<S>{s}<P>{p}<M>{m}"
    return doc_id, len(lines), "psm", f"<P>{p}<S>{s}<M>{m}"


def test_matches_direct_cuts_and_is_undone(spark):
    texts = ODD + ["\n", "\n\n\n", "a\r\nb\r\n", "cost: $1 \\ $2\nnext <P\n<S\n", "with <M> inside\nx", "😀\n \u0085é\n" * 5]
    texts += ["\n".join(sentence(40 * k + j, 4) for j in range(k)) for k in range(1, 25)]
    for rate in (100, 60):
        rows = fill_in_middle(documents(spark, texts), moved_percent=rate).withColumn("again", original_text()).collect()
        got = sorted((r["doc_id"], r["n"], r["form"], r["output"]) for r in rows)
        assert got == [_by_hand(k, t or "", rate=rate) for k, t in enumerate(texts)]
        assert {r["form"] for r in rows} == {"plain", "psm", "spm"}
        assert all(r["again"] == (texts[r["doc_id"]] or "") for r in rows)


def test_hundreds_of_thousands_of_lines(spark):
    long = documents(spark, ["x"]).select(F.explode(F.sequence(F.lit(1), F.lit(8))).alias("doc_id"),
                                          F.concat(F.repeat(F.lit("ab\n"), 400_000), F.repeat(F.lit("y"), 1_000_000)).alias("text"))
    rows = fill_in_middle(long).select("n", "form", (original_text() == F.concat(
        F.repeat(F.lit("ab\n"), 400_000), F.repeat(F.lit("y"), 1_000_000))).alias("same")).collect()
    assert all(r["n"] == 400_001 and r["form"] != "plain" and r["same"] for r in rows)


def test_other_units_and_marks(spark):
    docs = documents(spark, ["one two  three four"] * 6)
    rows = fill_in_middle(docs, unit=r"\S+\s*", marks=("$1", "\\2", "(3)")).collect()
    for r in rows:
        assert r["n"] == 4 and r["prefix"] + r["middle"] + r["suffix"] == "one two  three four"
        assert r["output"] in (f"$1{r['prefix']}\\2{r['suffix']}(3){r['middle']}", f"\\2{r['suffix']}$1{r['prefix']}(3){r['middle']}")


def test_rows_without_id_repeated_rows_and_empty_table(spark):
    docs = spark.createDataFrame([(None, "a\nb\n"), (None, "a\nb\n"), (4, "c\n"), (4, "c\n")], "doc_id bigint, text string")
    rows = fill_in_middle(docs).collect()
    assert len(rows) == 4 and len(set(rows)) == 2
    assert fill_in_middle(docs.limit(0)).collect() == []
