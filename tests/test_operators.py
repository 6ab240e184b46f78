import math
import random
from collections import Counter
from bizlens.operators.ranking import last_by, rows_at_extreme, top_k, top_per_group_with_ties
from bizlens.operators.sequence import merge_runs
from pyspark.sql import functions as F


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_rows_at_extreme_keeps_ties_and_copies(spark):
    rows = [("a", 1, "x"), ("a", 1, "x"), ("a", 1, "y"), ("a", 2, "z"), ("b", 5, "w"), ("b", 3, "v")]
    df = spark.createDataFrame(rows, "k string, v int, p string")
    assert Counter(map(tuple, rows_at_extreme(df, ["k"], "v").select("k", "v", "p").collect())) == Counter(
        [("a", 1, "x"), ("a", 1, "x"), ("a", 1, "y"), ("b", 3, "v")])
    assert _rows(rows_at_extreme(df, ["k"], "v", largest=True).select("k", "v", "p")) == [("a", 2, "z"),
                                                                                          ("b", 5, "w")]


def test_last_by_and_top_k(spark):
    rows = [(1, 10, 2, "late"), (1, 10, 1, "tie-lower"), (1, 5, 9, "early"), (2, 1, 1, "only")]
    df = spark.createDataFrame(rows, "k int, d int, p int, name string")
    assert _rows(last_by(df, ["k"], ["d", "p"], ["name"])) == [(1, "late"), (2, "only")]
    assert [tuple(r) for r in top_k(df.select("name", "d"), [F.desc("d"), F.asc("name")], 2).collect()] == [
        ("late", 10), ("tie-lower", 10)]


def test_top_per_group_with_ties(spark):
    df = spark.createDataFrame([("a", "x", 3), ("a", "y", 3), ("a", "z", 1), ("b", "x", 2)], "k string, n string, c int")
    assert _rows(top_per_group_with_ties(df, ["k"], "c")) == [("a", "x", 3), ("a", "y", 3), ("b", "x", 2)]


def test_merge_runs_against_brute_force(spark):
    rng = random.Random(7)
    rows = []
    for c in range(1, 30):
        day = 0
        for _ in range(rng.randint(1, 12)):
            length = rng.randint(0, 5)
            rows.append((c, 1, rng.choice([1, 1, 2, 3, None]), day, day + length))
            day += length + 1
    df = spark.createDataFrame(rows, "c int, r int, node int, s int, e int")
    expected = []
    for c in sorted({r[0] for r in rows}):
        run = None
        for _, region, node, s, e in sorted((r for r in rows if r[0] == c), key=lambda r: (r[3], r[4])):
            if node is not None and run and run[1] == node:
                run[3] = e
                continue
            if run:
                expected.append(tuple(run))
            run = [c, node, s, e] if node is not None else None
        if run:
            expected.append(tuple(run))
    got = merge_runs(df, "c", "node", "s", "e", carry=["r"]).select("c", "node", "s", "e")
    assert _rows(got) == sorted(expected)
