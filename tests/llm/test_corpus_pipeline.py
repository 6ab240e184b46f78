from collections import Counter

from corpus_pipeline import drop_contaminated, drop_near_duplicates
from tests.llm.texts import sentence


def test_rows_without_an_own_id_are_judged_one_by_one(spark, scratch_dir):
    copy, other, item, clean = (sentence(k, 60) for k in range(4))
    rows = [(None, copy), (5, copy), (3, copy), (3, copy), (None, other), (None, other), (7, item), (7, clean), (None, item),
            (8, None), (8, None), (None, "")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    spark.createDataFrame([(1, item)], "item_id bigint, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    single = drop_near_duplicates(spark, docs, scratch_dir)
    left = Counter(map(tuple, single.collect()))
    assert left[3, copy] == 1 and left[None, other] == 1 and left[7, item] == 1 and left[7, clean] == 1
    assert Counter(text for _, text in left.elements()) == {copy: 1, other: 1, item: 1, clean: 1, None: 2, "": 1}
    pure = Counter(map(tuple, drop_contaminated(spark, docs, scratch_dir).collect()))
    assert pure == Counter(r for r in rows if r[1] != item)
