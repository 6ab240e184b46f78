import pytest

from bizlens.plans import loyalty
from bizlens.sources import SCHEMAS, load, read_table, register_views


def test_reads_use_declared_schema(spark, sf001):
    for name, schema in SCHEMAS.items():
        assert read_table(spark, sf001, name).schema == schema


def test_views_answer_sql_like_the_jobs(spark, sf001):
    register_views(spark, sf001, ["purchases", "menu"])
    by_sql = spark.sql("SELECT customer_id, sum(price) AS total_sales FROM purchases JOIN menu USING (product_id) "
                       "GROUP BY customer_id")
    assert sorted(by_sql.collect()) == sorted(loyalty.customer_spend(spark, sf001).collect())


def test_mapped_frames_are_cast_to_declared_types(spark):
    df = spark.createDataFrame([(1, "sushi", 10)], "product_id int, product_name string, price long")
    assert load(spark, {"menu": df}, "menu").schema == SCHEMAS["menu"]


def test_missing_table_is_an_error(spark, sf001):
    with pytest.raises(KeyError):
        load(spark, {}, "menu")


def test_shared_folders_follow_the_session_checkpoint_dir(spark):
    from bizlens.sources.tables import fresh_dir, shared_dir

    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    path = shared_dir(spark, "tables", "x")
    assert path.rstrip("/").endswith("/tables/x")
    assert path.startswith(base.rstrip("/"))
    a, b = fresh_dir(spark, "streams"), fresh_dir(spark, "streams")
    assert a != b and a.startswith(shared_dir(spark, "streams"))
