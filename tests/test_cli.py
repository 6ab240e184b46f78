import os
from decimal import Decimal

from bizlens import cli
from bizlens.plans import delivery, ledger, loyalty, subscription


def test_lists_every_area(capsys):
    assert cli.main(["list"]) == 0
    out = capsys.readouterr().out
    for name in ("loyalty.points", "delivery.clean_items", "ledger.running_balance", "reports.ledger_report",
                 "streaming.courier_load"):
        assert name in out


def test_run_writes_the_result_with_parameters(spark, sf001, scratch_dir):
    out = os.path.join(scratch_dir, "points")
    assert cli.main(["run", "loyalty.points", "--data", sf001, "--out", out, "--param", "rate=20"]) == 0
    written = sorted(tuple(r) for r in spark.read.parquet(out).collect())
    assert written == sorted(tuple(r) for r in loyalty.points(spark, sf001, rate=20).collect())


def test_list_and_date_parameters(spark, sf001, scratch_dir):
    out = os.path.join(scratch_dir, "journeys")
    cli.main(["run", "subscription.journeys", "--data", sf001, "--out", out, "--param", "customers=1,2"])
    assert {r["customer_id"] for r in spark.read.parquet(out).collect()} <= {1, 2}
    out = os.path.join(scratch_dir, "snapshot")
    cli.main(["run", "subscription.snapshot", "--data", sf001, "--out", out, "--param", "as_of=2021-06-30"])
    import datetime as dt
    expected = subscription.snapshot(spark, sf001, as_of=dt.date(2021, 6, 30))
    assert sorted(tuple(r) for r in spark.read.parquet(out).collect()) == sorted(tuple(r) for r in expected.collect())


def test_values_take_the_declared_type():
    assert cli._parse_param("out_path=/data/x,y", delivery.clean_items) == ("out_path", "/data/x,y")
    assert cli._parse_param("threshold=1.05", ledger.growth_share) == ("threshold", Decimal("1.05"))
