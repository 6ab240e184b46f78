import datetime as dt
import os

import pyarrow.parquet as pq
import pytest

from bizlens.plans import delivery, ledger, subscription
from bizlens.streaming.courier_load import run_courier_load
from bizlens.streaming.running_balance import run_running_balance, running_balance_stream
from bizlens.streaming.snapshots import touched_only
from bizlens.streaming.upserts import merge_current_plan, merge_month_end, month_end_balances
from bizlens.sources.tables import load
from tests.compare import normalise


def _split(src: str, out_dir: str, parts: int, *, repeat_first: bool = False) -> list[str]:
    """Cut a table into ``parts`` files in file order (so late rows stay late);
    optionally append the first file's rows to the last file again, which
    replays records in a later batch."""
    table = pq.read_table(src)
    n = table.num_rows
    paths = []
    os.makedirs(out_dir, exist_ok=True)
    for i in range(parts):
        chunk = table.slice(i * n // parts, (i + 1) * n // parts - i * n // parts)
        if repeat_first and i == parts - 1:
            import pyarrow as pa
            chunk = pa.concat_tables([chunk, table.slice(0, n // parts)])
        path = os.path.join(out_dir, f"part-{i:03d}.parquet")
        pq.write_table(chunk, path)
        paths.append(path)
    return paths


def _same(a, b):
    assert normalise([tuple(r) for r in a.collect()]) == normalise([tuple(r) for r in b.collect()])


def test_courier_stream_matches_batch_and_survives_restart(spark, odd, scratch_dir):
    src_dir = os.path.join(scratch_dir, "dispatch")
    parts = _split(os.path.join(odd, "runner_orders.parquet"), os.path.join(scratch_dir, "staging"), 3,
                   repeat_first=True)
    os.makedirs(src_dir)
    table, ckpt = os.path.join(scratch_dir, "table"), os.path.join(scratch_dir, "ckpt")
    for p in parts[:2]:
        os.link(p, os.path.join(src_dir, os.path.basename(p)))
    run_courier_load(spark, src_dir, table, ckpt, max_files_per_trigger=1)
    # restart: the last file (which repeats the first file's records) arrives later
    os.link(parts[2], os.path.join(src_dir, os.path.basename(parts[2])))
    out = run_courier_load(spark, src_dir, table, ckpt, max_files_per_trigger=1)
    _same(out, delivery.success_by_courier(spark, odd))


def test_running_balance_stream_matches_batch(spark, odd, scratch_dir):
    src_dir = os.path.join(scratch_dir, "txns")
    parts = _split(os.path.join(odd, "customer_transactions.parquet"), os.path.join(scratch_dir, "staging"), 4)
    os.makedirs(src_dir)
    root, ckpt = os.path.join(scratch_dir, "table"), os.path.join(scratch_dir, "ckpt")
    for p in parts[:3]:
        os.link(p, os.path.join(src_dir, os.path.basename(p)))
    run_running_balance(spark, src_dir, root, ckpt, max_files_per_trigger=2)
    os.link(parts[3], os.path.join(src_dir, os.path.basename(parts[3])))
    out = run_running_balance(spark, src_dir, root, ckpt, max_files_per_trigger=2)
    _same(out, ledger.running_balance(spark, odd))


def test_month_end_merge_is_idempotent_and_order_free(spark, odd, scratch_dir):
    parts = _split(os.path.join(odd, "customer_transactions.parquet"), os.path.join(scratch_dir, "staging"), 3)
    root = os.path.join(scratch_dir, "table")
    batches = [(os.path.basename(p), p) for p in reversed(parts)]
    merge_month_end(spark, root, batches[:2])
    out = merge_month_end(spark, root, batches)  # first two are skipped as already merged
    _same(out, ledger.month_end_balance(spark, odd))
    again = merge_month_end(spark, root, batches)
    _same(again, ledger.month_end_balance(spark, odd))


def test_current_plan_merge_equals_latest_snapshot(spark, odd, scratch_dir):
    parts = _split(os.path.join(odd, "subscriptions.parquet"), os.path.join(scratch_dir, "staging"), 3)
    plans = load(spark, odd, "plans")
    root = os.path.join(scratch_dir, "table")
    batches = [(os.path.basename(p), p) for p in (parts[2], parts[0], parts[1])]
    out = merge_current_plan(spark, root, batches + batches[:1], plans)
    latest = load(spark, odd, "subscriptions").agg({"start_date": "max"}).first()[0]
    expected = subscription.current_plans(spark, odd, latest).select("customer_id", "plan_id", "plan_name",
                                                                      "start_date")
    _same(out, expected)


def _transactions(spark, rows):
    # transactions made up for the test
    return spark.createDataFrame([(c, dt.date(2020, 1, 5), "deposit", n) for c, n in rows],
                                 "customer_id bigint, txn_date date, txn_type string, txn_amount int")


def test_balance_table_refuses_another_checkpoint(spark, scratch_dir):
    root = os.path.join(scratch_dir, "table")
    for k, rows in enumerate(([(1, 10)], [(2, 20)])):
        _transactions(spark, rows).write.parquet(os.path.join(scratch_dir, f"source{k}"))
    run_running_balance(spark, os.path.join(scratch_dir, "source0"), root, os.path.join(scratch_dir, "first"))
    with pytest.raises(ValueError, match="checkpoint"):
        run_running_balance(spark, os.path.join(scratch_dir, "source1"), root, os.path.join(scratch_dir, "second"))


def test_stream_reads_no_similarly_named_sibling(spark, scratch_dir):
    for name in ("customer_transactions.parquet", "customer_transactions.parquet_old"):
        _transactions(spark, [(1, 100)]).write.parquet(os.path.join(scratch_dir, name))
    assert [r["running_balance"] for r in running_balance_stream(spark, scratch_dir).collect()] == [100]


def _files(root):
    """Data files of a table with their inode numbers and times, by bucket."""
    found = {}
    for folder, _, names in os.walk(os.path.join(root, "data")):
        for name in names:
            if name.endswith(".parquet"):
                stat = os.stat(os.path.join(folder, name))
                found.setdefault(folder.rpartition("bucket=")[2], {})[os.path.join(folder, name)] = stat.st_ino, stat.st_mtime_ns
    return found


def test_a_merge_leaves_untouched_buckets_alone(spark, scratch_dir):
    root = os.path.join(scratch_dir, "table")
    merge_month_end(spark, root, [("first", _transactions(spark, [(c, c) for c in range(300)]))])
    before = _files(root)
    out = merge_month_end(spark, root, [("late", _transactions(spark, [(7, 1000), (7, 1)]))])
    after = _files(root)
    assert len(before) > 50
    assert sum(after[b] != before[b] for b in before) == 1
    assert all(after[b].items() >= before[b].items() for b in before)
    assert {r["customer_id"]: r["eom_balance"] for r in out.collect()} == {c: c for c in range(300)} | {7: 1008}


def test_a_merge_that_failed_is_done_again(spark, scratch_dir):
    from bizlens.streaming import snapshots

    root = os.path.join(scratch_dir, "table")
    merge_month_end(spark, root, [("first", _transactions(spark, [(1, 5)]))])
    table = snapshots.BucketedTable(spark, root, "customer_id")
    # the data of a merge whose commit never came
    _transactions(spark, [(1, 999)]).write.parquet(f"{root}/data/v=2/bucket=0")
    assert [r["eom_balance"] for r in table.read().collect()] == [5]
    out = merge_month_end(spark, root, [("second", _transactions(spark, [(1, 5)])), ("none", _transactions(spark, []))])
    assert [r["eom_balance"] for r in out.collect()] == [10]
    assert table.applied_batches() == {"first", "second", "none"}


def test_a_merge_shuffles_stored_rows_once(spark):
    fold = touched_only(month_end_balances, "customer_id", ["customer_id", "month", "net", "amounts"])
    columns = "bucket int, customer_id bigint, month date, net bigint, amounts bigint"
    # monthly sums made up for the test
    changes = spark.createDataFrame([(0, 1, dt.date(2020, 1, 1), 5, 1)], columns)
    stored = spark.createDataFrame([(0, 1, dt.date(2020, 1, 1), 3, 1), (0, 2, dt.date(2020, 1, 1), 4, 1)], columns)
    for updated in (fold(None, changes), fold(stored, changes)):
        assert updated._jdf.queryExecution().executedPlan().toString().count("Exchange ") == 1


def test_later_batches_leave_stored_rows_without_a_customer_as_they_are(spark, scratch_dir):
    root = os.path.join(scratch_dir, "table")
    batches = [(str(k), _transactions(spark, rows)) for k, rows in enumerate(
        ([(None, 10), (1, 5), (2, 1)], [(None, 20), (1, 7), (1, 7)], [(1, 1)], []))]
    out = merge_month_end(spark, root, batches)
    assert sorted((r["customer_id"] or 0, r["eom_balance"]) for r in out.collect()) == [(0, 10), (0, 20), (1, 20), (2, 1)]


def test_arrivals_hold_every_row_once(spark, odd):
    from bizlens.sources import SCHEMAS
    from bizlens.streaming.snapshots import arrivals

    path = os.path.join(odd, "customer_transactions.parquet")
    parts = arrivals(spark, path, SCHEMAS["customer_transactions"], 4)
    counts = [part.count() for _, part in parts]
    assert sum(counts) == pq.read_table(path).num_rows and min(counts) > 0 and len({name for name, _ in parts}) == 4
    last = [part.agg({"txn_date": "max"}).first()[0] for _, part in parts[:-1]]
    first = [part.agg({"txn_date": "min"}).first()[0] for _, part in parts[1:]]
    assert any(a > b for a, b in zip(last, first))  # some rows come late
