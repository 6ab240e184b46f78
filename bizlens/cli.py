"""Command line: list the jobs, or run one and write its result as Parquet.

    python -m bizlens list
    python -m bizlens run ledger.running_balance --data /data/bank --out /out/balances
    python -m bizlens run loyalty.points --data /data/diner --out /out/points --param rate=20
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
from collections.abc import Callable, Sequence
from typing import get_args, get_origin, get_type_hints

from pyspark.sql import DataFrame

from bizlens.plans import allocation, audit, churn, delivery, kitchen, ledger, loyalty, reports, retail, subscription, views
from bizlens.streaming import courier_load, running_balance, upserts

AREAS = {"loyalty": loyalty, "delivery": delivery, "subscription": subscription, "allocation": allocation,
         "kitchen": kitchen, "ledger": ledger, "retail": retail, "reports": reports, "audit": audit, "views": views,
         "churn": churn}
INCREMENTAL = {
    "streaming.courier_load": courier_load.courier_load_stream,
    "streaming.running_balance": running_balance.running_balance_stream,
    "streaming.month_end_upsert": upserts.month_end_upsert,
    "streaming.current_plan_upsert": upserts.current_plan_upsert,
}


def jobs() -> dict[str, Callable[..., DataFrame]]:
    """Every job taking ``(spark, data, ...)`` and returning a DataFrame, by ``area.name``."""
    found: dict[str, Callable[..., DataFrame]] = {}
    for area, module in AREAS.items():
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            sig = inspect.signature(fn)
            if [p for p in sig.parameters][:2] == ["spark", "data"] and sig.return_annotation == "DataFrame":
                found[f"{area}.{name}"] = fn
    found.update(INCREMENTAL)
    return dict(sorted(found.items()))


def _converted(raw: str, kind: object) -> object:
    """A command-line value as the type that the job declares for it."""
    inner = [k for k in get_args(kind) if k is not type(None)]
    if get_origin(kind) is Sequence:
        return [_converted(v, inner[0]) for v in raw.split(",")]
    if get_origin(kind) is dict:
        return {name: _converted(v, inner[1]) for name, _, v in (item.partition(":") for item in raw.split(","))}
    if inner:  # an optional value
        return _converted(raw, inner[0])
    if kind is bool:
        return raw.lower() in ("1", "true", "yes")
    return dt.date.fromisoformat(raw) if kind is dt.date else kind(raw)


def _parse_param(text: str, fn: Callable) -> tuple[str, object]:
    key, _, raw = text.partition("=")
    return key, _converted(raw, get_type_hints(fn)[key])


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="bizlens", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job and write its result")
    run.add_argument("job")
    run.add_argument("--data", required=True, help="folder holding one Parquet table per name")
    run.add_argument("--out", required=True, help="where to write the result (replaced if present)")
    run.add_argument("--param", action="append", default=[], help="job parameter as name=value")
    run.add_argument("--master", default=None, help="Spark master, for local runs")
    args = parser.parse_args(argv)

    if args.command == "list":
        for name, fn in jobs().items():
            doc = (inspect.getdoc(fn) or "").splitlines()
            print(f"{name:45s} {doc[0] if doc else ''}")
        return 0

    from bizlens.session import build_session
    from pyspark.sql import SparkSession

    fn = jobs()[args.job]
    spark = build_session(args.master) if args.master else SparkSession.builder.getOrCreate()
    params = dict(_parse_param(p, fn) for p in args.param)
    fn(spark, args.data, **params).write.mode("overwrite").parquet(args.out)
    return 0
