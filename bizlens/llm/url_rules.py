"""Allow and block rules for URLs, looked up in a trie.

The trie's first levels are host labels from the right (``com``, ``example``,
``www``), the next ones path segments, so one walk finds every rule that fits
a URL. The most specific rule decides: the longest host, then the longest path.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: (verdict, host, path) of the rules applied by default.
RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)
#: More rules than this are no longer sent to every executor.
MAX_RULES = 1_000_000

_PATHS, _TAILS = "/paths", "/tails"  # no host label or path segment contains a slash


def build_trie(rules: Sequence[tuple[str, str, str]]) -> dict:
    """Nested dictionaries: host labels from the right, then ``_PATHS``, then path segments.

    ``_TAILS`` of a path node maps what may follow there to (rule, verdict); it
    is empty for a rule that ends with the node's slash. Where one host and
    path is both allowed and blocked, it is blocked.
    """
    trie: dict = {}
    for verdict, host, path in rules:
        node = trie
        for label in reversed(host.lower().split(".")):
            node = node.setdefault(label, {})
        node = node.setdefault(_PATHS, {})
        *segments, tail = path.split("/")
        for segment in segments:
            node = node.setdefault(segment, {})
        tails = node.setdefault(_TAILS, {})
        if tails.get(tail, ("", "allow"))[1] != "block":
            tails[tail] = (host + path, verdict)
    return trie


def longest_match(trie: dict, host: str, path: str) -> tuple[str, str] | None:
    """(rule, verdict) of the most specific rule for a host and path, or None."""
    starts, node = [], trie
    for label in reversed(host.split(".")):
        node = node.get(label)
        if node is None:
            break
        if _PATHS in node:
            starts.append(node[_PATHS])
    segments = path.split("/")
    for node in reversed(starts):
        best = None
        for k, segment in enumerate(segments):
            if tails := node.get(_TAILS):
                rest = "/".join(segments[k:])
                fitting = [t for t in tails if rest.startswith(t)]
                if fitting:
                    best = tails[max(fitting, key=len)]
            # a segment counts as passed only if a slash follows it
            if k == len(segments) - 1 or segment not in node:
                break
            node = node[segment]
        if best:
            return best
    return None


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str, str]] = RULES, otherwise: str = "allow") -> DataFrame:
    """Judge the ``url`` of every page.

    Returns one row per input row: ``page_id``, ``host``, ``path``, ``rule``
    (host and path of the rule that decided, or NULL) and ``verdict`` (the
    rule's, or ``otherwise``). A rule fits its host and all subdomains where
    the path starts with the rule's path. Null urls and urls without ``://``
    have an empty host and path and fit no rule. Other columns are ignored.
    """
    if len(rules) > MAX_RULES:
        raise ValueError(f"{len(rules)} rules are too many to send to every executor; the most is {MAX_RULES}")
    trie = pages.sparkSession.sparkContext.broadcast(build_trie(rules))

    @F.pandas_udf("rule string, verdict string")
    def match(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for hosts, paths in batches:
            found = [longest_match(trie.value, h, p) or (None, otherwise) for h, p in zip(hosts, paths)]
            yield pd.DataFrame(found, columns=["rule", "verdict"], dtype=object)

    url = F.col("url").cast("string")
    judged = pages.select("page_id", url_host(url).alias("host"), url_path(url).alias("path"))
    return judged.withColumn("found", match("host", "path")).select(
        "page_id", "host", "path", "found.rule", "found.verdict")


def judge_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge every page of the ``pages`` table in ``data_dir`` by :data:`RULES`."""
    return judge_urls(spark.read.parquet(f"{data_dir.rstrip('/')}/pages.parquet"))
