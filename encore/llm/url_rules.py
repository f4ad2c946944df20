"""Judge URLs by host and path rules with a sort-merge range join.

A host's canonical key is its labels in reverse order, each followed by a
separator, so a rule's host and all its subdomains form one interval of keys.
URLs are range-partitioned and sorted by that key.  Each partition gets the
rules whose interval touches it and sweeps both in key order, holding the rules
that enclose the current position on a stack.  A host with very many URLs is
spread over several partitions, because the path is part of the sort order.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.frames import stored
from encore.sources.tables import read_table

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Ends a label in a key; the next character closes the interval of a prefix.
_END, _AFTER = "\x01", "\x02"

RULES_SCHEMA = "host string, path string, verdict string"


def url_host(url: Column) -> Column:
    """From after the first ``://`` to the next ``/``, ``?`` or ``#``; A-Z in
    lower case; empty for NULL or a URL without ``://``."""
    return F.coalesce(F.translate(F.regexp_extract(url, "(?s)^.*?://([^/?#]*)", 1), _UPPER, _LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, "(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def host_key(host: Column) -> Column:
    return F.concat(F.array_join(F.reverse(F.split(host, "\\.", -1)), _END), F.lit(_END))


def _sweep(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rules and URLs in order of partition and key; a rule comes before the
    URLs of its interval.  Stack entries: (key, {path: (rule, verdict)})."""
    stack: list[tuple[str, dict[str, tuple[str, str]]]] = []
    at = None
    for part in parts:
        ids, rules, verdicts = [], [], []
        columns = part.to_pydict()
        for piece, key, path, row, rule, verdict in zip(*(columns[c] for c in ("piece", "key", "path", "row", "rule", "verdict")), strict=True):
            if piece != at:
                stack, at = [], piece
            while stack and not key.startswith(stack[-1][0]):
                stack.pop()
            if row is None:
                if not stack or stack[-1][0] != key:
                    stack.append((key, {}))
                old = stack[-1][1].get(path)
                if old is None or verdict == "block":
                    stack[-1][1][path] = (rule, verdict)
                continue
            best = None
            for _, by_path in stack:
                for size in {len(p) for p in by_path}:
                    found = by_path.get(path[:size])
                    if found and (best is None or len(found[0]) >= len(best[0])):
                        best = found
            ids.append(row)
            rules.append(best and best[0])
            verdicts.append(best and best[1])
        yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(rules, pa.string()), pa.array(verdicts, pa.string())], ["row", "rule", "verdict"])


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """``page_id, host, path, rule, verdict`` for every row of ``pages(page_id, url)``.

    ``rules(host, path, verdict)``: a rule fits its host and all subdomains of
    it where the URL's path starts with the rule's.  Of several the longest
    wins (host and path together), of equals the one for the deeper host, and
    a repeated rule blocks if any of its rows does.  Without a rule, ``rule``
    is NULL and the verdict ``default``.  Rules with a NULL host are ignored; a
    NULL path counts as empty.
    """
    spark = pages.sparkSession
    host, path = url_host(F.col("url")), url_path(F.col("url"))
    urls = pages.select("page_id", host.alias("host"), path.alias("path")).withColumn("key", host_key(F.col("host")))
    urls = urls.repartitionByRange(int(spark.conf.get("spark.sql.shuffle.partitions")), "key", "path", "page_id")
    urls = stored(urls.select("*", F.monotonically_increasing_id().alias("row"), F.spark_partition_id().alias("piece")))
    # One row for each partition, whatever the number of URLs.
    pieces = urls.groupBy("piece").agg(F.min("key").alias("low"), F.max("key").alias("high")).orderBy("piece").collect()
    lows, highs = [p.low for p in pieces], [p.high for p in pieces]

    def touched(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            for rule in part.to_pylist():
                first, last = bisect_left(highs, rule["key"]), bisect_right(lows, rule["key"][: -len(_END)] + _AFTER)
                if first < last:
                    yield pa.RecordBatch.from_pylist([rule | {"piece": p.piece} for p in pieces[first:last]], schema)

    text = F.coalesce("path", F.lit(""))
    known = rules.where("host is not null").select(
        host_key(F.translate("host", _UPPER, _LOWER)).alias("key"), text.alias("path"), F.lit(None).cast("bigint").alias("row"),
        F.concat("host", text).alias("rule"), "verdict",
    )
    schema = pa.schema([("piece", pa.int32()), ("key", pa.string()), ("path", pa.string()), ("row", pa.int64()), ("rule", pa.string()), ("verdict", pa.string())])
    placed = known.mapInArrow(touched, "piece int, key string, path string, row bigint, rule string, verdict string")
    none = F.lit(None).cast("string")
    both = placed.unionByName(urls.select("piece", "key", "path", "row", none.alias("rule"), none.alias("verdict")))
    judged = (
        both.repartition(max(1, len(pieces)), "piece")
        .sortWithinPartitions("piece", "key", F.col("row").asc_nulls_first())
        .mapInArrow(_sweep, "row bigint, rule string, verdict string")
    )
    return urls.join(judged, "row").select("page_id", "host", "path", "rule", F.coalesce("verdict", F.lit(default)).alias("verdict"))


def url_rules_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Judge every crawled page by the crawl's standing host and path rules."""
    rules = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]
    return judge_urls(read_table(spark, source_dir, "pages").select("page_id", "url"), spark.createDataFrame(rules, RULES_SCHEMA))
