"""Find long passages that occur in several documents, with sparse suffix arrays.

A full suffix array has an entry for every word.  Here only suffixes that start
at minimisers stay: in every run of ``_REACH`` word positions the one whose next
``_GRAM`` words hash lowest.  The choice depends on content alone, so two texts
that share a passage of ``MIN_WORDS`` words keep the same suffix in it, with at
least ``_PREFIX`` shared words ahead.

The suffixes stand in two orders: by the words that follow, and by those before.  So
each one lies next to the suffixes that agree with it furthest to the right and to
the left.  Both orders are range-partitioned by their whole sort key, which spreads a
very frequent beginning over several tasks and keeps neighbours together; those on two
sides of a partition's edge are brought together afterwards.  Neighbours from different
texts are compared word by word along the whole alignment, and every common run of at
least ``MIN_WORDS`` words is reported.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.frames import stored
from encore.llm.textarrays import span_hashes, text_chunks, window_hashes, window_starts, words
from encore.sources.tables import read_table

MIN_WORDS = 50
_REACH, _GRAM = 24, 8
_PREFIX = MIN_WORDS - _REACH + 1


def _word_hashes(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    for row, data, bounds in text_chunks(texts):
        starts, ends, first = words(data, bounds)
        yield row, span_hashes(data, starts, ends), first


def _minimisers(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Word numbers of the kept suffixes of a chunk's texts, in order."""
    runs, _ = window_starts(first, MIN_WORDS)
    if not len(runs):
        return runs
    # The word number in the low bits tells where a minimum lies, and makes the
    # first of equal ones the smallest.
    bits = np.uint64(max(len(hashes), 2).bit_length())
    low = (window_hashes(hashes, _GRAM) >> bits << bits) | np.arange(len(hashes) - _GRAM + 1, dtype=np.uint64)
    for step in (1, 2, 4, 8, 8):  # minima of 2, 4, 8, 16 and 24 positions
        low = np.minimum(low[:-step], low[step:])
    mask = (np.uint64(1) << bits) - np.uint64(1)
    # A text's last run starts MIN_WORDS before its end; later suffixes are too short.
    return np.unique(low[runs] & mask).astype(np.int64)


def _context(hashes: np.ndarray, places: np.ndarray, step: int, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Eight groups of three words from ``places`` on, in steps to the right or
    left, one byte each; the nearest weighs most.  Groups outside the text are 0."""
    codes = (window_hashes(hashes, 3) >> np.uint64(56)).astype(np.uint64)
    out = np.zeros(len(places), np.uint64)
    for i in range(8):
        at = places + step * i
        inside = (at >= low) & (at + 3 <= high)
        out = (out << np.uint64(8)) | np.where(inside, codes[np.where(inside, at, 0)], np.uint64(0))
    return out


def _suffixes(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each kept suffix once for either order; the last bit of ``prefix`` tells which."""
    for part in parts:
        for row, hashes, first in _word_hashes(part.column(0)):
            at = _minimisers(hashes, first)
            if not len(at):
                continue
            owner = np.searchsorted(first, at, "right") - 1
            low, high = first[owner], first[owner + 1]
            prefix = window_hashes(hashes, _PREFIX)[at] | np.uint64(1)
            text_id, place = part.column(1).take(pa.array(owner + row)), pa.array((at - low).astype(np.int32))
            for order, context in enumerate((_context(hashes, at + _PREFIX, 3, low, high), _context(hashes, at - 3, -3, low, high))):
                keys = (pa.array(c.view(np.int64)) for c in (prefix ^ np.uint64(order), context))
                yield pa.RecordBatch.from_arrays([*keys, text_id, place], ["prefix", "context", "text_id", "at"])


_NEAR = pa.schema([("x", pa.int64()), ("y", pa.int64()), ("shift", pa.int32()), ("context", pa.int64()), ("at", pa.int32())])


def _edge(rows: list[np.ndarray]) -> pa.RecordBatch:
    prefix, context, text, at = rows
    return pa.RecordBatch.from_arrays([pa.array(prefix), pa.array(text), pa.nulls(len(at), pa.int32()), pa.array(context), pa.array(at)], schema=_NEAR)


def _neighbours(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each sorted suffix with the nearest ones from another text before and after
    it, if they begin alike: (x, y, shift), the larger text first.

    Rows with a NULL shift are suffixes whose neighbours may lie beyond the
    partition's edges: x is the prefix, y the text.  They are those of the first and
    of the last text, each with the next suffix further inside.
    """
    held: list[np.ndarray] | None = None
    inside = False
    for part in parts:
        if not len(part):
            continue
        rows = [c.to_numpy() for c in part.columns]
        if held is not None:
            rows = [np.concatenate(c) for c in zip(held, rows, strict=True)]
        prefix, _, text, at = rows
        new = np.ones(len(at), bool)
        new[1:] = (prefix[1:] != prefix[:-1]) | (text[1:] != text[:-1])
        # Equal texts lie together; one of them is enough.
        fresh = new.copy()
        fresh[1:] |= at[1:] != at[:-1]
        new = new[fresh]
        prefix, _, text, at = rows = [c[fresh] for c in rows]
        starts, run = np.flatnonzero(new), np.cumsum(new) - 1
        own, other = np.tile(np.arange(len(at)), 2), np.concatenate([starts[run] - 1, np.append(starts[1:], -1)[run]])
        alike = (other >= 0) & (prefix[own] == prefix[other])
        own, other = own[alike], other[alike]
        turned = text[own] < text[other]
        x, y = np.where(turned, other, own), np.where(turned, own, other)
        yield pa.RecordBatch.from_arrays([pa.array(text[x]), pa.array(text[y]), pa.array(at[x] - at[y]), pa.nulls(len(x), pa.int64()), pa.nulls(len(x), pa.int32())], schema=_NEAR)
        if not inside and len(starts) > 1:
            inside = True
            yield _edge([c[: starts[1] + 1] for c in rows])
        # The next batch may go on with the same text.
        held = [c[max(starts[-1] - 1, 0) :] for c in rows]
    if held is not None:
        yield _edge(held)


def _across(edges: pa.Table) -> pa.Table:
    """The pairs among the suffixes at the edges of all partitions."""
    rows = edges.select(["x", "context", "y", "at"]).sort_by([(c, "ascending") for c in ("x", "context", "y", "at")])
    found = pa.Table.from_batches(_neighbours(iter(rows.combine_chunks().to_batches())), _NEAR)
    return found.filter(found["shift"].is_valid()).select(["x", "y", "shift"])


def _extended(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(x, y, shifts, text_x, text_y) to the common runs: (text_id, low, high)."""
    for part in parts:
        for start in range(0, len(part), 128):
            rows = part.slice(start, 128)
            sides = []
            for c in (3, 4):
                sides.append([h[first[i] : first[i + 1]] for _, h, first in _word_hashes(rows.column(c)) for i in range(len(first) - 1)])
            found: list[tuple[int, int, int]] = []
            for x, y, shifts, a, b in zip(rows.column(0).to_pylist(), rows.column(1).to_pylist(), rows.column(2).to_pylist(), *sides, strict=True):
                for shift in shifts:
                    low, high = max(0, shift), min(len(a), len(b) + shift)
                    same = np.zeros(high - low + 2, np.int8)
                    same[1:-1] = a[low:high] == b[low - shift : high - shift]
                    turns = np.flatnonzero(np.diff(same)) + low
                    for first, last in zip(turns[::2].tolist(), turns[1::2].tolist(), strict=True):
                        if last - first >= MIN_WORDS:
                            found += [(x, first, last), (y, first - shift, last - shift)]
            columns = list(zip(*found, strict=True)) or [[], [], []]
            yield pa.RecordBatch.from_arrays([pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int32()), pa.array(columns[2], pa.int32())], ["text_id", "low", "high"])


def _united(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Overlapping spans of a text become one."""
    for part in parts:
        out = []
        for text_id, spans in zip(part.column(0).to_pylist(), part.column(1).to_pylist(), strict=True):
            merged: list[dict] = []
            for span in sorted(spans, key=lambda s: s["low"]):
                if merged and span["low"] <= merged[-1]["high"]:
                    merged[-1]["high"] = max(merged[-1]["high"], span["high"])
                else:
                    merged.append(dict(span))
            out.append({"text_id": text_id, "passages": merged})
        yield pa.RecordBatch.from_pylist(out, part.schema.set(1, pa.field("passages", part.schema.field(1).type)))


def repeated_passages(docs: DataFrame) -> DataFrame:
    """The documents that share a passage of at least ``MIN_WORDS`` words with
    another one: ``docs`` without ``text`` and with ``passages``.

    ``passages`` is an array of ``(low, high)``: the word numbers where each
    passage starts and where it has ended, in order and without overlap.  Words are
    separated by white space, and A-Z count as a-z.  What repeats only within one
    document is not reported; a document with equal copies is one passage as a
    whole.  NULL and short texts have none.

    Each reported passage is shared word for word.  Where several texts share
    different parts of it, an end can fall a word or two short.
    """
    spark = docs.sparkSession
    others = [c for c in docs.columns if c.lower() not in ("text", "passages")]
    texts = docs.where("text is not null").select(F.xxhash64("text").alias("text_id"), "text")
    suffixes = texts.select("text", "text_id").mapInArrow(_suffixes, "prefix bigint, context bigint, text_id bigint, at int")
    order = ("prefix", "context", "text_id")
    parts = 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = suffixes.repartitionByRange(parts, *order).sortWithinPartitions(*order, "at")
    found = stored(ordered.mapInArrow(_neighbours, "x bigint, y bigint, shift int, context bigint, at int").distinct())
    # A few rows for each partition.
    across = _across(found.where("shift is null").toArrow())
    pairs = found.where("shift is not null").select("x", "y", "shift").union(spark.createDataFrame(across, "x bigint, y bigint, shift int"))
    pairs = stored(pairs.groupBy("x", "y").agg(F.collect_set("shift").alias("shifts")))
    involved = pairs.select(F.explode(F.array("x", "y")).alias("text_id")).distinct()
    known = stored(texts.join(involved, "text_id", "left_semi").groupBy("text_id").agg(F.first("text").alias("text")))
    for side in ("x", "y"):
        pairs = pairs.join(known.select(F.col("text_id").alias(side), F.col("text").alias(f"text_{side}")), side)
    spans = pairs.select("x", "y", "shifts", "text_x", "text_y").mapInArrow(_extended, "text_id bigint, low int, high int")
    copies = texts.groupBy("text_id").agg(F.count(F.lit(1)).alias("n"), F.first(F.size(F.regexp_extract_all("text", F.lit("[^ \\t-\\r]+"), F.lit(0)))).alias("size"))
    whole = copies.where(f"n > 1 and size >= {MIN_WORDS}").select("text_id", F.lit(0).alias("low"), F.col("size").alias("high"))
    spans = spans.union(whole).groupBy("text_id").agg(F.collect_set(F.struct("low", "high")).alias("passages"))
    spans = spans.mapInArrow(_united, "text_id bigint, passages array<struct<low: int, high: int>>")
    rows = docs.select(F.struct(F.lit(0).alias("_"), *others).alias("others"), F.xxhash64("text").alias("text_id"))
    return rows.join(spans, "text_id").select(*(F.col("others")[c].alias(c) for c in others), "passages")


def repeated_passages_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """``doc_id, n_repeated, passages`` of every document that shares a passage."""
    found = repeated_passages(read_table(spark, source_dir, "documents").select("doc_id", "text"))
    length = F.aggregate("passages", F.lit(0), lambda total, p: total + p["high"] - p["low"])
    return found.select("doc_id", length.alias("n_repeated"), "passages")
