"""Remove lines that many documents share, with levelled runs of line hashes.

The store of known lines is a set of runs.  A run is a Parquet folder of
``(key, docs)`` sorted by key: a line's 64-bit hash and the number of documents
that held it.  A new batch of documents anti-joins the lines already known to be
common, then adds its own counts as a new run on level 0.  When a level holds
``fanout`` runs they are merged into one run on the next level, so a key is
rewritten once for each level and a lookup reads few runs.

A line's key is the line without white space at both ends and with A-Z as a-z.
A batch of documents, like every document in it, may be any size: counts are
combined in the map tasks, and only keys and line numbers are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.frames import stored, text_key, unused
from encore.llm.textarrays import lines, span_hashes, text_chunks, words
from encore.session import fresh_location
from encore.sources.tables import read_table


def _keyed_lines(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(row, line number, key) of all lines that have a key, by chunks of rows."""
    for row, data, bounds in text_chunks(texts):
        starts, ends, first = lines(data, bounds)
        word_starts, word_ends, _ = words(data, bounds)
        low, high = np.searchsorted(word_starts, starts), np.searchsorted(word_starts, ends)
        full = np.flatnonzero(high > low)
        keys = span_hashes(data, word_starts[low[full]], word_ends[high[full] - 1])
        owner = np.searchsorted(first, full, "right") - 1
        yield owner + row, full - first[owner], keys


def line_keys(docs: DataFrame, batches: int = 1) -> DataFrame:
    """``(batch, key)``: each document's distinct line keys.

    ``batch`` cuts the documents into ``batches`` parts by their text.
    """

    def extract(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            batch = part.column(1).to_numpy(zero_copy_only=False)
            for rows, _, keys in _keyed_lines(part.column(0)):
                order = np.lexsort((keys, rows))
                rows, keys = rows[order], keys[order]
                new = np.ones(len(rows), bool)
                new[1:] = (rows[1:] != rows[:-1]) | (keys[1:] != keys[:-1])
                yield pa.RecordBatch.from_arrays([pa.array(batch[rows[new]]), pa.array(keys[new].view(np.int64))], ["batch", "key"])

    batch = F.pmod(F.xxhash64("text"), F.lit(batches)).cast("int")
    return docs.select("text", batch.alias("batch")).mapInArrow(extract, "batch int, key bigint")


class LineRuns:
    """The levelled runs of one store, in a new folder of the shared root."""

    def __init__(self, spark: SparkSession, min_docs: int, fanout: int = 4):
        self.spark, self.min_docs, self.fanout = spark, min_docs, fanout
        self.folder = fresh_location(spark, "line-runs")
        self.levels: list[list[str]] = []
        self._written = 0

    def _write(self, counts: DataFrame, level: int) -> None:
        path = f"{self.folder}/level{level}-run{self._written}"
        self._written += 1
        counts.sortWithinPartitions("key").write.parquet(path)
        while len(self.levels) <= level:
            self.levels.append([])
        self.levels[level].append(path)

    def _merged(self, paths: list[str]) -> DataFrame:
        runs = reduce(DataFrame.union, [self.spark.read.schema("key bigint, docs bigint").parquet(p) for p in paths])
        return runs.groupBy("key").agg(F.sum("docs").alias("docs"))

    def common(self) -> DataFrame | None:
        """``key`` of the lines found in at least ``min_docs`` documents so far."""
        paths = [p for level in self.levels for p in level]
        return self._merged(paths).where(F.col("docs") >= self.min_docs).select("key") if paths else None

    def add(self, keys: DataFrame) -> None:
        """Add a batch's distinct ``key`` of each document.

        Keys already known to be common need no further counting.
        """
        counts = keys.groupBy("key").agg(F.count(F.lit(1)).alias("docs"))
        known = self.common()
        self._write(counts if known is None else counts.join(known, "key", "left_anti"), 0)
        level = 0
        while level < len(self.levels) and len(self.levels[level]) >= self.fanout:
            full, self.levels[level] = self.levels[level], []
            self._write(self._merged(full), level + 1)
            level += 1


def drop_lines(docs: DataFrame, common: DataFrame) -> DataFrame:
    """``docs`` with every line whose key is in ``common(key)`` taken out of ``text``.

    Adds ``n_lines`` (before) and ``n_dropped``.  A NULL text stays NULL and
    counts as one empty line.  Other columns pass through; rows may repeat.
    """

    def extract(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            for rows, numbers, keys in _keyed_lines(part.column(0)):
                at = pa.array(rows)
                yield pa.RecordBatch.from_arrays(
                    [part.column(1).take(at), part.column(2).take(at), pa.array(numbers.astype(np.int32)), pa.array(keys.view(np.int64))],
                    ["a", "b", "line", "key"],
                )

    key = text_key(F.col("text"))
    found = docs.select("text", key["a"].alias("a"), key["b"].alias("b")).mapInArrow(extract, "a bigint, b bigint, line int, key bigint")
    hits = found.join(common, "key", "left_semi").groupBy("a", "b").agg(F.collect_set("line").alias("gone"))
    mark, gone, split = (unused(docs, c) for c in ("text_key", "gone", "split_text"))
    hits = hits.select(F.struct("a", "b").alias(mark), F.col("gone").alias(gone))
    joined = docs.withColumn(mark, key).join(hits, mark, "left")
    joined = joined.withColumn(split, F.split(F.coalesce("text", F.lit("")), "\n", -1))
    kept = F.array_except(F.sequence(F.lit(0), F.size(split) - 1), F.col(gone))
    text = F.when(F.col(gone).isNull(), F.col("text")).otherwise(F.array_join(F.transform(kept, lambda i: F.col(split)[i]), "\n"))
    others = [F.col(c) for c in docs.columns if c.lower() not in ("text", "n_lines", "n_dropped")]
    return joined.select(
        *others,
        text.alias("text"),
        F.size(split).cast("bigint").alias("n_lines"),
        F.greatest(F.size(gone), F.lit(0)).cast("bigint").alias("n_dropped"),
    )


def dedup_lines(docs: DataFrame, min_docs: int = 10, batches: int = 3, fanout: int = 3) -> DataFrame:
    """Drop all lines found in at least ``min_docs`` documents, from every document.

    Documents go through the run store in ``batches`` parts, as they would when
    they arrive over time; the result does not depend on the parts.
    """
    keys = stored(line_keys(docs, batches))
    runs = LineRuns(docs.sparkSession, min_docs, fanout)
    for batch in range(batches):
        runs.add(keys.where(F.col("batch") == batch).select("key"))
    return drop_lines(docs, runs.common())


def line_dedup_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document: lines before, lines dropped, and the digest of what stays."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    kept = F.sha2(F.coalesce("text", F.lit("")), 256)
    return dedup_lines(docs).select("doc_id", "n_lines", "n_dropped", kept.alias("kept_sha256"))
