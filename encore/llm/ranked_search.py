"""Rank documents for query items by their shared terms, with a document trie.

A term's weight grows with its rarity, its share of the score with its occurrences,
less in long documents (the BM25 form, in whole numbers, so that results are exact).

Only the items' own terms matter.  Every task turns its documents into vectors of
those terms, rarest first, and sorts them: documents with equal first terms share a
path of a trie, and below a node no term is rarer than its last one.  A node knows for
each term the most occurrences in one document below it, and the shortest of these
documents.  Both give an upper bound of any score below the node.  A depth-first walk
carries the items along and leaves an item behind where the bound is under its lowest
kept score.

Memory is bounded by ``TRIE_DOCS`` documents' vectors and by the size of one block of
items; more items than fit a block take another pass over the documents.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from encore.llm.textarrays import span_hashes, text_chunks, words
from encore.sources.tables import read_table

TOP = 20
#: Documents in one trie, and in a leaf.
TRIE_DOCS, LEAF_DOCS = 16384, 48
#: Items searched for in one pass, by number and by bytes of text.
BLOCK_ITEMS, BLOCK_BYTES = 512, 1 << 18
_CHUNK = 1 << 18
_NO_ID = (1 << 63) - 1

#: ASCII letters and digits, and all bytes of other characters.
_IS_TERM = np.zeros(256, bool)
for _low, _high in ((0x30, 0x3A), (0x41, 0x5B), (0x61, 0x7B), (0x80, 0x100)):
    _IS_TERM[_low:_high] = True


def _vectors(vocabulary: np.ndarray, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """By chunks of texts: each text's number of terms, and as three arrays the row,
    the term (its place in the sorted ``vocabulary``) and its occurrences there."""
    for _, data, bounds in text_chunks(texts, _CHUNK):
        starts, ends, first = words(data, bounds, _IS_TERM)
        hashes = span_hashes(data, starts, ends)
        if len(vocabulary):
            place = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
            known = np.flatnonzero(vocabulary[place] == hashes)
        else:
            place = known = np.empty(0, np.int64)
        rows = np.searchsorted(first, known, "right") - 1
        pairs, counts = np.unique(rows * len(vocabulary) + place[known], return_counts=True)
        yield np.diff(first), pairs // max(len(vocabulary), 1), pairs % max(len(vocabulary), 1), counts


@dataclass
class Queries:
    """One block of items: how often each holds each term, and the terms' weights.

    Terms are numbered from the rarest to the most frequent."""

    ids: list
    vocabulary: np.ndarray
    counts: np.ndarray
    documents: int = 0
    length: int = 0
    weights: np.ndarray = field(default_factory=lambda: np.empty(0, np.int64))
    order: np.ndarray = field(default_factory=lambda: np.empty(0, np.int64))

    def weigh(self, documents: int, length: int, frequency: np.ndarray) -> None:
        self.documents, self.length = documents, length
        by_rarity = np.lexsort((self.vocabulary, frequency))
        self.order = np.empty(len(by_rarity), np.int64)
        self.order[by_rarity] = np.arange(len(by_rarity))
        self.counts = np.ascontiguousarray(self.counts[:, by_rarity])
        self.weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * int(f) + 1))) for f in frequency[by_rarity]], np.int64)

    def shares(self, terms: np.ndarray, occurrences: np.ndarray, length_factor: np.ndarray) -> np.ndarray:
        """What one mention of each term in an item adds to a document's score."""
        return self.weights[terms] * ((1_000_000_000 * occurrences) // (1000 * occurrences + 12 * length_factor))


class Best:
    """The highest-scoring documents of every item seen so far."""

    def __init__(self, items: int, top: int):
        self.items, self.top = items, top
        self.rows = np.empty((3, 0), np.int64)
        self.waiting: list[np.ndarray] = []
        self.size = 0
        self.least = np.ones(items, np.int64)

    def add(self, item: np.ndarray, score: np.ndarray, doc: np.ndarray) -> None:
        self.waiting.append(np.stack([item, score, doc]))
        self.size += len(item)
        if self.size > 4 * self.top * self.items:
            self.settle()

    def settle(self) -> None:
        rows = np.concatenate([self.rows, *self.waiting], axis=1)
        rows = rows[:, np.lexsort((rows[2], -rows[1], rows[0]))]
        starts = np.searchsorted(rows[0], np.arange(self.items))
        place = np.arange(rows.shape[1]) - starts[rows[0]]
        full = rows[:, place == self.top - 1]
        self.least[full[0]] = full[1]
        self.rows, self.waiting, self.size = rows[:, place < self.top], [], 0


class DocumentTrie:
    """Documents as term vectors sorted by path; a node is a range of them."""

    def __init__(self, cuts: np.ndarray, terms: np.ndarray, occurrences: np.ndarray, factor: np.ndarray, ids: np.ndarray):
        paths = terms.astype(">u4").tobytes()
        keys = [paths[4 * a : 4 * b] for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True)]
        order = np.array(sorted(range(len(keys)), key=keys.__getitem__), np.int64)
        sizes = np.diff(cuts)[order]
        self.cuts = np.concatenate([[0], np.cumsum(sizes)])
        at = np.arange(self.cuts[-1]) + np.repeat(cuts[:-1][order] - self.cuts[:-1], sizes)
        self.terms, self.occurrences, self.factor, self.ids = terms[at], occurrences[at], factor[order], ids[order]

    def children(self, low: int, high: int, depth: int) -> list[tuple[int, int, int]]:
        """The ranges below a node; neighbours that fit one leaf together stay together."""
        at = self.cuts[low:high] + depth
        inside = at < self.cuts[low + 1 : high + 1]
        term = np.where(inside, self.terms[np.minimum(at, len(self.terms) - 1)], -1)
        starts = [low, *(np.flatnonzero(np.diff(term)) + 1 + low).tolist(), high]
        found, begin = [], low
        for a, b in zip(starts[:-1], starts[1:], strict=True):
            if b - a > LEAF_DOCS:
                if begin < a:
                    found.append((begin, a, -1))
                found.append((a, b, depth + 1 if term[a - low] >= 0 else -1))
                begin = b
            elif b - begin > LEAF_DOCS:
                found.append((begin, a, -1))
                begin = a
        if begin < high:
            found.append((begin, high, -1))
        return found

    def bounds(self, queries: Queries, items: np.ndarray, low: int, high: int) -> np.ndarray:
        """No document of the range scores higher for the items."""
        part = slice(self.cuts[low], self.cuts[high])
        most = np.zeros(len(queries.weights), np.int64)
        np.maximum.at(most, self.terms[part], self.occurrences[part])
        terms = np.flatnonzero(most)
        return queries.counts[np.ix_(items, terms)] @ queries.shares(terms, most[terms], self.factor[low:high].min())

    def score(self, queries: Queries, items: np.ndarray, low: int, high: int, best: Best) -> None:
        part = slice(self.cuts[low], self.cuts[high])
        terms, sizes = self.terms[part], np.diff(self.cuts[low : high + 1])
        shares = queries.shares(terms, self.occurrences[part], np.repeat(self.factor[low:high], sizes))
        scores = np.add.reduceat(queries.counts[np.ix_(items, terms)] * shares, self.cuts[low:high] - self.cuts[low], axis=1)
        item, doc = np.nonzero(scores >= best.least[items][:, None])
        if len(item):
            best.add(items[item], scores[item, doc], self.ids[low + doc])

    def search(self, queries: Queries, best: Best) -> None:
        """Walk the trie depth first, rare terms first, with the items that may still
        find a better document below."""
        stack = [(0, len(self.ids), 0, np.arange(len(queries.ids)))]
        while stack:
            low, high, depth, items = stack.pop()
            items = items[self.bounds(queries, items, low, high) >= best.least[items]]
            if not len(items):
                continue
            if depth < 0 or high - low <= LEAF_DOCS:
                for begin in range(low, high, LEAF_DOCS):
                    self.score(queries, items, begin, min(begin + LEAF_DOCS, high), best)
            else:
                stack += [(*child, items) for child in reversed(self.children(low, high, depth))]


def _read_queries(rows: list) -> Queries:
    """The items (id, text) as counts over their own terms."""
    texts = pa.array([r[1] for r in rows], pa.large_string())
    hashes = []
    for _, data, bounds in text_chunks(texts, _CHUNK):
        starts, ends, _ = words(data, bounds, _IS_TERM)
        hashes.append(span_hashes(data, starts, ends))
    vocabulary = np.unique(np.concatenate([np.empty(0, np.uint64), *hashes]))
    counts, row = np.zeros((len(rows), len(vocabulary)), np.int64), 0
    for lengths, at, terms, n in _vectors(vocabulary, texts):
        counts[row + at, terms] = n
        row += len(lengths)
    return Queries([r[0] for r in rows], vocabulary, counts)


def _search_block(docs: DataFrame, queries: Queries, top: int) -> DataFrame:
    """``item int, score bigint, doc_id bigint``: the best of each task."""
    spark, vocabulary = docs.sparkSession, queries.vocabulary

    def frequencies(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, documents, length = np.zeros(len(vocabulary), np.int64), 0, 0
        for part in parts:
            for lengths, _, terms, _ in _vectors(vocabulary, part.column(0)):
                found += np.bincount(terms, minlength=len(vocabulary))
                documents += np.count_nonzero(lengths)
                length += int(lengths.sum())
        totals = np.concatenate([[documents, length], found]).astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(totals), dtype=np.int32)), pa.array(totals)], ["term", "n"])

    rows = docs.select("text").mapInArrow(frequencies, "term int, n bigint").groupBy("term").agg(F.sum("n").alias("n")).collect()
    totals = np.zeros(len(vocabulary) + 2, np.int64)
    for r in rows:
        totals[r.term] = r.n
    queries.weigh(int(totals[0]), int(totals[1]), totals[2:])
    shared = spark.sparkContext.broadcast(queries)

    def search(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries = shared.value
        best, held, n_held = Best(len(queries.ids), top), [], 0

        def look() -> None:
            sizes, terms, occurrences, factor, ids = (np.concatenate(column) for column in zip(*held, strict=True))
            DocumentTrie(np.concatenate([[0], np.cumsum(sizes)]), terms, occurrences, factor, ids).search(queries, best)

        for part in parts:
            ids, row = part.column(1).fill_null(_NO_ID).to_numpy(), 0
            for lengths, rows, terms, occurrences in _vectors(queries.vocabulary, part.column(0)):
                terms = queries.order[terms]
                by_path = np.lexsort((terms, rows))
                sizes = np.bincount(rows, minlength=len(lengths))
                some = np.flatnonzero(sizes)
                factor = 75 + (25 * lengths[some] * queries.documents) // max(queries.length, 1)
                held.append((sizes[some], terms[by_path], occurrences[by_path], factor, ids[row + some]))
                row, n_held = row + len(lengths), n_held + len(some)
                if n_held >= TRIE_DOCS:
                    look()
                    held, n_held = [], 0
        if n_held:
            look()
        best.settle()
        item, score, doc = best.rows
        found = [pa.array(item.astype(np.int32)), pa.array(score), pa.array(doc, mask=doc == _NO_ID)]
        yield pa.RecordBatch.from_arrays(found, ["item", "score", "doc_id"])

    return docs.select("text", F.col("doc_id").cast("bigint").alias("doc_id")).mapInArrow(search, "item int, score bigint, doc_id bigint")


def rank_documents(docs: DataFrame, items: DataFrame, top: int = TOP) -> DataFrame:
    """``item_id, rank, doc_id, score``: for each item its ``top`` best documents.

    ``docs`` needs ``doc_id`` and ``text``, ``items`` needs ``item_id`` and ``text``;
    other columns are ignored.  Terms are runs of ASCII letters, digits and all other
    characters beyond ASCII; only A-Z are lower-cased.  Equal scores are ranked by
    ascending ``doc_id``, NULL last, and repeated rows of ``docs`` each count.  Equal
    rows of ``items`` count once; several texts under one ``item_id`` form one item.
    NULL and empty texts have no terms: such a document is never found, and such an
    item finds nothing.  An empty table gives no rows.  Texts may have any length.
    """
    spark = docs.sparkSession
    merged = items.select("item_id", "text").where("text is not null").distinct()
    merged = merged.groupBy("item_id").agg(F.array_join(F.sort_array(F.collect_list("text")), "\n").alias("text"))
    n_items, n_bytes = merged.agg(F.count(F.lit(1)), F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()
    blocks = max(-(-n_items // BLOCK_ITEMS), -(-n_bytes // BLOCK_BYTES))
    id_type, found = merged.schema["item_id"].dataType, None
    for block in range(blocks):
        rows = merged.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        if rows:
            names = spark.createDataFrame([(i, r.item_id) for i, r in enumerate(rows)], f"item int, item_id {id_type.simpleString()}")
            part = _search_block(docs, _read_queries(rows), top).join(F.broadcast(names), "item").drop("item")
            found = part if found is None else found.unionByName(part)
    if found is None:
        return spark.createDataFrame([], f"item_id {id_type.simpleString()}, rank int, doc_id bigint, score bigint")
    order = Window.partitionBy("item_id").orderBy(F.col("score").desc(), F.col("doc_id").asc_nulls_last())
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top).select("item_id", "rank", "doc_id", "score")


def search_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20 best documents for every benchmark item."""
    return rank_documents(read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "benchmark"))
