"""Score texts for toxicity by their nearest labelled examples.

Similarity is the exact TF-IDF cosine over a vocabulary of words and word
beginnings whose frequency differs between toxic and other examples by more than
chance; beginnings catch inflected and newly formed words.  The examples lie in
an inverted index with block maxima: a text visits blocks of examples in the
order of their upper bounds and stops once no other block can reach its nearest
neighbours, so the neighbours are exact.  They vote with their similarity as
weight, and a logistic curve fitted on the examples' own left-out votes turns the
vote into a probability.

The examples are a bounded sample (``MAX_TOXIC``, ``MAX_OTHER``), so the index is
small enough for every task.  Document frequencies come from all documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from encore.llm.frames import stored
from encore.llm.textarrays import mix, span_hashes, text_chunks, words
from encore.sources.tables import read_table

#: At most about this many labelled examples of each class are learned from.
MAX_TOXIC, MAX_OTHER = 4000, 8000
#: At most this many terms, those with the clearest difference.
VOCABULARY = 2048
NEIGHBOURS = 15
REJECT = 0.7
_BLOCK = 128
#: Texts compared with a block at a time.
_TEXTS = 256
_BEGINNINGS = (4, 5, 6)

#: Letters and digits; everything else (ASCII punctuation, spaces) separates words.
_LETTERS = np.zeros(256, bool)
_LETTERS[128:] = _LETTERS[48:58] = _LETTERS[65:91] = _LETTERS[97:123] = True


def _terms(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every word of a chunk and its beginnings, as (row, term hash)."""
    starts, ends, first = words(data, bounds, _LETTERS)
    rows = np.repeat(np.arange(len(bounds) - 1), np.diff(first))
    found = [(rows, span_hashes(data, starts, ends))]
    for n in _BEGINNINGS:
        long = np.flatnonzero(ends - starts > n)
        found.append((rows[long], mix(span_hashes(data, starts[long], starts[long] + n) + np.uint64(n))))
    return np.concatenate([r for r, _ in found]), np.concatenate([h for _, h in found])


def _counted(vocabulary: np.ndarray, texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """(rows in the chunk, row, term number, occurrences), in order of row and term."""
    seen = np.zeros(1 << 22, bool)
    seen[vocabulary >> np.uint64(42)] = True
    for _, data, bounds in text_chunks(texts):
        rows, terms = _terms(data, bounds)
        likely = np.flatnonzero(seen[terms >> np.uint64(42)])
        rows, terms = rows[likely], terms[likely]
        at = np.minimum(np.searchsorted(vocabulary, terms), max(len(vocabulary) - 1, 0))
        known = vocabulary[at] == terms if len(vocabulary) else np.zeros(0, bool)
        pairs, counts = np.unique(rows[known] * len(vocabulary) + at[known], return_counts=True)
        yield len(bounds) - 1, pairs // max(len(vocabulary), 1), pairs % max(len(vocabulary), 1), counts


@dataclass
class ExampleIndex:
    """An inverted index of the examples' unit vectors, in blocks of examples."""

    vocabulary: np.ndarray
    idf: np.ndarray
    toxic: np.ndarray
    ids: np.ndarray
    weights: np.ndarray  # postings, in order of block and term
    members: np.ndarray
    offsets: np.ndarray  # by block * terms + term
    maxima: np.ndarray  # term x block
    silent: float  # vote of a text without any term
    slope: float = 1.0
    offset: float = 0.0

    def vectors(self, n: int, rows: np.ndarray, terms: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """The weights of each (row, term), of length 1 for each of ``n`` rows."""
        weights = (1 + np.log(counts)) * self.idf[terms]
        return weights / np.sqrt(np.bincount(rows, weights**2, n))[rows]

    def nearest(self, n: int, rows: np.ndarray, terms: np.ndarray, counts: np.ndarray, k: int, leave_out: np.ndarray | None = None) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each of ``n`` texts the ``k`` examples (at most ``_BLOCK``) with the
        highest cosine above 0, and the cosines.  Of equal ones the first examples
        count.  ``leave_out`` names an example for each text that does not count."""
        weights = self.vectors(n, rows, terms, counts)
        for low in range(0, n, _TEXTS):
            first, last = np.searchsorted(rows, (low, low + _TEXTS))
            texts = np.zeros((min(_TEXTS, n - low), len(self.idf)))
            texts[rows[first:last] - low, terms[first:last]] = weights[first:last]
            yield from self._nearest(texts, k, None if leave_out is None else leave_out[low : low + _TEXTS])

    def _nearest(self, texts: np.ndarray, k: int, leave_out: np.ndarray | None) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        bounds, n = texts @ self.maxima, len(self.idf)
        sums = np.zeros((len(texts), bounds.shape[1] * _BLOCK))
        least = np.zeros(len(texts))  # each text has k examples at least this near

        def visit(block: int, rows: np.ndarray) -> None:
            cuts = self.offsets[block * n : (block + 1) * n + 1]
            sizes = np.diff(cuts)
            used = np.flatnonzero(sizes)
            postings = np.zeros((len(used), _BLOCK))
            postings[np.repeat(np.arange(len(used)), sizes[used]), self.members[cuts[0] : cuts[-1]]] = self.weights[cuts[0] : cuts[-1]]
            found = texts[np.ix_(rows, used)] @ postings
            if leave_out is not None:
                own = np.flatnonzero(leave_out[rows] // _BLOCK == block)
                found[own, leave_out[rows[own]] % _BLOCK] = 0
            sums[rows, block * _BLOCK : (block + 1) * _BLOCK] = found
            least[rows] = np.maximum(least[rows], np.partition(found, -k, axis=1)[:, -k])

        # The most promising block of each text, then all that can still hold a neighbour.
        best = bounds.argmax(axis=1) if bounds.size else np.zeros(len(texts), int)
        for block in np.unique(best) if bounds.size else ():
            visit(block, np.flatnonzero(best == block))
        for block in np.argsort(-bounds.sum(axis=0), kind="stable"):
            rows = np.flatnonzero((bounds[:, block] > 0) & (bounds[:, block] >= least - 1e-9) & (best != block))
            if len(rows):
                visit(block, rows)
        for near, low in zip(sums, least, strict=True):
            hits = np.flatnonzero((near > 0) & (near >= low - 1e-9))
            hits = hits[np.lexsort((hits, -np.round(near[hits], 9)))[:k]]
            yield hits, near[hits]

    def vote(self, best: np.ndarray, scores: np.ndarray) -> float:
        return float((scores * self.toxic[best]).sum() / scores.sum()) if len(best) else self.silent

    def probability(self, vote: float | np.ndarray) -> float | np.ndarray:
        return 1 / (1 + np.exp(-(self.slope * vote + self.offset)))


def build_index(vocabulary: np.ndarray, idf: np.ndarray, examples: list[tuple[int, int, np.ndarray, np.ndarray]]) -> ExampleIndex:
    """``examples``: (id, toxic, term numbers, occurrences) of each."""
    with_terms = [e for e in examples if len(e[2])]
    without = [e[1] for e in examples if not len(e[2])]
    # Examples that share their heaviest term lie together, which sharpens the maxima.
    with_terms.sort(key=lambda e: (int(e[2][np.argmax(idf[e[2]])]), e[1], e[0]))
    n, blocks = len(idf), -(-len(with_terms) // _BLOCK)
    index = ExampleIndex(vocabulary, idf, np.array([e[1] for e in with_terms], float), np.array([e[0] for e in with_terms], np.int64), *[np.empty(0)] * 4, float(np.mean(without or [0.0])))
    if not with_terms:
        index.maxima = np.zeros((n, 0))
        return index
    at = np.repeat(np.arange(len(with_terms)), [len(e[2]) for e in with_terms])
    terms = np.concatenate([e[2] for e in with_terms])
    weights = index.vectors(len(with_terms), at, terms, np.concatenate([e[3] for e in with_terms]))
    place = at // _BLOCK * n + terms
    order = np.argsort(place, kind="stable")
    index.members, index.weights = at[order] % _BLOCK, weights[order]
    index.offsets = np.searchsorted(place[order], np.arange(blocks * n + 1))
    index.maxima = np.zeros((n, blocks))
    np.maximum.at(index.maxima, (terms, at // _BLOCK), weights)
    return index


def _fit_curve(votes: np.ndarray, toxic: np.ndarray, sizes: np.ndarray) -> tuple[float, float]:
    """A weighted logistic curve by Newton's method, with a weak pull to 0."""
    x, beta = np.column_stack([votes, np.ones(len(votes))]), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ beta))
        step = np.linalg.solve((x * (sizes * p * (1 - p))[:, None]).T @ x + 0.01 * np.eye(2), x.T @ (sizes * (toxic - p)) - 0.01 * beta)
        beta += step
        if np.abs(step).max() < 1e-8:
            break
    return float(beta[0]), float(beta[1])


def _vocabulary(examples: DataFrame, n_toxic: int, n_other: int) -> np.ndarray:
    """Terms whose share of toxic examples differs from that of the others by
    more than the largest difference expected by chance among so many terms."""

    def distinct(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            toxic = part.column(1).to_numpy(zero_copy_only=False)
            for row, data, bounds in text_chunks(part.column(0)):
                rows, terms = _terms(data, bounds)
                order = np.lexsort((rows, terms))
                rows, terms = rows[order], terms[order]
                new = np.ones(len(rows), bool)
                new[1:] = (rows[1:] != rows[:-1]) | (terms[1:] != terms[:-1])
                rows, terms = rows[new], terms[new]
                term, at = np.unique(terms, return_index=True)
                if len(term):
                    is_toxic = toxic[rows + row].astype(np.int64)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(term.view(np.int64)), pa.array(np.add.reduceat(is_toxic, at)), pa.array(np.add.reduceat(1 - is_toxic, at))], ["term", "a", "b"]
                    )

    counts = examples.select("text", "toxic").mapInArrow(distinct, "term bigint, a bigint, b bigint")
    counts = stored(counts.groupBy("term").agg(F.sum("a").alias("a"), F.sum("b").alias("b")).where("a + b > 1"))
    pooled = (F.col("a") + F.col("b")) / float(n_toxic + n_other)
    spread = F.sqrt(pooled * (1 - pooled) * (1 / n_toxic + 1 / n_other))
    z = F.abs(F.col("a") / float(n_toxic) - F.col("b") / float(n_other)) / F.greatest(spread, F.lit(1e-12))
    least = float(np.sqrt(2 * np.log(max(counts.count(), 2))))
    best = counts.where((pooled < 1) & (z > least)).orderBy(z.desc(), "term").limit(VOCABULARY).select("term").collect()
    return np.sort(np.array([r.term for r in best], np.int64).view(np.uint64))


def fit_toxicity(docs: DataFrame, labels: DataFrame) -> ExampleIndex:
    """Learn from ``docs(doc_id, text)`` with a row in ``labels(doc_id, toxic)``.

    A document with several labels is toxic if any of them says so; rows with a
    NULL in either column are ignored.  With no toxic or no other example, every
    text scores the share of toxic ones.
    """
    spark = docs.sparkSession
    known = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    totals = {r.toxic: r["count"] for r in known.groupBy("toxic").count().collect()}
    share = F.when(F.col("toxic") == 1, MAX_TOXIC / max(totals.get(1, 0), 1)).otherwise(MAX_OTHER / max(totals.get(0, 0), 1))
    sample = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < share * (1 << 20))
    examples = stored(docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id"))
    sizes = {r.toxic: r["count"] for r in examples.groupBy("toxic").count().collect()}
    n_toxic, n_other = sizes.get(1, 0), sizes.get(0, 0)
    vocabulary = _vocabulary(examples, n_toxic, n_other) if n_toxic and n_other else np.empty(0, np.uint64)

    def frequencies(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, n = np.zeros(len(vocabulary), np.int64), 0
        for part in parts:
            for rows, _, terms, _ in _counted(vocabulary, part.column(0)):
                total += np.bincount(terms, minlength=len(vocabulary))
                n += rows
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(-1, len(total), dtype=np.int32)), pa.array(np.concatenate([[n], total]))], ["term", "n"])

    found = docs.select("text").mapInArrow(frequencies, "term int, n bigint").groupBy("term").agg(F.sum("n").alias("n")).orderBy("term").collect()
    numbers = np.array([r.n for r in found] or [0], float)
    idf = np.log1p(numbers[0] / np.maximum(numbers[1:], 1))

    def vectors(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            row = 0
            for n, rows, terms, counts in _counted(vocabulary, part.column(2)):
                cuts = np.searchsorted(rows, np.arange(n + 1)).astype(np.int32)
                lists = [pa.ListArray.from_arrays(cuts, pa.array(x.astype(np.int32))) for x in (terms, counts)]
                yield pa.RecordBatch.from_arrays([part.column(0).slice(row, n), part.column(1).slice(row, n), *lists], ["doc_id", "toxic", "terms", "counts"])
                row += n

    rows = examples.select(F.col("doc_id").cast("bigint").alias("doc_id"), "toxic", "text").mapInArrow(vectors, "doc_id bigint, toxic int, terms array<int>, counts array<int>").collect()
    index = build_index(vocabulary, idf, sorted(((r.doc_id, r.toxic, np.array(r.terms, int), np.array(r.counts, int)) for r in rows), key=lambda e: e[:2]))
    # The examples' own votes, each without itself, weighted to the classes' true sizes.
    place = {int(d): i for i, d in enumerate(index.ids)}
    shared = spark.sparkContext.broadcast(index)
    own = spark.createDataFrame([(place.get(r.doc_id, -1), r.toxic, r.terms, r.counts) for r in rows], "at int, toxic int, terms array<int>, counts array<int>")

    def left_out(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = shared.value
        for part in parts:
            lists = part.column(2)
            rows = np.repeat(np.arange(len(part)), lists.value_lengths().to_numpy())
            near = index.nearest(len(part), rows, lists.flatten().to_numpy(), part.column(3).flatten().to_numpy(), NEIGHBOURS, part.column(0).to_numpy())
            votes = [index.vote(*found) for found in near]
            yield pa.RecordBatch.from_arrays([pa.array(votes, pa.float64()), part.column(1)], ["vote", "toxic"])

    fitted = own.repartition(16).mapInArrow(left_out, "vote double, toxic int").toPandas()
    if len(fitted):
        toxic = fitted["toxic"].to_numpy(float)
        sizes = np.where(toxic == 1, totals.get(1, 0) / max(n_toxic, 1), totals.get(0, 0) / max(n_other, 1))
        index.slope, index.offset = _fit_curve(fitted["vote"].to_numpy(), toxic, sizes)
    else:
        index.slope, index.offset = 0.0, -5.0
    return index


def score_toxicity(docs: DataFrame, index: ExampleIndex) -> DataFrame:
    """``docs`` with ``toxicity`` (0 to 1) and ``evidence``: the ids and
    similarities of the nearest examples, the nearest first.

    Uses the text only.  NULL and empty texts get the score of texts without any
    known term.  Columns of these two names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(index)
    docs = docs.drop("toxicity", "evidence")
    at = [c.lower() for c in docs.columns].index("text")

    def score(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = shared.value
        for part in parts:
            votes, cuts, ids, near = [], [0], [], []
            for n, rows, terms, counts in _counted(index.vocabulary, part.column(at)):
                for best, scores in index.nearest(n, rows, terms, counts, NEIGHBOURS):
                    votes.append(index.vote(best, scores))
                    ids.append(index.ids[best])
                    near.append(scores)
                    cuts.append(cuts[-1] + len(best))
            evidence = pa.StructArray.from_arrays([pa.array(np.concatenate([np.empty(0, np.int64), *ids])), pa.array(np.concatenate([np.empty(0), *near]))], ["doc_id", "similarity"])
            probability = pa.array(index.probability(np.array(votes, float)))
            yield pa.RecordBatch.from_arrays([*part.columns, probability, pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), evidence)], [*part.schema.names, "toxicity", "evidence"])

    neighbour = StructType().add("doc_id", "long").add("similarity", "double")
    schema = StructType([*docs.schema.fields]).add("toxicity", "double").add("evidence", ArrayType(neighbour))
    return docs.mapInArrow(score, schema)


def held_out(doc_id: Column) -> Column:
    """A third of all documents, chosen by id, whose labels are never learned from."""
    return F.coalesce(F.crc32(F.encode(doc_id.cast("string"), "UTF-8")) % 3 == 1, F.lit(False))


def drop_toxic(docs: DataFrame, labels: DataFrame, reject: float = REJECT) -> DataFrame:
    """``docs`` without the rows that score ``reject`` or more."""
    index = fit_toxicity(docs, labels.where(~held_out(F.col("doc_id"))))
    return score_toxicity(docs, index).where(F.col("toxicity") < reject).select(*docs.columns)


def toxicity_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score all documents, with labels of two thirds of them as examples."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, source_dir, "labels").select("doc_id", "toxic")
    index = fit_toxicity(docs, labels.where(~held_out(F.col("doc_id"))))
    scored = score_toxicity(docs, index)
    predicted = (F.col("toxicity") >= REJECT).cast("int")
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), F.col("toxicity").alias("score"), predicted.alias("predicted"), "evidence")
