"""Find phrases whose words occur together far more often than by chance.

Every task builds FM-indexes over the word numbers of its texts.  A phrase is an
interval of the sorted suffixes; going one step back from an interval's rows gives the
intervals of all phrases with one more word in front, so each step counts all phrases
that are one word longer.  The parts of an interval are the same phrase with one more
word behind.  Counts of all indexes are added up, which gives each phrase's extensions
and parts their totals, too.

Only words that may be part of a frequent phrase are indexed: a frequent phrase has
frequent words, pairs and triples only.  These are counted first, each level among
those whose parts are frequent, and looked up in bitmaps of fixed size.  A wrong mark
costs some work and never changes a result, so the bitmaps need not grow.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from encore.llm.frames import stored
from encore.llm.textarrays import mix, span_hashes, text_chunks, words
from encore.sources.tables import read_table

MIN_COUNT = 100
LONGEST = 5
TOP = 2000
#: Words in one index.
INDEX_WORDS = 1 << 20
_MARK_BITS = 26
_CHUNK = 1 << 20

_IS_STOP = np.zeros(256, bool)
_IS_STOP[list(b".,;:!?\n\x0b\x0c\r")] = True
_IS_WORD = ~_IS_STOP
_IS_WORD[list(b" \t")] = False
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def _tokens(part: pa.RecordBatch) -> Iterator[tuple]:
    """By chunks of (text, lang): lower-cased bytes, starts, ends and hashes of all
    words, each word's row, and whether it follows the word before it in one piece.

    Equal words of different languages have different hashes."""
    langs = part.column(1).dictionary_encode()
    names = [int.from_bytes(hashlib.blake2b(n.encode(), digest_size=8).digest(), "little") for n in langs.dictionary.to_pylist()]
    lang = np.array(names or [0], np.uint64)[langs.indices.to_numpy()]
    for row, data, bounds in text_chunks(part.column(0), _CHUNK):
        starts, ends, first = words(data, bounds, _IS_WORD)
        if not len(starts):
            continue
        rows = np.searchsorted(first, np.arange(len(starts)), "right") - 1
        stops = np.cumsum(_IS_STOP[data], dtype=np.int64)[starts]
        follows = np.zeros(len(starts), bool)
        follows[1:] = (stops[1:] == stops[:-1]) & (rows[1:] == rows[:-1])
        yield _LOWER[data], starts, ends, mix(span_hashes(data, starts, ends) ^ lang[row + rows]), row + rows, follows


def _strings(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The spans of UTF-8 bytes as text."""
    sizes = ends - starts
    cuts = np.concatenate([[0], np.cumsum(sizes)])
    at = np.arange(cuts[-1]) + np.repeat(starts - cuts[:-1], sizes)
    return pa.StringArray.from_buffers(len(starts), pa.py_buffer(cuts.astype(np.int32)), pa.py_buffer(data[at]))


def _count_words(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(lang, word, n), and for each language one row with a NULL word for all words."""
    for part in parts:
        for data, starts, ends, hashes, rows, _ in _tokens(part):
            _, at, counts = np.unique(hashes, return_index=True, return_counts=True)
            lang = part.column(1).take(pa.array(rows[at]))
            yield pa.RecordBatch.from_arrays([lang, _strings(data, starts[at], ends[at]), pa.array(counts)], ["lang", "word", "n"])
            every, sizes = np.unique(part.column(1).take(pa.array(rows)).to_numpy(zero_copy_only=False), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(every, pa.string()), pa.nulls(len(every), pa.string()), pa.array(sizes)], ["lang", "word", "n"])


def _word_marks(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The hash of every word of (word, lang)."""
    for part in parts:
        for _, _, _, hashes, _, _ in _tokens(part):
            yield pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64))], ["hash"])


def _bitmap(hashes: DataFrame) -> np.ndarray:
    """A bit for each of the hashes, as 64-bit words; 8 MB whatever the input."""
    place = F.shiftrightunsigned("hash", 64 - _MARK_BITS)
    bits = hashes.groupBy(F.shiftright(place, 6).cast("int").alias("at")).agg(F.bit_or(F.expr(f"shiftleft(1L, cast(shiftrightunsigned(hash, {64 - _MARK_BITS}) & 63 as int))")).alias("bits"))
    found = bits.toArrow()
    bitmap = np.zeros(1 << (_MARK_BITS - 6), np.uint64)
    bitmap[found["at"].to_numpy()] = found["bits"].to_numpy().view(np.uint64)
    return bitmap


def _marked(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    place = hashes >> np.uint64(64 - _MARK_BITS)
    return (bitmap[place >> np.uint64(6)] >> (place & np.uint64(63))) & np.uint64(1) == 1


def _windows(hashes: np.ndarray, follows: np.ndarray, bitmaps: list[np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For 1, 2, ... words: the hash of the words up to each place, and whether they
    stand in one piece and all shorter parts are marked.  Yields one more than there
    are ``bitmaps``."""
    window, possible = hashes, np.ones(len(hashes), bool)
    for bitmap in bitmaps:
        yield window, possible
        marked = possible & _marked(bitmap, window)
        possible = follows & marked
        possible[1:] &= marked[:-1]
        window = np.append(np.zeros(1, np.uint64), mix(window[:-1] * np.uint64(0x9E3779B97F4A7C15) + hashes[1:]))
    yield window, possible


class PhraseIndex:
    """An FM-index over runs of words: the last column of the sorted suffixes, and the
    step from each row to the row of the suffix that starts one word earlier."""

    def __init__(self, numbers: np.ndarray, begins: np.ndarray, deep: np.ndarray):
        """``numbers`` are word numbers from 0; ``begins`` marks each run's first word,
        ``deep`` the words that may start a frequent phrase of three words or more.

        Every run ends in a mark of its own that sorts before all words, so no phrase
        reaches over an end."""
        runs = np.cumsum(begins)
        n, n_runs = len(numbers), int(runs[-1]) if len(runs) else 0
        text = np.empty(n + n_runs, np.int64)
        text[np.arange(n) + runs - 1] = numbers + n_runs
        last = np.flatnonzero(np.append(begins[1:], True)) + 1 if n else np.empty(0, np.int64)
        text[last + np.arange(n_runs)] = np.arange(n_runs)
        self.suffixes = self._sort(text)
        before = text[self.suffixes - 1]
        #: For each row, the row of the suffix that starts one word later.
        self.later = np.argsort(before, kind="stable")
        self.first = before[self.later] - n_runs
        self.starts = np.cumsum(text >= n_runs)[self.suffixes] - 1
        self.deep = deep[self.starts]

    @staticmethod
    def _sort(text: np.ndarray) -> np.ndarray:
        """Start of every suffix in order: by ever longer beginnings, until all differ."""
        n, span = len(text), 1
        _, rank = np.unique(text, return_inverse=True)
        while n:
            behind = np.zeros(n, np.int64)
            behind[: max(n - span, 0)] = rank[span:] + 1
            key = rank * (n + 1) + behind
            order = np.argsort(key, kind="stable")
            steps = np.concatenate([[0], np.cumsum(np.diff(key[order]) != 0)])
            rank = np.empty(n, np.int64)
            rank[order] = steps
            if steps[-1] == n - 1:
                return order
            span *= 2
        return np.empty(0, np.int64)

    def phrases(self, longest: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """(length, place of one occurrence, count) of all phrases of 2 words or more."""
        interval = self.first
        for length in range(2, longest + 1):
            rest = interval[self.later]
            inside = (self.first >= 0) & (rest >= 0)
            if length > 2:
                inside &= self.deep
            new = np.ones(len(inside), bool)
            new[1:] = (self.first[1:] != self.first[:-1]) | (rest[1:] != rest[:-1]) | (inside[1:] != inside[:-1])
            starts = np.flatnonzero(new)
            counts = np.diff(np.append(starts, len(new)))
            interval = np.where(inside, np.cumsum(new) - 1, -1)
            real = inside[starts]
            yield length, self.starts[starts[real]], counts[real]


def _count_phrases(bitmaps: list[np.ndarray], longest: int, parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(lang, phrase, n) of every index of a task."""
    held, n_held, names = [], 0, {}

    def index() -> Iterator[pa.RecordBatch]:
        hashes, begins, deep = (np.concatenate(column) for column in zip(*held, strict=True))
        known, numbers = np.unique(hashes, return_inverse=True)
        known = [names[h] for h in known.tolist()]
        for length, at, counts in PhraseIndex(numbers, begins, deep).phrases(longest):
            found = [[known[i] for i in numbers[at + k].tolist()] for k in range(length)]
            phrases = [" ".join(w[1] for w in phrase) for phrase in zip(*found, strict=True)]
            yield pa.RecordBatch.from_arrays([pa.array([w[0] for w in found[0]], pa.string()), pa.array(phrases, pa.string()), pa.array(counts)], ["lang", "phrase", "n"])

    for part in parts:
        for data, starts, ends, hashes, rows, follows in _tokens(part):
            _, (pairs, linked), (triples, deep) = _windows(hashes, follows, bitmaps[:2])
            linked &= _marked(bitmaps[1], pairs)
            deep = np.append((deep & _marked(bitmaps[2], triples))[2:], [False, False])[: len(hashes)]
            used = np.flatnonzero(linked | np.append(linked[1:], False))
            if not len(used):
                continue
            held.append((hashes[used], ~linked[used], deep[used]))
            n_held += len(used)
            some, at = np.unique(hashes[used], return_index=True)
            at = used[at]
            for h, lang, word in zip(some.tolist(), part.column(1).take(pa.array(rows[at])).to_pylist(), _strings(data, starts[at], ends[at]).to_pylist(), strict=True):
                names[h] = lang, word
            if n_held >= INDEX_WORDS:
                yield from index()
                held, n_held, names = [], 0, {}
    if held:
        yield from index()


def frequent_phrases(docs: DataFrame, min_count: int = MIN_COUNT, longest: int = LONGEST) -> tuple[DataFrame, DataFrame]:
    """Two tables: ``lang, phrase, n`` of all phrases of 2 to ``longest`` words that
    occur ``min_count`` times or more, and ``lang, word, n`` of all words that do, with
    one more row per language whose word is NULL for the number of all its words."""
    texts = docs.select("text", F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"))
    counts = texts.mapInArrow(_count_words, "lang string, word string, n bigint").groupBy("lang", "word").agg(F.sum("n").alias("n"))
    vocabulary = stored(counts.where((F.col("n") >= min_count) | F.col("word").isNull()))
    context = docs.sparkSession.sparkContext
    shared = [context.broadcast(_bitmap(vocabulary.where("word is not null").select("word", "lang").mapInArrow(_word_marks, "hash bigint")))]

    def count_windows(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            for _, _, _, hashes, _, follows in _tokens(part):
                *_, (window, possible) = _windows(hashes, follows, [b.value for b in shared])
                found, n = np.unique(window[possible], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(n)], ["hash", "n"])

    for _ in ("pairs", "triples"):
        counts = texts.mapInArrow(count_windows, "hash bigint, n bigint").groupBy("hash").agg(F.sum("n").alias("n"))
        shared.append(context.broadcast(_bitmap(counts.where(F.col("n") >= min_count).select("hash"))))
    found = texts.mapInArrow(lambda parts: _count_phrases([b.value for b in shared], longest, parts), "lang string, phrase string, n bigint")
    return stored(found.groupBy("lang", "phrase").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)), vocabulary


def collocations(docs: DataFrame, min_count: int = MIN_COUNT, longest: int = LONGEST, top: int = TOP, absorbed: int = 100) -> DataFrame:
    """``lang, rank, phrase, a, l, r, n, score``: each language's ``top`` phrases.

    ``docs`` needs ``text`` and ``lang``; other columns are ignored.  Only A-Z are
    lower-cased; punctuation and line ends split texts into pieces, spaces and tabs
    pieces into words.  A phrase of ``a`` occurrences is cut in two parts of ``l`` and
    ``r`` occurrences; among ``n`` words its score is 1000 * a * n / (l * r), rounded
    down, at the cut where that is lowest (then the first one).  A phrase is left out if
    a longer one around it has ``absorbed`` percent of its occurrences or more.

    NULL and empty texts have no words, and a NULL language is ``und``.  Repeated rows
    count each time.  An empty table gives no rows.  Texts may have any length; a task
    holds one text and one index.
    """
    phrases, vocabulary = frequent_phrases(docs, min_count, longest)
    words = F.split("phrase", " ")
    size = F.size(words)

    def run(low: F.Column, length: F.Column) -> F.Column:
        return F.array_join(F.slice(words, low, length), " ")

    longer = phrases.where(size > 2).select("lang", "phrase", F.col("n").alias("around"), F.explode(F.sequence(F.lit(2), size - 1)).alias("length"))
    longer = longer.select("lang", "around", "phrase", "length", F.explode(F.sequence(F.lit(1), size - F.col("length") + 1)).alias("low"))
    longer = longer.select("lang", run(F.col("low"), F.col("length")).alias("phrase"), "around").groupBy("lang", "phrase").agg(F.max("around").alias("around"))
    alone = phrases.join(longer, ["lang", "phrase"], "left").where(F.col("around").isNull() | (100 * F.col("around") < absorbed * F.col("n")))

    parts = phrases.union(vocabulary.where("word is not null"))
    cuts = alone.select("lang", "phrase", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), size - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", run(F.lit(1), F.col("k")).alias("head"), run(F.col("k") + 1, size - F.col("k")).alias("tail"))
    for part, count in (("head", "l"), ("tail", "r")):
        cuts = cuts.join(parts.select("lang", F.col("phrase").alias(part), F.col("n").alias(count)), ["lang", part])
    cuts = cuts.join(vocabulary.where("word is null").select("lang", "n"), "lang")
    score = F.expr("(1000BD * cast(a as decimal(16, 0)) * cast(n as decimal(17, 0))) div (cast(l as decimal(17, 0)) * cast(r as decimal(17, 0)))")
    best = cuts.groupBy("lang", "phrase").agg(F.min(F.struct(score.alias("score"), "k", "a", "l", "r", "n")).alias("cut")).select("lang", "phrase", "cut.*")
    order = Window.partitionBy("lang").orderBy(F.col("score").desc(), F.col("a").desc(), F.col("phrase"))
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def collocations_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 2000 strongest phrases of every language in the documents."""
    return collocations(read_table(spark, source_dir, "documents"))
