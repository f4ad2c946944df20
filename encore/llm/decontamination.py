"""Find benchmark questions in documents, also with other numbers and names.

Texts become templates: numbers, capitalised names and units turn into typed
placeholders, all other words into hashes.  Windows of template tokens are
hash-joined between benchmark and documents.  A re-parameterised question has
the same windows but other values in its slots; it counts only if the values
are consistent: wherever the benchmark repeats a value, the document does too.

The benchmark is the query set.  Its window hashes go to the tasks in blocks of
at most ``BLOCK`` hashes (8 bytes each), so that documents send on only windows
that occur in it; a larger benchmark takes more blocks, each over all documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.frames import stored, text_key, unused
from encore.llm.textarrays import mix, span_hashes, text_chunks, window_hashes, window_starts
from encore.sources.tables import read_table

BLOCK = 1 << 21

_UNITS = (
    "mm cm m km inch inches foot feet yard yards mile miles mg g kg ounce ounces pound pounds ton tons ml l litre litres liter liters "
    "gallon gallons second seconds minute minutes hour hours day days week weeks month months year years dollar dollars cent cents "
    "euro euros percent degrees watts volts meter meters metre metres kilometer kilometers gram grams kilogram kilograms mph kmh"
).split()
_NUMBERS = (
    "zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen eighteen "
    "nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million"
).split()
_NUMBER, _NAME, _UNIT = np.uint64(11), np.uint64(13), np.uint64(17)

#: Byte classes: 0 between tokens, 1 letters (all non-ASCII too), 2 digits.
_CLASS = np.zeros(256, np.uint8)
_CLASS[128:] = _CLASS[65:91] = _CLASS[97:123] = 1
_CLASS[48:58] = 2
_IS_STOP = np.zeros(256, bool)
_IS_STOP[list(b".!?:\n")] = True


def _hashes(words: list[str]) -> np.ndarray:
    data = np.frombuffer(" ".join(words).encode(), np.uint8)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    return np.sort(span_hashes(data, ends - [len(w) for w in words], ends))


def _templates(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Template tokens, the values behind them (0 for plain words), and the
    first token of every text."""
    kind = _CLASS[data]
    # A point or comma between digits belongs to the number.
    joint = np.flatnonzero((data == 46) | (data == 44))
    joint = joint[(joint > 0) & (joint < len(data) - 1)]
    kind[joint[(kind[joint - 1] == 2) & (kind[np.minimum(joint + 1, len(data) - 1)] == 2)]] = 2
    change = np.ones(len(data) + 1, bool)
    change[1:-1] = kind[1:] != kind[:-1]
    change[bounds] = True
    # Scripts without spaces: every character from Hiragana to Han is a token.
    lone = np.flatnonzero((data >= 0xE3) & (data <= 0xE9))
    change[lone] = change[np.minimum(lone + 3, len(data))] = True
    edges = np.flatnonzero(change)
    starts, ends = edges[:-1], edges[1:]
    token = kind[starts] > 0
    starts, ends = starts[token], ends[token]
    first = np.searchsorted(starts, bounds)
    values = span_hashes(data, starts, ends)
    number = (kind[starts] == 2) | np.isin(values, _hashes(_NUMBERS))
    after_number = np.zeros(len(starts), bool)
    after_number[1:] = number[:-1]
    unit = after_number & np.isin(values, _hashes(_UNITS))
    # A capital marks a name, unless it follows the end of a sentence.
    stops = np.concatenate([[0], np.cumsum(_IS_STOP[data])])
    opens = np.ones(len(starts), bool)
    opens[1:] = stops[starts[1:]] > stops[ends[:-1]]
    opens[first[first < len(starts)]] = True
    name = (data[starts] >= 65) & (data[starts] <= 90) & ~opens & ~number & ~unit
    tokens = np.where(number, _NUMBER, np.where(name, _NAME, np.where(unit, _UNIT, values)))
    return tokens, np.where(number | name | unit, values, np.uint64(0)), first


def _windows(texts: pa.Array, length: int, literals: int) -> Iterator[tuple[np.ndarray, ...]]:
    """(row, position, hash, values, starts) of the windows with enough plain words."""
    for row, data, bounds in text_chunks(texts):
        tokens, values, first = _templates(data, bounds)
        starts, at = window_starts(first, length)
        if not len(starts):
            continue
        hashes = window_hashes(mix(tokens), length)[starts]
        plain = np.concatenate([[0], np.cumsum(values == 0)])
        use = np.flatnonzero(plain[starts + length] - plain[starts] >= literals)
        owner = np.searchsorted(at, use, "right") - 1
        yield owner + row, starts[use] - first[owner], hashes[use], values, starts[use]


def _emit(ids: pa.Array, found: tuple[np.ndarray, ...], keep: np.ndarray, length: int) -> pa.RecordBatch:
    rows, positions, hashes, values, starts = found
    slots = values[starts[keep][:, None] + np.arange(length)].view(np.int64)
    lists = pa.ListArray.from_arrays(np.arange(len(keep) + 1, dtype=np.int32) * length, pa.array(slots.ravel()))
    return pa.RecordBatch.from_arrays([ids.take(pa.array(rows[keep])), pa.array(positions[keep].astype(np.int32)), pa.array(hashes[keep].view(np.int64)), lists], ["id", "at", "hash", "slots"])


def benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, length: int = 8, literals: int = 4, coverage: float = 0.5, consistency: float = 0.9, passage: int = 40
) -> DataFrame:
    """Which benchmark items each text of ``docs(text)`` contains.

    Returns ``text_key, item_id, coverage, n_slots, consistency`` for each
    distinct text and each item of ``benchmark(item_id, text)`` of whose windows
    of ``length`` tokens at least the share ``coverage`` occurs in the text, with
    that share of slot values mapped one to one.  Of a long item, ``passage``
    windows in the item's own order are enough, however small their share.  Windows
    need ``literals`` plain words.  Items shorter than a window are too common to identify and match
    nothing; so do NULL and empty texts.  Items that share an ``item_id`` count
    as one item.
    """
    spark = docs.sparkSession

    def item_windows(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            for found in _windows(part.column(1), length, literals):
                yield _emit(part.column(0), found, np.arange(len(found[0])), length)

    id_type = benchmark.schema["item_id"].dataType.simpleString()
    items = benchmark.select("item_id", "text").where("item_id is not null")
    items = stored(items.mapInArrow(item_windows, f"id {id_type}, at int, hash bigint, slots array<bigint>"))
    hashes = items.select("hash").distinct()
    blocks = max(1, -(-hashes.count() // BLOCK))
    # The struct of the text's key travels as one column.
    texts = docs.select(text_key(F.col("text")).alias("id"), "text")
    parts = []
    for block in range(blocks):
        column = hashes.where(F.pmod("hash", F.lit(blocks)) == block).toPandas()["hash"]
        wanted = spark.sparkContext.broadcast(np.sort(column.to_numpy(np.int64).view(np.uint64)))

        def matching(parts: Iterator[pa.RecordBatch], wanted=wanted) -> Iterator[pa.RecordBatch]:
            known = wanted.value
            if not len(known):
                return
            # A bit for each hash prefix spares most windows the search.
            seen = np.zeros(1 << 24, bool)
            seen[known >> np.uint64(40)] = True
            for part in parts:
                for found in _windows(part.column(1), length, literals):
                    likely = np.flatnonzero(seen[found[2] >> np.uint64(40)])
                    at = np.minimum(np.searchsorted(known, found[2][likely]), len(known) - 1)
                    keep = likely[known[at] == found[2][likely]]
                    if len(keep):
                        yield _emit(part.column(0), found, keep, length)

        parts.append(texts.mapInArrow(matching, "id struct<a: bigint, b: bigint>, at int, hash bigint, slots array<bigint>"))
    found = reduce(DataFrame.union, parts).select(F.col("id").alias("text_key"), F.col("at").alias("doc_at"), "hash", F.col("slots").alias("doc_slots"))
    # Repeated texts give repeated rows; one of each is enough.
    found = found.dropDuplicates(["text_key", "doc_at", "hash"])
    pairs = stored(found.join(items.withColumnRenamed("id", "item_id"), "hash").withColumn("shift", F.col("doc_at") - F.col("at")))
    # One occurrence of an item: all its windows at the same shift.
    place = ["text_key", "item_id", "shift"]
    slots = pairs.select(*place, F.explode(F.arrays_zip("slots", "doc_slots")).alias("slot")).where("slot.slots != 0").select(*place, "slot.*")
    values = slots.groupBy(*place, "slots").agg(F.count_distinct("doc_slots").alias("n"))
    backward = slots.groupBy(*place, "doc_slots").agg(F.count_distinct("slots").alias("n"))
    share = lambda df: df.groupBy(*place).agg(F.count(F.lit(1)).alias("n_slots"), F.avg((F.col("n") == 1).cast("double")).alias("share"))
    both = share(values).join(share(backward).select(*place, F.col("share").alias("back")), place)
    agree = both.select(*place, "n_slots", F.least("share", "back").alias("agree"))
    sound = pairs.join(agree, place, "left").where(F.coalesce("agree", F.lit(1.0)) >= consistency)
    longest = sound.groupBy(*place).agg(F.count_distinct("at").alias("n")).groupBy("text_key", "item_id").agg(F.max("n").alias("longest"))
    sizes = items.groupBy(F.col("id").alias("item_id")).agg(F.count_distinct("at").alias("windows"))
    return (
        sound.groupBy("text_key", "item_id")
        .agg(F.count_distinct("at").alias("hit"), F.coalesce(F.max("n_slots"), F.lit(0)).alias("n_slots"), F.coalesce(F.min("agree"), F.lit(1.0)).alias("consistency"))
        .join(longest, ["text_key", "item_id"])
        .join(sizes, "item_id")
        .where((F.col("hit") >= coverage * F.col("windows")) | (F.col("longest") >= passage))
        .select("text_key", "item_id", (F.col("hit") / F.col("windows")).alias("coverage"), "n_slots", "consistency")
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the rows whose text contains a benchmark item."""
    mark = unused(docs, "text_key")
    matches = benchmark_matches(docs, benchmark).select(F.col("text_key").alias(mark)).distinct()
    return docs.withColumn(mark, text_key(F.col("text"))).join(matches, mark, "left_anti").select(*docs.columns)


def decontamination_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """``doc_id, item_id, coverage, n_slots, consistency``: every benchmark item
    found in a document, for all documents."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    matches = benchmark_matches(docs, read_table(spark, source_dir, "benchmark"))
    return docs.select("doc_id", text_key(F.col("text")).alias("text_key")).join(matches, "text_key").drop("text_key")
