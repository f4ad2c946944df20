"""Group near-duplicate documents: MinHash bands, checked links, components.

Documents are sets of five-word shingles; two are linked if their sets have a
Jaccard similarity of at least ``SIMILAR``.  Universal hash minima in bands find
documents that may be linked, signatures discard most false candidates, and the
full shingle sets confirm the rest.  Documents with equal sets are one node.

No bucket of a band is ever expanded into all its pairs.  First every member is
compared with the bucket's smallest node, which joins a group of copies in one
step.  Only members that are then still in different components are compared with
each other, in blocks of bounded size that send on one link for two components.
Alternating large-star and small-star steps turn links into components.

A bucket of many members mostly holds versions of one text, and each version that has
changed too much to be linked would meet all others.  So shingles that many members
have are told from rare ones.  Two sets that are similar enough share a rare shingle,
or both hold enough common ones; all other pairs are left out.

With 28 bands of 4 minima a pair at exactly 0.75 similarity shares a bucket with
probability 0.99998, a pair at 0.9 with one short of it by 1e-13.  The signatures
discard two in a million pairs at 0.75, so the whole search finds at least 0.99997.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructType

from encore.llm.frames import stored, text_key, unused
from encore.llm.textarrays import mix, span_hashes, text_chunks, window_hashes, window_starts, words
from encore.sources.tables import read_table

SHINGLE = 5
#: In hundredths, so that the comparison is exact.
SIMILAR = 75
BANDS, ROWS = 28, 4
#: Share of equal minima below which a pair is discarded: 4.9 standard deviations
#: under the expected share of a pair at the limit.
LIKELY = 0.55
#: Members of a block that is compared in one go, and their shingles.
_BLOCK, _BLOCK_SHINGLES = 512, 1 << 19
#: Members beyond which a bucket is searched by rare shingles, and texts beyond which a
#: shingle is common.
MANY = 64
#: Links that one task handles while components are looked for.
_LINKS = 1 << 17

_random = np.random.default_rng(7)
_FACTORS = _random.integers(1, 1 << 63, BANDS * ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SHIFTS = _random.integers(1, 1 << 63, BANDS * ROWS, dtype=np.uint64)
_BAND = _random.integers(1, 1 << 63, (BANDS, ROWS), dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _shingle_sets(texts: pa.Array) -> Iterator[tuple[int, list[np.ndarray]]]:
    """(first row, shingle hashes of each text, sorted and distinct), by chunks."""
    for row, data, bounds in text_chunks(texts):
        starts, ends, first = words(data, bounds)
        hashes = span_hashes(data, starts, ends)
        at, cuts = window_starts(first, SHINGLE)
        windows = window_hashes(hashes, SHINGLE)[at] if len(at) else np.empty(0, np.uint64)
        sets = []
        for i in range(len(bounds) - 1):
            found = windows[cuts[i] : cuts[i + 1]]
            if not len(found) and first[i + 1] > first[i]:
                found = window_hashes(hashes[first[i] : first[i + 1]], int(first[i + 1] - first[i]))
            sets.append(np.unique(found))
        yield row, sets


def _sketch(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in parts:
        for row, sets in _shingle_sets(part.column(0)):
            sizes = np.array([len(s) for s in sets])
            full = np.flatnonzero(sizes)
            node = np.zeros(len(sets), np.uint64)
            minima = np.zeros((len(sets), BANDS * ROWS), np.uint64)
            if len(full):
                hashes, cuts = np.concatenate(sets), np.concatenate([[0], np.cumsum(sizes[full])[:-1]])
                node[full] = mix(np.add.reduceat(mix(hashes), cuts) + sizes[full].astype(np.uint64))
                for k in range(BANDS * ROWS):
                    minima[full, k] = np.minimum.reduceat(hashes * _FACTORS[k] + _SHIFTS[k], cuts)
            bands = mix((mix(minima).reshape(-1, BANDS, ROWS) * _BAND).sum(axis=2, dtype=np.uint64))
            signature = (mix(minima) >> np.uint64(56)).astype(np.uint8)
            lists = pa.ListArray.from_arrays(np.arange(len(sets) + 1, dtype=np.int32) * BANDS, pa.array(bands.view(np.int64).ravel()))
            yield pa.RecordBatch.from_arrays(
                [
                    *(part.column(c).slice(row, len(sets)) for c in range(1, part.num_columns)),
                    pa.array(sizes.astype(np.int64)), pa.array(node.view(np.int64)), lists,
                    pa.array([s.tobytes() for s in signature], pa.binary()),
                ],
                [*part.schema.names[1:], "n_shingles", "node", "bands", "signature"],
            )


def _signatures(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(-1, BANDS * ROWS)


def _likely(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs (x, y, size_x, size_y, signature_x, signature_y) that may be linked."""
    for part in parts:
        if len(part):
            same = (_signatures(part.column(4)) == _signatures(part.column(5))).mean(axis=1)
            a, b = part.column(2).to_numpy(), part.column(3).to_numpy()
            keep = np.flatnonzero((same >= LIKELY) & (100 * np.minimum(a, b) >= SIMILAR * np.maximum(a, b)))
            yield part.select(["x", "y"]).take(pa.array(keep))


def _confirmed(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs (x, y) whose full sets are similar enough, from rows (x, y, text of y) in
    which each x comes first, as a row of its own."""
    center, own = None, np.empty(0, np.uint64)
    for part in parts:
        x, y, keep = part.column(0).to_pylist(), part.column(1).to_pylist(), []
        for row, sets in _shingle_sets(part.column(2)):
            for i, found in enumerate(sets, row):
                if x[i] == y[i]:
                    center, own = x[i], found
                    continue
                assert x[i] == center
                both = len(np.intersect1d(own, found, assume_unique=True))
                if 100 * both >= SIMILAR * (len(own) + len(found) - both):
                    keep.append(i)
        yield part.select(["x", "y"]).take(pa.array(keep, pa.int64()))


def _shingles(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(node, shingle) from rows (text, node)."""
    for part in parts:
        for row, sets in _shingle_sets(part.column(0)):
            at = pa.array(np.repeat(np.arange(row, row + len(sets)), [len(s) for s in sets]))
            yield pa.RecordBatch.from_arrays([part.column(1).take(at), pa.array(np.concatenate(sets).view(np.int64))], ["node", "shingle"])


def _outside(component: np.ndarray) -> np.ndarray:
    """All members but those of the largest component: any pair of members from
    two components has one of them."""
    names, numbers, sizes = np.unique(component, return_inverse=True, return_counts=True)
    return np.flatnonzero(numbers != np.argmax(sizes))


def _undecided(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From blocks (bucket, a, b, members) the members that have a likely partner
    in another component: (bucket, a, b, node, component).

    ``common`` is the most that a member can share with any other one."""
    for part in parts:
        rows, nodes, components = [], [], []
        for row, members in enumerate(part.column(3)):
            members = members.values
            component, node, size, common = (members.field(i).to_numpy() for i in range(4))
            signature, chosen = _signatures(members.field(4)), np.zeros(len(node), bool)
            for i in _outside(component):
                fits = (component != component[i]) & ((100 + SIMILAR) * np.minimum(common, common[i]) >= SIMILAR * (size + size[i]))
                at = np.flatnonzero(fits)
                at = at[(signature[at] == signature[i]).mean(axis=1) >= LIKELY]
                chosen[at] = True
                chosen[i] |= len(at) > 0
            rows.append(np.full(chosen.sum(), row))
            nodes.append(node[chosen])
            components.append(component[chosen])
        if rows:
            at = pa.array(np.concatenate(rows))
            yield pa.RecordBatch.from_arrays(
                [*(part.column(c).take(at) for c in range(3)), pa.array(np.concatenate(nodes)), pa.array(np.concatenate(components))], ["bucket", "a", "b", "node", "component"]
            )


def _joined(members: pa.Table) -> pa.Table:
    """Confirmed links (x, y) between different components of one block's members
    (component, node, text); one link for two components is enough."""
    component, node = (members.column(c).to_numpy().copy() for c in ("component", "node"))
    sets, links = [s for _, sets in _shingle_sets(members.column("text")) for s in sets], []
    sizes = np.array([len(s) for s in sets])
    hashes, cuts = np.concatenate(sets), np.concatenate([[0], np.cumsum(sizes)[:-1]])
    for i in _outside(component):
        if (component == component[i]).all():
            break
        both = np.add.reduceat(np.isin(hashes, sets[i]).astype(np.int64), cuts)
        for j in np.flatnonzero(100 * both >= SIMILAR * (sizes + sizes[i] - both)):
            if component[j] != component[i]:
                links.append((int(node[i]), int(node[j])))
                component[component == component[j]] = component[i]
    return pa.table([pa.array([p[k] for p in links], pa.int64()) for k in (0, 1)], ["x", "y"])


def components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node in ``links(x, y)``.

    The component is its smallest node.  A large-star step links the larger
    neighbours of each node to the smallest one, a small-star step the smaller
    neighbours; in turn they shrink every component to a star around its smallest
    node.  The loop ends when a turn changes nothing.  No step adds links, so their
    number at the start tells how many tasks are worth starting for each step.
    """

    def star(edges: DataFrame, larger: bool) -> DataFrame:
        # Edges point from the larger to the smaller node.
        ends = edges.select(F.col("x").alias("u"), F.col("y").alias("v"))
        if larger:
            ends = ends.union(edges.select("y", "x"))
        least = ends.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        moved = ends.join(least, "u")
        moved = moved.where("v > u").select(F.col("v").alias("x"), F.col("m").alias("y")) if larger else (
            moved.select(F.col("v").alias("x"), F.col("m").alias("y")).union(least.select("u", "m"))
        )
        return moved.where("x != y").coalesce(tasks).distinct().coalesce(tasks)

    def state(edges: DataFrame) -> tuple:
        return tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("x", "y").cast("decimal(38,0)"))).first())

    edges = stored(links.select(F.greatest("x", "y").alias("x"), F.least("x", "y").alias("y")).where("x != y").distinct())
    before, after = None, state(edges)
    tasks = 1 + after[0] // _LINKS
    edges = edges.coalesce(tasks)
    while before != after:
        edges = stored(star(star(edges, larger=True), larger=False))
        before, after = after, state(edges)
    return edges.select(F.col("x").alias("node"), F.col("y").alias("component")).union(edges.select("y", "y").distinct().coalesce(tasks))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` without ``text`` and with ``n_shingles`` and ``component``.

    ``component`` is the same number for all documents that links connect, and
    NULL for documents without a word, which are linked with nothing.  Texts with
    fewer than five words are one shingle.  Other columns pass through.
    """
    others = [c for c in docs.columns if c.lower() not in ("text", "n_shingles", "component")]
    key = text_key(F.col("text"))
    rows = docs.select("text", F.struct(F.lit(0).alias("_"), *others).alias("others"), key.alias("key"))
    schema = StructType([*rows.drop("text").schema.fields]).add("n_shingles", "long").add("node", "long")
    sketches = stored(rows.mapInArrow(_sketch, schema.add("bands", ArrayType(LongType())).add("signature", "binary")))
    full = sketches.where("n_shingles > 0")

    members = full.select("node", F.explode("bands").alias("bucket"))
    shared = members.groupBy("bucket").agg(F.min("node").alias("center"), F.max("node").alias("last")).where("center < last")
    members = stored(members.join(shared.select("bucket", "center"), "bucket").distinct())
    nodes = full.join(members.select("node").distinct(), "node", "left_semi")
    nodes = stored(nodes.groupBy("node").agg(F.first("n_shingles").alias("size"), F.first("signature").alias("signature"), F.min("key").alias("key")))
    texts = docs.select(key.alias("key"), "text").join(nodes.select("key", "node"), "key")
    texts = stored(texts.groupBy("node").agg(F.first("text").alias("text")))

    def with_both(pairs: DataFrame, table: DataFrame, *columns: str) -> DataFrame:
        for side in ("x", "y"):
            pairs = pairs.join(table.select(F.col("node").alias(side), *(F.col(c).alias(f"{c}_{side}") for c in columns)), side)
        return pairs.select("x", "y", *(f"{c}_{side}" for c in columns for side in ("x", "y")))

    def confirm(pairs: DataFrame) -> DataFrame:
        """Each center's text goes along once for every ``_BLOCK`` of its members."""
        pairs = stored(pairs)
        centers = pairs.groupBy("x").agg(F.ceil(F.count(F.lit(1)) / _BLOCK).cast("int").alias("parts"))
        members = pairs.join(centers, "x").select("x", F.pmod(F.xxhash64("y"), F.col("parts")).cast("int").alias("part"), "y")
        own = centers.select("x", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), F.col("x").alias("y"))
        rows = members.union(own).join(texts.withColumnRenamed("node", "y"), "y")
        rows = rows.repartition("x", "part").sortWithinPartitions("x", "part", F.col("x") != F.col("y"))
        return stored(rows.select("x", "y", "text").mapInArrow(_confirmed, "x bigint, y bigint"))

    def links_of(stars: DataFrame) -> DataFrame:
        return confirm(with_both(stars.distinct(), nodes, "size", "signature").mapInArrow(_likely, "x bigint, y bigint"))

    # The center has been compared with all other members of its bucket.
    others_of = members.where("node != center").select("bucket", "node").join(nodes.select("node", "size"), "node")

    def with_component(rows: DataFrame, groups: DataFrame) -> DataFrame:
        return rows.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))

    def undecided(rows: DataFrame, groups: DataFrame) -> DataFrame:
        """``bucket, node, size, component, n``: the ``n`` members of each bucket of
        ``rows`` that still holds several components."""
        rows = stored(with_component(rows.select("bucket", "node", "size"), groups))
        mixed = rows.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.count(F.lit(1)).alias("n")).where("low < high")
        return stored(rows.join(mixed.select("bucket", "n"), "bucket"))

    links = links_of(members.where("node != center").select(F.col("center").alias("x"), F.col("node").alias("y")))
    groups = components(links)
    joined = undecided(others_of, groups)
    crowded = joined.where(F.col("n") > MANY)
    if crowded.isEmpty():
        joined = joined.withColumn("common", F.col("size"))
    else:
        held = stored(texts.join(crowded.select("node").distinct(), "node").select("text", "node").mapInArrow(_shingles, "node bigint, shingle bigint"))
        # Shingles of the same nodes have the same ``who``.
        who = [F.bit_xor(F.xxhash64(F.lit(i), "node")).alias(f"who_{i}") for i in (0, 1)]
        shared = stored(held.groupBy("shingle").agg(F.count(F.lit(1)).alias("n"), *who).where("n > 1"))
        common = held.join(shared.where(F.col("n") > MANY).select("shingle"), "shingle")
        common = stored(common.groupBy("node").agg(F.count(F.lit(1)).alias("common")))
        # The member closest to the common shingles is linked to most versions.
        typical = crowded.join(common, "node").groupBy("bucket").agg(F.max(F.struct(2 * F.col("common") - F.col("size"), "node")).alias("best"))
        stars = crowded.join(typical, "bucket").select(F.col("best.node").alias("x"), F.col("node").alias("y")).where("x != y")
        links = links.union(links_of(stars))
        groups = components(links)
        # Each set of nodes that share rare shingles is one more bucket.  Components only
        # grow, so no other buckets than before can be undecided.
        rare = shared.where(F.col("n") <= MANY).groupBy("who_0", "who_1", "n").agg(F.min("shingle").alias("shingle"))
        rare = held.join(rare.select("shingle"), "shingle").join(nodes.select("node", "size"), "node")
        rare = rare.select(F.col("shingle").alias("bucket"), "node", "size")
        joined = undecided(joined.select(*rare.columns).union(rare), groups).join(common, "node", "left")
        joined = stored(joined.withColumn("common", F.when(F.col("n") > MANY, F.coalesce("common", F.lit(0))).otherwise(F.col("size"))))
    open_ = joined.groupBy("bucket").agg(F.count(F.lit(1)).alias("members"), F.sum("size").alias("shingles"))
    blocks = F.ceil(F.greatest(F.col("members") / _BLOCK, F.col("shingles") / _BLOCK_SHINGLES)).cast("int")
    rest = joined.join(open_.select("bucket", blocks.alias("blocks")), "bucket").join(nodes.select("node", "signature"), "node")
    rest = rest.withColumn("side", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    block = ["bucket", "a", "b"]
    rest = rest.groupBy("bucket", F.least("side", "other").alias("a"), F.greatest("side", "other").alias("b"))
    rest = rest.agg(F.collect_list(F.struct("component", "node", "size", "common", "signature")).alias("members"))
    rest = rest.mapInArrow(_undecided, "bucket bigint, a int, b int, node bigint, component bigint").join(texts, "node")
    more = stored(rest.groupBy(*block).applyInArrow(_joined, "x bigint, y bigint"))
    if not more.isEmpty():
        groups = components(links.union(more))
    found = sketches.join(groups, "node", "left")
    component = F.when(F.col("n_shingles") > 0, F.coalesce("component", "node"))
    return found.select(*(F.col("others")[c].alias(c) for c in others), "n_shingles", component.alias("component"))


def with_smallest_id(found: DataFrame) -> DataFrame:
    """Add ``component_id``, the smallest ``doc_id`` of the row's component; a
    document without one is its own."""
    smallest = found.where("component is not null").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return found.join(smallest, "component", "left").withColumn("component_id", F.coalesce("component_id", "doc_id"))


def keep_one_each(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each near-duplicate group: the smallest ``doc_id``.

    Documents without words all stay, and so do rows that repeat a kept id.
    """
    mark = unused(docs, "doc_id_kept")
    dropped = with_smallest_id(near_duplicates(docs.select("doc_id", "text"))).where("doc_id != component_id")
    dropped = dropped.select(F.col("doc_id").alias(mark)).distinct()
    return docs.join(dropped, F.col("doc_id") == F.col(mark), "left_anti")


def near_duplicates_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document: its shingle count, the smallest doc_id of its group, and
    whether it is the one to keep."""
    found = near_duplicates(read_table(spark, source_dir, "documents").select("doc_id", "text"))
    return with_smallest_id(found).select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))
