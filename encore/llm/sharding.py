"""Pack documents into shards that are even in bytes, tokens and rows.

Documents with equal texts form a group.  Vector bin packing places one item at
a time, the largest first, into the shard whose remaining capacity has the
highest dot product with the item's sizes.  The number of items is bounded:
groups too large for a fair packing are items of their own, and all other groups
are hashed into cells.  The cells come in levels of halving volume, so the last
and smallest ones fill what unevenness the larger ones left.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from encore.llm.frames import stored, text_key
from encore.sources.tables import read_table

_LEVELS, _CELLS = 10, 512
_MEASURES = ("size", "tokens", "one")


def _placed(items: list, totals: np.ndarray, shards: int, weights: tuple[float, float, float]) -> list[int]:
    """The shard of each item; ``items`` holds (bytes, tokens, rows)."""
    sizes = np.array(items, float).reshape(-1, 3) * shards / np.maximum(totals, 1)
    left, out = np.ones((shards, 3)), [0] * len(sizes)
    for i in np.argsort(-sizes.max(axis=1), kind="stable"):
        shard = int(np.argmax(left @ (sizes[i] * weights)))
        left[shard] -= sizes[i]
        out[i] = shard
    return out


def pack_shards(docs: DataFrame, shards: int = 40, overhead: int = 16, weights: tuple[float, float, float] = (1.0, 0.02, 0.02)) -> DataFrame:
    """``doc_id, size, text_crc32, n_tokens, shard, slot`` for every row of ``docs``.

    ``size`` is the text's UTF-8 bytes plus ``overhead``; a NULL text has none.
    ``weights`` says how much evenness in bytes, tokens and rows counts.
    Equal texts share a shard unless their group exceeds half a shard; such a
    group is cut into pieces of a sixteenth of a shard.  ``slot`` numbers the
    rows of a shard from 0 without gaps.  Every row is placed, also repeated ones.
    """
    spark = docs.sparkSession
    text = F.coalesce("text", F.lit(""))
    rows = stored(
        docs.select(
            "doc_id",
            (F.octet_length(text) + overhead).cast("bigint").alias("size"),
            F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"),
            F.size(F.regexp_extract_all(text, F.lit("[^ \\t-\\r]+"), F.lit(0))).cast("bigint").alias("tokens"),
            text_key(F.col("text")).alias("group"),
            F.monotonically_increasing_id().alias("row"),
            F.lit(1).alias("one"),
        )
    )
    sums = [F.sum(c).cast("double").alias(c) for c in _MEASURES]
    totals = np.array([x or 0 for x in rows.agg(*sums).first()], float)
    # A group above 1/16 of a shard in any measure: at most 3 * 16 * shards of them.
    limit = totals / shards / 16
    large = rows.groupBy("group").agg(*sums).where(" or ".join(f"{c} > {float(v)!r}D" for c, v in zip(_MEASURES, limit, strict=True)) or "false").collect()
    items, table = [], []
    for g in large:
        share = max(g[c] / v for c, v in zip(_MEASURES, limit, strict=True) if v)
        pieces = 1 if share <= 8 or g.one == 1 else int(min(np.ceil(share), g.one))
        for piece in range(pieces):
            items.append([g[c] / pieces for c in _MEASURES])
            table.append((g.group.a, g.group.b, pieces, piece))
    u = (F.pmod(F.col("group.a"), F.lit(1 << 30)) + 1) / F.lit(float(1 << 30))
    level = F.least(F.floor(-F.log2(u)), F.lit(_LEVELS - 1))
    cell = (level * _CELLS + F.pmod(F.col("group.b"), F.lit(_CELLS))).cast("int")
    cut = spark.createDataFrame([(a, b, n) for a, b, n, piece in table if piece == 0], "a bigint, b bigint, pieces int")
    cut = F.broadcast(cut.select(F.struct("a", "b").alias("group"), "pieces"))
    rows = rows.join(cut, "group", "left")
    rows = rows.withColumn("cell", F.when(F.col("pieces").isNull(), cell)).withColumn("piece", F.pmod("row", "pieces").cast("int"))
    small = rows.where("cell is not null").groupBy("cell").agg(*sums).orderBy("cell").collect()
    shard = _placed(items + [[c[m] for m in _MEASURES] for c in small], totals, shards, weights)
    placed = [(a, b, piece, None, s) for (a, b, _, piece), s in zip(table, shard, strict=False)]
    placed += [(None, None, None, c.cell, s) for c, s in zip(small, shard[len(table) :], strict=True)]
    places = spark.createDataFrame(placed, "a bigint, b bigint, piece int, cell int, shard int")
    item = lambda a, b: F.when(F.col("cell").isNull(), F.struct(a.alias("a"), b.alias("b"), F.col("piece"))).otherwise(
        F.struct(F.col("cell").cast("bigint").alias("a"), F.lit(-1).cast("bigint").alias("b"), F.lit(-1).alias("piece"))
    )
    places = F.broadcast(places.select(item(F.col("a"), F.col("b")).alias("item"), "shard"))
    rows = rows.withColumn("item", item(F.col("group.a"), F.col("group.b"))).join(places, "item")
    # Slots: numbered within each stored partition, after the rows of earlier ones.
    rows = rows.withColumn("part", F.shiftright("row", 33))
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = rows.groupBy("shard", "part").count().select("shard", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("offset"))
    within = F.row_number().over(Window.partitionBy("shard", "part").orderBy("row")) - 1
    return rows.withColumn("within", within).join(offsets, ["shard", "part"]).select(
        "doc_id", "size", "text_crc32", F.col("tokens").alias("n_tokens"), "shard", (F.col("offset") + F.col("within")).cast("bigint").alias("slot")
    )


def sharding_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Place all documents into 40 shards of near equal bytes."""
    packed = pack_shards(read_table(spark, source_dir, "documents").select("doc_id", "text"))
    return packed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
