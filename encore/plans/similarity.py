"""Similar artists, judged by the listening sessions they share."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from encore.operators.topk import top_k_per_group
from encore.session import ensure_checkpoint_dir
from encore.sources import tables

#: Sessions with more artists than this are compared by classes of artists.
PAIR_LIMIT = 500


def _numbered(sizes: DataFrame) -> DataFrame:
    """``artist, size, id`` with numbers from 0 in the order of the artists' names."""
    rows = sizes.orderBy("artist").withColumn("place", F.monotonically_increasing_id()).checkpoint()
    # The upper bits of a place are its partition, the lower 33 count within it.
    part = F.shiftright("place", 33).alias("part")
    counts = rows.groupBy(part).agg(F.count(F.lit(1)).alias("n"))
    before = counts.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before"))
    rows = rows.select("artist", F.col("size").cast("int").alias("size"), part, (F.col("place") - F.shiftleft(F.shiftright("place", 33), 33)).alias("at"))
    return rows.join(F.broadcast(before), "part").select("artist", "size", (F.col("before") + F.col("at")).cast("int").alias("id"))


def similar_artists(events: DataFrame, k: int = 10, pair_limit: int = PAIR_LIMIT) -> DataFrame:
    """``artist, similar_artist, rank, shared_sessions, similarity``: for each artist the
    ``k`` with the largest share of common sessions among the sessions of both.

    Sessions of up to ``pair_limit`` artists are expanded into pairs.  Each artist gets
    the numbers and sizes of all artists of its sessions in one exchange; counting and
    ranking them needs no other.

    Larger sessions are not expanded.  Artists that are in the same large sessions, and
    in equally many sessions overall, form a class: without a common small session all
    of them are equally similar to a given artist.  So classes are compared with classes,
    and each gives its first ``k`` + 1 artists (an artist may meet itself among them).
    Those with a common small session as well are more similar still, so no better
    artist is missed.
    """
    ensure_checkpoint_dir(events.sparkSession)
    plays = events.where((F.col("page") == "NextSong") & F.col("userId").isNotNull() & F.col("artist").isNotNull())
    played = plays.select(F.struct("userId", "sessionId").alias("session"), "artist").distinct().checkpoint()
    names = _numbered(played.groupBy("artist").agg(F.count(F.lit(1)).alias("size"))).checkpoint()
    played = played.join(names, "artist").select("session", "id", "size")
    sessions = played.groupBy("session").agg(F.count(F.lit(1)).alias("artists"))
    likeness = F.col("shared") / (F.col("size") + F.col("other_size") - F.col("shared"))
    order = [F.col("similarity").desc(), F.col("other")]

    members = F.collect_list(F.struct("id", "size"))
    small = played.join(sessions.where(F.col("artists") <= pair_limit), "session").groupBy("session").agg(members.alias("members"))
    small = small.select(F.explode("members").alias("one"), F.col("members.id").alias("others"), F.col("members.size").alias("sizes"))
    small = small.select("one.id", "one.size", "others", "sizes").repartition("id")
    pairs = small.select("id", "size", F.explode(F.arrays_zip("others", "sizes")).alias("other"))
    pairs = pairs.select("id", "size", F.col("other.others").alias("other"), F.col("other.sizes").alias("other_size")).where("id != other")
    pairs = pairs.groupBy("id", "size", "other", "other_size").agg(F.count(F.lit(1)).alias("shared"))

    large = played.join(sessions.where(F.col("artists") > pair_limit), "session")
    members = large.groupBy("id", "size").agg(F.sort_array(F.collect_list("session")).alias("large")).checkpoint()
    if members.isEmpty():
        found = pairs.withColumn("similarity", likeness)
    else:
        both = F.size(F.array_intersect("large", "other_large")).cast("bigint")
        others = members.select(F.col("id").alias("other"), F.col("size").alias("other_size"), F.col("large").alias("other_large"))
        pairs = pairs.join(members.select("id", "large"), "id", "left").join(others.drop("other_size"), "other", "left")
        more = F.when(F.col("large").isNotNull() & F.col("other_large").isNotNull(), both).otherwise(0)
        pairs = pairs.select("id", "size", "other", "other_size", (F.col("shared") + more).alias("shared"))

        classes = members.select("large", "size").distinct()
        meets = classes.withColumn("session", F.explode("large"))
        meets = meets.join(meets.select("session", F.col("large").alias("other_large"), F.col("size").alias("other_size")), "session").drop("session").distinct()
        first = top_k_per_group(others, ["other_large", "other_size"], [F.col("other")], k + 1).drop("rank")
        meets = meets.withColumn("shared", both).join(first, ["other_large", "other_size"])
        best = top_k_per_group(meets.withColumn("similarity", likeness), ["large", "size"], order, k + 1)
        by_class = members.join(best.select("large", "size", "other", "other_size", "shared"), ["large", "size"]).where("id != other")
        found = pairs.unionByName(by_class.select(*pairs.columns)).groupBy("id", "size", "other", "other_size").agg(F.max("shared").alias("shared"))
        found = found.withColumn("similarity", likeness)

    ranked = top_k_per_group(found, ["id"], order, k)
    ranked = ranked.join(names.select("id", "artist"), "id").join(names.select(F.col("id").alias("other"), F.col("artist").alias("similar_artist")), "other")
    return ranked.select("artist", "similar_artist", "rank", F.col("shared").alias("shared_sessions"), "similarity")


def similar_artists_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return similar_artists(tables.log_events(spark, source_dir))


SIMILAR_ARTISTS_SQL = """
WITH p AS (SELECT DISTINCT userId, sessionId, artist FROM log_events WHERE page = 'NextSong' AND userId IS NOT NULL AND artist IS NOT NULL),
n AS (SELECT artist, count(*) AS n FROM p GROUP BY 1),
s AS (SELECT a.artist, b.artist AS other, count(*) AS shared FROM p a JOIN p b ON a.userId = b.userId AND a.sessionId = b.sessionId AND a.artist <> b.artist GROUP BY 1, 2),
r AS (SELECT s.artist, other AS similar_artist, shared, shared / (x.n + y.n - shared) AS similarity
      FROM s JOIN n x ON x.artist = s.artist JOIN n y ON y.artist = other)
SELECT artist, similar_artist, CAST(row_number() OVER (PARTITION BY artist ORDER BY similarity DESC, similar_artist) AS INT) AS rank,
       shared AS shared_sessions, similarity FROM r QUALIFY rank <= 10"""
