"""Column profiling of the staging data: maxima, cardinalities, longest values,
latest timestamps and a NULL/empty/distinct profile of every source column.

Longest-value probes run as one scan per table: the probed columns are
unpivoted into (column_name, value) rows, distinct probes are de-duplicated,
and a per-column ``row_number`` bounded by a literal keeps the top rows.  The
literal bound lets Spark insert a partial ``WindowGroupLimit`` before the
shuffle, so a column's rows never meet in a single task.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from encore.functions.text import value_text
from encore.sources import tables


def _one():
    return F.lit(1)


def column_maxima(songs: DataFrame) -> DataFrame:
    return songs.agg(
        F.max("num_songs").alias("max_num_songs"),
        F.max("artist_latitude").alias("max_latitude"),
        F.max("artist_longitude").alias("max_longitude"),
    )


COLUMN_MAXIMA_SQL = """
SELECT max(num_songs) AS max_num_songs, max(artist_latitude) AS max_latitude, max(artist_longitude) AS max_longitude
FROM song_catalog"""


def column_cardinality(songs: DataFrame, events: DataFrame) -> DataFrame:
    a = songs.agg(F.count_distinct("num_songs").alias("distinct_num_songs"))
    b = events.agg(F.count_distinct("userId").alias("distinct_users"))
    return a.crossJoin(b)


COLUMN_CARDINALITY_SQL = """
SELECT (SELECT count(DISTINCT num_songs) FROM song_catalog) AS distinct_num_songs,
       (SELECT count(DISTINCT userId) FROM log_events) AS distinct_users"""


@dataclass(frozen=True)
class Probe:
    column: str
    k: int
    distinct: bool
    drop_null: bool


# Longest-value probes of the song records: (column, k, distinct, drops NULL).
SONG_PROBES = (
    Probe("artist_id", 1, False, False),
    Probe("artist_location", 2, True, True),
    Probe("artist_name", 2, True, False),
    Probe("title", 2, True, False),
    Probe("duration", 2, False, False),
    Probe("year", 2, False, False),
)

# Longest-value probes of the events, grouped as (k, distinct, drops NULL).
EVENT_PROBES = tuple(
    [Probe(c, 2, True, True) for c in ("artist", "firstName", "lastName", "location", "registration", "song", "userAgent")]
    + [Probe("gender", 5, True, True)]
    + [Probe(c, 5, True, False) for c in ("auth", "level", "method", "page", "status")]
    + [Probe(c, 2, False, True) for c in ("itemInSession", "length", "userId")]
    + [Probe("sessionId", 2, False, False)]
)


def longest_values(df: DataFrame, probes: tuple[Probe, ...]) -> DataFrame:
    """The k longest values of each probed column, as text.

    Order: value_length descending with NULL first (a NULL ranks highest),
    then value ascending by code point.  Numbers render in plain decimal.
    """
    types = dict(df.dtypes)
    max_k = max(p.k for p in probes)
    parts = []
    for distinct in (True, False):
        chosen = [p for p in probes if p.distinct == distinct]
        if not chosen:
            continue
        pairs = F.array(
            *[F.struct(F.lit(p.column).alias("column_name"), value_text(p.column, types[p.column]).alias("value")) for p in chosen]
        )
        rows = df.select(F.explode(pairs).alias("_p")).select("_p.column_name", "_p.value")
        drop = [p.column for p in chosen if p.drop_null]
        if drop:
            rows = rows.where(~(F.col("column_name").isin(drop) & F.col("value").isNull()))
        if distinct:
            rows = rows.distinct()
        parts.append(rows)
    rows = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    rows = rows.withColumn("value_length", F.length("value"))
    w = Window.partitionBy("column_name").orderBy(F.col("value_length").desc_nulls_first(), F.col("value").asc_nulls_first())
    ranked = rows.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= F.lit(max_k))
    k_of = F.lit(None).cast("int")
    for p in probes:
        k_of = F.when(F.col("column_name") == p.column, F.lit(p.k)).otherwise(k_of)
    return ranked.where(F.col("rank") <= k_of).select(
        "column_name", F.col("rank").cast("int").alias("rank"), "value", F.col("value_length").cast("int").alias("value_length")
    )


def longest_song_values(songs: DataFrame) -> DataFrame:
    return longest_values(songs, SONG_PROBES)


def longest_event_values(events: DataFrame) -> DataFrame:
    return longest_values(events, EVENT_PROBES)


def _value_sql(c: str, dtype: str) -> str:
    if dtype == "double":
        return f"regexp_replace(CAST({c} AS VARCHAR), '\\.0$', '')"
    return f"CAST({c} AS VARCHAR)"


def _longest_sql(table: str, probes, types: dict) -> str:
    selects = []
    for p in probes:
        v = _value_sql(p.column, types.get(p.column, "string"))
        src = f"SELECT {'DISTINCT ' if p.distinct else ''}{v} AS value FROM {table}"
        if p.drop_null:
            src += f" WHERE {p.column} IS NOT NULL"
        selects.append(
            f"SELECT '{p.column}' AS column_name, CAST(rk AS INT) AS rank, value, CAST(length(value) AS INT) AS value_length FROM ("
            f"SELECT value, row_number() OVER (ORDER BY length(value) DESC NULLS FIRST, value NULLS FIRST) AS rk FROM ({src})) "
            f"WHERE rk <= {p.k}"
        )
    return "\nUNION ALL ".join(selects)


_DOUBLES = {"artist_latitude": "double", "artist_longitude": "double", "duration": "double", "length": "double", "registration": "double"}
LONGEST_SONG_VALUES_SQL = _longest_sql("song_catalog", SONG_PROBES, _DOUBLES)
LONGEST_EVENT_VALUES_SQL = _longest_sql("log_events", EVENT_PROBES, _DOUBLES)


def latest_timestamps(events: DataFrame, k: int = 2) -> DataFrame:
    """The k largest ts (NULL ranks highest), with the length of their text."""
    top = events.select("ts").orderBy(F.col("ts").desc_nulls_first()).limit(k)
    w = Window.orderBy(F.col("ts").desc_nulls_first())
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"), "ts", F.length(F.col("ts").cast("string")).alias("value_length")
    )


LATEST_TIMESTAMPS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY ts DESC NULLS FIRST) AS INT) AS rank, ts, CAST(length(CAST(ts AS VARCHAR)) AS INT) AS value_length
FROM (SELECT ts FROM log_events ORDER BY ts DESC NULLS FIRST LIMIT 2)"""


def column_null_profile(named_tables: dict[str, DataFrame]) -> DataFrame:
    """Per table and column: rows, NULLs, empty strings and exact distinct
    non-NULL values.  Counts come from one aggregate per table; distinct values
    from one unpivoted, de-duplicated scan per table (doubles compare by value,
    so -0.0 is folded into 0.0)."""
    out = None
    for table, df in named_tables.items():
        types = dict(df.dtypes)
        aggs = [F.count(_one()).alias("_rows")]
        for c, t in types.items():
            aggs.append(F.count(F.when(F.col(c).isNull(), _one())).alias(f"n_{c}"))
            empty = F.count(F.when(F.length(c) == 0, _one())) if t == "string" else F.lit(0).cast("bigint")
            aggs.append(empty.alias(f"e_{c}"))
        counts = df.agg(*aggs)
        stacked = counts.select(
            F.explode(
                F.array(*[F.struct(F.lit(c).alias("column_name"), F.col("_rows").alias("rows"), F.col(f"n_{c}").alias("nulls"), F.col(f"e_{c}").alias("empties")) for c in types])
            ).alias("_s")
        ).select("_s.*")

        def as_text(c, t):
            if t in ("double", "float"):
                return F.when(F.col(c) == 0, F.lit("0")).otherwise(F.col(c).cast("string"))
            return F.col(c).cast("string")

        values = df.select(
            F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), as_text(c, t).alias("v")) for c, t in types.items()])).alias("_v")
        ).select("_v.column_name", "_v.v").where(F.col("v").isNotNull()).distinct()
        distinct_counts = values.groupBy("column_name").agg(F.count(_one()).alias("distinct_values"))
        part = stacked.join(distinct_counts, "column_name", "left").select(
            F.lit(table).alias("table_name"), "column_name", "rows", "nulls", "empties",
            F.coalesce("distinct_values", F.lit(0)).cast("bigint").alias("distinct_values"),
        )
        out = part if out is None else out.unionByName(part)
    return out


def _null_profile_sql(table: str, cols: list[tuple[str, str]]) -> str:
    parts = []
    for c, t in cols:
        empt = f"count(*) FILTER (WHERE length({c}) = 0)" if t == "string" else "0"
        parts.append(
            f"SELECT '{table}' AS table_name, '{c}' AS column_name, count(*) AS rows, count(*) FILTER (WHERE {c} IS NULL) AS nulls, "
            f"CAST({empt} AS BIGINT) AS empties, count(DISTINCT {c}) AS distinct_values FROM {table}"
        )
    return "\nUNION ALL ".join(parts)


_S, _D, _I = "string", "double", "int"
COLUMN_NULL_PROFILE_SQL = "\nUNION ALL ".join(
    [
        _null_profile_sql("log_events", [("log_file", _S), ("artist", _S), ("auth", _S), ("firstName", _S), ("gender", _S), ("itemInSession", _I), ("lastName", _S), ("length", _D), ("level", _S), ("location", _S), ("method", _S), ("page", _S), ("registration", _D), ("sessionId", _S), ("song", _S), ("status", _I), ("ts", _I), ("userAgent", _S), ("userId", _I)]),
        _null_profile_sql("log_lines", [("log_file", _S), ("line_no", _I), ("line", _S)]),
        _null_profile_sql("song_files", [("path", _S), ("body", _S)]),
        _null_profile_sql("song_catalog", [("num_songs", _I), ("artist_id", _S), ("artist_latitude", _D), ("artist_longitude", _D), ("artist_location", _S), ("artist_name", _S), ("song_id", _S), ("title", _S), ("duration", _D), ("year", _I)]),
    ]
)


def column_maxima_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return column_maxima(tables.song_catalog(spark, source_dir))


def column_cardinality_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return column_cardinality(tables.song_catalog(spark, source_dir), tables.log_events(spark, source_dir))


def longest_song_values_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return longest_song_values(tables.song_catalog(spark, source_dir))


def longest_event_values_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return longest_event_values(tables.log_events(spark, source_dir))


def latest_timestamps_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return latest_timestamps(tables.log_events(spark, source_dir))


def column_null_profile_job(spark: SparkSession, source_dir: str) -> DataFrame:
    names = ("log_events", "log_lines", "song_files", "song_catalog")
    return column_null_profile({n: tables.read_table(spark, source_dir, n) for n in names})
