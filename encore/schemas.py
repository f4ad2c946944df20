"""Table specs for the two staging tables and the five star tables.

One spec drives table creation, typed loads, constraint checks and layout
reports: column names and Spark types, text widths in UTF-8 bytes, NOT NULL
columns, the distribution key (stored as Spark buckets) and the sort key.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T


@dataclass(frozen=True)
class Column:
    name: str
    spark_type: str
    width: int | None = None  # maximum UTF-8 bytes for text columns
    not_null: bool = False


@dataclass(frozen=True)
class TableSpec:
    name: str
    columns: tuple[Column, ...]
    dist_key: str | None = None
    sort_key: str | None = None
    primary_key: str | None = None
    truncate_strings: bool = False
    extra: dict = field(default_factory=dict)

    @property
    def column_names(self) -> list[str]:
        return [c.name for c in self.columns]

    @property
    def not_null_columns(self) -> list[str]:
        return [c.name for c in self.columns if c.not_null]

    def struct(self) -> T.StructType:
        return T.StructType(
            [T.StructField(c.name, T._parse_datatype_string(c.spark_type), not c.not_null) for c in self.columns]
        )

    def ddl(self) -> str:
        return ", ".join(f"`{c.name}` {c.spark_type}" for c in self.columns)


# Text widths of the staging layout, in UTF-8 bytes.
STAGING_EVENTS = TableSpec(
    "staging_events",
    (
        Column("artist", "string", 256),
        Column("auth", "string", 45),
        Column("firstName", "string", 50),
        Column("gender", "string", 1),
        Column("itemInSession", "smallint"),
        Column("lastName", "string", 50),
        Column("length", "double"),
        Column("level", "string", 10),
        Column("location", "string", 256),
        Column("method", "string", 10),
        Column("page", "string", 50),
        Column("registration", "double"),
        Column("sessionId", "string", 256),
        Column("song", "string", 256),
        Column("status", "smallint"),
        Column("ts", "bigint"),
        Column("userAgent", "string", 1024),
        Column("userId", "int"),
    ),
)

STAGING_SONGS = TableSpec(
    "staging_songs",
    (
        Column("num_songs", "bigint"),
        Column("artist_id", "string", 20),
        Column("artist_latitude", "double"),
        Column("artist_longitude", "double"),
        Column("artist_location", "string", 256),
        Column("artist_name", "string", 256),
        Column("song_id", "string", 20),
        Column("title", "string", 256),
        Column("duration", "double"),
        Column("year", "int"),
    ),
    truncate_strings=True,
)

# Star tables: bare text columns are 256 bytes wide, gender is 1 byte.
FACT_SONGPLAY = TableSpec(
    "fact_songplay",
    (
        Column("songplay_id", "bigint", not_null=True),
        Column("start_time", "timestamp_ntz", not_null=True),
        Column("user_id", "bigint", not_null=True),
        Column("level", "string", 256, not_null=True),
        Column("song_id", "string", 256),
        Column("artist_id", "string", 256),
        Column("session_id", "string", 256, not_null=True),
        Column("location", "string", 256),
        Column("user_agent", "string", 256),
    ),
    dist_key="start_time",
    sort_key="artist_id",
    primary_key="songplay_id",
)

DIM_USER = TableSpec(
    "dim_user",
    (
        Column("user_id", "bigint", not_null=True),
        Column("first_name", "string", 256),
        Column("last_name", "string", 256),
        Column("gender", "string", 1),
        Column("level", "string", 256, not_null=True),
    ),
    sort_key="user_id",
    primary_key="user_id",
)

DIM_SONG = TableSpec(
    "dim_song",
    (
        Column("song_id", "string", 256, not_null=True),
        Column("title", "string", 256, not_null=True),
        Column("artist_id", "string", 256, not_null=True),
        Column("year", "int"),
        Column("duration", "decimal(18,0)"),
    ),
    sort_key="song_id",
    primary_key="song_id",
)

DIM_ARTIST = TableSpec(
    "dim_artist",
    (
        Column("artist_id", "string", 256, not_null=True),
        Column("name", "string", 256, not_null=True),
        Column("location", "string", 256),
        Column("latitude", "decimal(18,0)"),
        Column("longitude", "decimal(18,0)"),
    ),
    sort_key="artist_id",
    primary_key="artist_id",
)

DIM_TIME = TableSpec(
    "dim_time",
    (
        Column("start_time", "timestamp_ntz", not_null=True),
        Column("hour", "int"),
        Column("day", "int"),
        Column("week", "int"),
        Column("month", "int"),
        Column("year", "int"),
        Column("weekday", "string", 256),
    ),
    dist_key="start_time",
    sort_key="start_time",
    primary_key="start_time",
)

STAGING_TABLES = (STAGING_EVENTS, STAGING_SONGS)
STAR_TABLES = (FACT_SONGPLAY, DIM_USER, DIM_SONG, DIM_ARTIST, DIM_TIME)
ALL_TABLES = STAGING_TABLES + STAR_TABLES
SPECS = {t.name: t for t in ALL_TABLES}
