"""The streaming jobs.  Each has a transformation of a stream and a runner
that processes a landing folder to completion and returns the final result.

Counts per window are kept as partial results: every micro-batch stores its own counts,
and reading adds them up.  So a row counts however late it comes, and no state grows
with the listeners of a window.  Sessions are kept as parts in the same way.  Only level
changes, which depend on the order of one listener's events, keep state and a watermark.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from encore.functions.time import epoch_ms_to_timestamp
from encore.operators.star import FACT_COLUMNS, match_plays, song_keys
from encore.operators.topk import top_k_per_group
from encore.schemas import STAGING_EVENTS
from encore.session import ensure_checkpoint_dir
from encore.sources import raw_json
from encore.streaming.core import (
    LATE_DATA,
    LOG_EVENTS_DDL,
    LOG_LINES_DDL,
    event_time,
    keyed_result,
    keyed_sink,
    new_rows_sink,
    read_event_stream,
    read_stream,
    run_available,
    stored_batches,
)

MINUTE_MS, HOUR_MS = 60_000, 3_600_000
# Daily log files per micro-batch.
FILES_PER_TRIGGER = 4


_LISTENER_DDL = "window_ms bigint, user_id bigint, plays bigint, paid boolean"


def _count_listeners(width_ms: int, path: str):
    """Stores a micro-batch's rows per window and listener."""
    write = keyed_sink(path)

    def count(batch: DataFrame, batch_id: int) -> None:
        window = (F.floor(F.col("ts") / width_ms) * width_ms).cast("bigint").alias("window_ms")
        counts = batch.groupBy(window, F.col("userId").cast("bigint").alias("user_id"))
        write(counts.agg(F.count(F.lit(1)).alias("plays"), F.coalesce(F.bool_or(F.col("level") == "paid"), F.lit(False)).alias("paid")), batch_id)

    return count


def windowed_listeners(spark: SparkSession, path: str) -> DataFrame:
    """``window_ms, plays, listeners, paid_users`` of all micro-batches so far."""
    per_user = stored_batches(spark, path, _LISTENER_DDL).groupBy("window_ms", "user_id").agg(F.sum("plays").alias("plays"), F.bool_or("paid").alias("paid"))
    known = F.col("user_id").isNotNull()
    return per_user.groupBy("window_ms").agg(
        F.sum("plays").alias("plays"), F.count_if(known).alias("listeners"), F.count_if(known & F.col("paid")).alias("paid_users")
    )


# plays per minute -------------------------------------------------------------


def run_plays_per_minute(spark: SparkSession, landing: str, out: str) -> DataFrame:
    plays = read_event_stream(spark, landing, FILES_PER_TRIGGER).where((F.col("page") == "NextSong") & F.col("ts").isNotNull())
    run_available(plays.writeStream.foreachBatch(_count_listeners(MINUTE_MS, f"{out}/result")), f"{out}/checkpoint")
    start = F.col("window_ms")
    return windowed_listeners(spark, f"{out}/result").select(
        epoch_ms_to_timestamp(start).alias("window_start"), epoch_ms_to_timestamp(start + MINUTE_MS).alias("window_end"), "plays", "listeners"
    )


# active users per hour ----------------------------------------------------------


def run_active_users_hourly(spark: SparkSession, landing: str, out: str) -> DataFrame:
    rows = read_event_stream(spark, landing, FILES_PER_TRIGGER).where(F.col("userId").isNotNull() & F.col("ts").isNotNull())
    run_available(rows.writeStream.foreachBatch(_count_listeners(HOUR_MS, f"{out}/result")), f"{out}/checkpoint")
    return windowed_listeners(spark, f"{out}/result").select(
        epoch_ms_to_timestamp("window_ms").alias("hour_start"), F.col("listeners").alias("active_users"), "paid_users"
    )


# top songs per hour -------------------------------------------------------------

_SONG_HOUR_DDL = "hour_start timestamp_ntz, song string, artist string, plays long"


def run_top_songs_hourly(spark: SparkSession, landing: str, out: str, k: int = 5) -> DataFrame:
    plays = read_event_stream(spark, landing, FILES_PER_TRIGGER).where(
        (F.col("page") == "NextSong") & F.col("ts").isNotNull() & F.col("song").isNotNull() & F.col("artist").isNotNull()
    )
    write, keys = keyed_sink(f"{out}/result"), ["hour_start", "song", "artist"]

    def count(batch: DataFrame, batch_id: int) -> None:
        hour = epoch_ms_to_timestamp(F.floor(F.col("ts") / HOUR_MS) * HOUR_MS).alias("hour_start")
        write(batch.groupBy(hour, "song", "artist").agg(F.count(F.lit(1)).alias("plays")), batch_id)

    run_available(plays.writeStream.foreachBatch(count), f"{out}/checkpoint")
    counts = stored_batches(spark, f"{out}/result", _SONG_HOUR_DDL).groupBy(*keys).agg(F.sum("plays").alias("plays"))
    ranked = top_k_per_group(counts, ["hour_start"], [F.col("plays").desc(), F.col("song"), F.col("artist")], k)
    return ranked.select("hour_start", "rank", "song", "artist", "plays")


# de-duplicated events -----------------------------------------------------------

LOG_EVENT_COLUMNS = STAGING_EVENTS.column_names + ["log_file"]


def run_dedup_events(spark: SparkSession, landing: str, out: str) -> DataFrame:
    """Each distinct record once; repeats of a record come with the same log file."""
    stream = read_event_stream(spark, landing, FILES_PER_TRIGGER).select(*LOG_EVENT_COLUMNS)
    run_available(stream.writeStream.foreachBatch(new_rows_sink(f"{out}/result", F.col("log_file"))), f"{out}/checkpoint")
    return stored_batches(spark, f"{out}/result", LOG_EVENTS_DDL).select(*LOG_EVENT_COLUMNS)


# facts from the stream ----------------------------------------------------------


def run_stream_facts(spark: SparkSession, landing: str, songs: DataFrame, out: str) -> DataFrame:
    """Facts of the plays as they arrive, each once; the song records are fixed."""
    ensure_checkpoint_dir(spark)
    facts = match_plays(read_event_stream(spark, landing, FILES_PER_TRIGGER), song_keys(songs).checkpoint()).select(*FACT_COLUMNS)
    write = new_rows_sink(f"{out}/result", F.to_date("start_time").alias("start_date"))
    run_available(facts.writeStream.foreachBatch(write), f"{out}/checkpoint")
    ddl = "start_time timestamp_ntz, user_id bigint, level string, song_id string, artist_id string, session_id string, location string, user_agent string"
    return stored_batches(spark, f"{out}/result", ddl)


# log ingestion with restart -----------------------------------------------------


def ingest_writer(out: str):
    """Writes each micro-batch of parsed lines: valid rows to the staging
    folder, invalid ones to quarantine, both under the batch id so a replay
    after a restart overwrites instead of duplicating."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        batch.where(F.col("reason").isNull()).drop("reason").write.mode("overwrite").parquet(f"{out}/staging_events/_batch={batch_id}")
        batch.where(F.col("reason").isNotNull()).select("log_file", "line_no", "reason").write.mode("overwrite").parquet(
            f"{out}/quarantine/_batch={batch_id}"
        )
        batch.unpersist()

    return write


def ingest_log_lines(spark: SparkSession, landing: str, out: str, files_per_trigger: int = 1, max_batches: int | None = None) -> None:
    """Ingest landed log files into staging and quarantine.  With
    ``max_batches`` the run stops after that many micro-batches (a partial
    run); a later call resumes from the checkpoint."""
    parsed = raw_json.parse_log_lines(read_stream(spark, landing, LOG_LINES_DDL, files_per_trigger))
    write, written = ingest_writer(out), 0

    def counted(batch: DataFrame, batch_id: int) -> None:
        nonlocal written
        if written == max_batches:
            raise InterruptedError("stopped after the requested number of micro-batches")
        write(batch, batch_id)
        written += 1

    writer = parsed.writeStream.foreachBatch(counted).option("checkpointLocation", f"{out}/checkpoint")
    query = writer.trigger(availableNow=True).start()
    try:
        query.awaitTermination()
    except StreamingQueryException as e:
        if max_batches is None or "InterruptedError" not in str(e):
            raise


def ingest_counts(spark: SparkSession, out: str) -> DataFrame:
    staging = spark.read.schema(LOG_EVENTS_DDL + ", line_no int, _batch long").parquet(f"{out}/staging_events")
    quarantine = spark.read.schema("log_file string, line_no int, reason string, _batch long").parquet(f"{out}/quarantine")
    loaded = staging.groupBy("log_file").agg(F.count(F.lit(1)).alias("rows_loaded"))
    rejected = quarantine.groupBy("log_file").agg(F.count(F.lit(1)).alias("rows_quarantined"))
    return loaded.join(rejected, "log_file", "full").select(
        "log_file", F.coalesce("rows_loaded", F.lit(0)).alias("rows_loaded"), F.coalesce("rows_quarantined", F.lit(0)).alias("rows_quarantined")
    )


# activity sessions ------------------------------------------------------------

SESSION_GAP_MS = 30 * 60_000
DAY_MS = 86_400_000
_SESSION_DDL = "user_id bigint, start_ms bigint, last_ms bigint, events bigint, plays bigint"


def joined_sessions(parts: DataFrame, keys: list[str], gap_ms: int) -> DataFrame:
    """Join the parts of sessions (``start_ms, last_ms, events, plays``) of equal ``keys``
    that follow each other within ``gap_ms``; a gap of exactly ``gap_ms`` still joins."""
    order = Window.partitionBy(*keys).orderBy("start_ms")
    last = F.max("last_ms").over(order.rowsBetween(Window.unboundedPreceding, -1))
    parts = parts.withColumn("_opens", F.coalesce(F.col("start_ms") - last > gap_ms, F.lit(True)))
    session = F.count_if("_opens").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return parts.withColumn("_session", session).groupBy(*keys, "_session").agg(
        F.min("start_ms").alias("start_ms"), F.max("last_ms").alias("last_ms"), F.sum("events").alias("events"), F.sum("plays").alias("plays")
    )


def run_activity_sessions(spark: SparkSession, landing: str, out: str, gap_ms: int = SESSION_GAP_MS) -> DataFrame:
    """Per listener, runs of events each within ``gap_ms`` of the previous; sessionId is
    ignored.

    The state is each micro-batch's sessions, cut at midnight so that a busy listener is
    spread over tasks.  Reading joins them, so a late event may extend or bridge sessions.
    """
    rows = read_event_stream(spark, landing, FILES_PER_TRIGGER).where(F.col("userId").isNotNull() & F.col("ts").isNotNull())
    rows = rows.select(
        F.col("userId").cast("bigint").alias("user_id"), F.floor(F.col("ts") / DAY_MS).alias("day"), F.col("ts").alias("start_ms"), F.col("ts").alias("last_ms"),
        F.lit(1).alias("events"), F.when(F.col("page") == "NextSong", 1).otherwise(0).alias("plays"),
    )
    write = keyed_sink(f"{out}/result")

    def join(batch: DataFrame, batch_id: int) -> None:
        write(joined_sessions(batch, ["user_id", "day"], gap_ms).drop("day", "_session"), batch_id)

    run_available(rows.writeStream.foreachBatch(join), f"{out}/checkpoint")
    return joined_sessions(stored_batches(spark, f"{out}/result", _SESSION_DDL), ["user_id"], gap_ms).select(
        "user_id",
        epoch_ms_to_timestamp("start_ms").alias("session_start"),
        epoch_ms_to_timestamp(F.col("last_ms") + gap_ms).alias("session_end"),
        "events",
        "plays",
    )


# subscription level changes ---------------------------------------------------

_LEVEL_STATE = "events binary, changes binary"
_LEVEL_OUT = "user_id bigint, changed_ms bigint, from_level string, to_level string, deleted boolean"
# Listeners share a state, as each call for one costs more than its listeners' events.
LISTENER_GROUPS = 128
_EVENTS = pa.schema([("user_id", pa.int64()), ("ts", pa.int64()), ("item", pa.int64()), ("level", pa.string())])
_CHANGES = pa.schema([("user_id", pa.int64()), ("ts", pa.int64()), ("from_level", pa.string()), ("to_level", pa.string())])


def _packed(rows: pd.DataFrame, schema: pa.Schema) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, schema) as writer:
        writer.write_table(pa.Table.from_pandas(rows, schema, preserve_index=False))
    return sink.getvalue().to_pybytes()


def _unpacked(data: bytes) -> pd.DataFrame:
    return pa.ipc.open_stream(data).read_all().to_pandas()


def _differ(a: pd.Series, b: pd.Series) -> pd.Series:
    """Whether two levels differ; NULL equals NULL."""
    return (a != b) & ~(a.isna() & b.isna())


def _merge_levels(events: pd.DataFrame, emitted: pd.DataFrame, watermark: int) -> tuple[pd.DataFrame, pd.DataFrame, pd.DataFrame]:
    """The changes to emit or retract, and the events and changes to keep, of listeners
    with ``events`` (the last of equal ones counts) and changes ``emitted`` before."""
    events = events.drop_duplicates(["user_id", "ts", "item"], keep="last").sort_values(["user_id", "ts", "item"], ignore_index=True)
    user = events["user_id"]
    before = events["level"].shift()
    changed = (user == user.shift()) & _differ(events["level"], before)
    changes = events.assign(from_level=before, to_level=events["level"])[changed]
    changes = changes[_CHANGES.names].drop_duplicates(["user_id", "ts"], keep="last")

    both = changes.merge(emitted, "outer", ["user_id", "ts"], suffixes=("", "_old"), indicator="found")
    new = (both["found"] == "left_only") | (both["found"] == "both") & (
        _differ(both["from_level"], both["from_level_old"]) | _differ(both["to_level"], both["to_level_old"])
    )
    gone = (both["found"] == "right_only") & (both["ts"] > both["user_id"].map(events.groupby("user_id")["ts"].first()))
    for level in ("from_level", "to_level"):
        both[level] = both[level].where(~gone, both[f"{level}_old"])
    out = both.assign(changed_ms=both["ts"], deleted=gone)[new | gone]

    # Each listener's last event behind the watermark, or else the first one, and all later ones.
    behind = (events["ts"] < watermark).groupby(user).transform("sum")
    place = events.groupby("user_id").cumcount()
    kept = events[place >= behind - 1]
    since = changes["user_id"].map(kept.groupby("user_id")["ts"].first())
    return out[["user_id", "changed_ms", "from_level", "to_level", "deleted"]], kept, changes[changes["ts"] > since]


def _level_state_fn(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Per listener: the events not yet behind the watermark (plus the last one before it,
    which carries the listener's last level, kept for as long as the listener exists), and
    the changes already emitted for them.  New or late events are merged in, changes are
    recomputed, new or different ones emitted and vanished ones retracted."""
    events = pd.concat([b[_EVENTS.names] for b in batches])
    old, emitted = map(_unpacked, state.get) if state.exists else (s.empty_table().to_pandas() for s in (_EVENTS, _CHANGES))
    active, with_changes = (rows["user_id"].isin(events["user_id"]) for rows in (old, emitted))
    out, kept, changes = _merge_levels(pd.concat([old[active], events]), emitted[with_changes], state.getCurrentWatermarkMs())
    state.update((_packed(pd.concat([old[~active], kept]), _EVENTS), _packed(pd.concat([emitted[~with_changes], changes]), _CHANGES)))
    yield out


def level_changes(events: DataFrame) -> DataFrame:
    """A row whenever a listener's level differs from their previous event in
    event-time order (ts, then itemInSession), correcting for late rows."""
    user = F.col("userId").cast("bigint")
    rows = events.where(F.col("userId").isNotNull() & F.col("ts").isNotNull()).select(
        F.pmod(F.xxhash64(user), F.lit(LISTENER_GROUPS)).alias("listeners"),
        user.alias("user_id"),
        "ts",
        F.coalesce(F.col("itemInSession").cast("bigint"), F.lit(-1)).alias("item"),
        "level",
        event_time("ts").alias("event_time"),
    )
    return rows.withWatermark("event_time", LATE_DATA).groupBy("listeners").applyInPandasWithState(
        _level_state_fn, _LEVEL_OUT, _LEVEL_STATE, "update", GroupStateTimeout.NoTimeout
    )


def run_level_changes(spark: SparkSession, landing: str, out: str) -> DataFrame:
    stream = level_changes(read_event_stream(spark, landing, FILES_PER_TRIGGER))
    run_available(stream.writeStream.outputMode("update").foreachBatch(keyed_sink(f"{out}/result")), f"{out}/checkpoint")
    res = keyed_result(spark, f"{out}/result", _LEVEL_OUT, ["user_id", "changed_ms"], deletes=True)
    return res.select("user_id", epoch_ms_to_timestamp("changed_ms").alias("changed_at"), "from_level", "to_level")
