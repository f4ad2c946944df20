"""Listening-activity reports over the parsed activity log (``log_events``).

Conventions shared by the reports:

* Times are epoch milliseconds in UTC; days, hours and weeks are taken from
  ``TIMESTAMP_NTZ`` values, so the session time zone never matters.
* "Repeated rows once" means ``distinct_rows`` first: whole rows are compared by a
  key, and only the columns that a report needs are shuffled with it.  Reports that add
  up seconds use ``distinct()``, which keeps the order of their sums.
* Per-session sequences use windows over (userId, sessionId): a session is a
  bounded run of one listener's activity.  Per-listener sequences use the
  bucketed ``with_neighbors`` operator, because one listener can produce a
  large share of all events.
* Per-group top-k uses ``row_number`` with a literal bound, planned with a
  ``WindowGroupLimit`` before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from encore.functions.text import strip_outer_quotes
from encore.functions.time import epoch_ms_to_timestamp, iso_year, utc_date, week_monday, weekday_number
from encore.operators.sequence import count_before, with_neighbors
from encore.operators.sets import distinct_rows, row_key
from encore.operators.topk import top_k_per_group
from encore.sources import tables

NEXT_SONG = "NextSong"
def _one() -> F.Column:
    return F.lit(1)


def _is_play() -> F.Column:
    return F.col("page") == F.lit(NEXT_SONG)


def _count_if(cond) -> F.Column:
    return F.count(F.when(cond, _one()))


def daily_active_users(events: DataFrame) -> DataFrame:
    rows = distinct_rows(events.where(F.col("userId").isNotNull() & F.col("ts").isNotNull()), "userId", "ts", "level", "page")
    return rows.groupBy(utc_date("ts").alias("day"), "level").agg(
        F.count_distinct("userId").alias("active_users"), _count_if(_is_play()).alias("plays")
    )


DAILY_ACTIVE_USERS_SQL = """
SELECT CAST(make_timestamp(ts * 1000) AS DATE) AS day, level, count(DISTINCT userId) AS active_users,
       count(*) FILTER (WHERE page = 'NextSong') AS plays
FROM (SELECT DISTINCT * FROM log_events WHERE userId IS NOT NULL AND ts IS NOT NULL) GROUP BY 1, 2"""


def session_summary(events: DataFrame) -> DataFrame:
    """One row per (listener, session); NULL listeners group per session id."""
    rows = events.where(F.col("ts").isNotNull()).distinct()
    first = F.struct("ts", "itemInSession", "level")
    agg = rows.groupBy("userId", "sessionId").agg(
        F.min("ts").alias("_lo"),
        F.max("ts").alias("_hi"),
        F.count(_one()).alias("events"),
        _count_if(_is_play()).alias("plays"),
        F.coalesce(F.sum(F.when(_is_play(), F.col("length"))), F.lit(0.0)).alias("listened_seconds"),
        F.min(first).alias("_first"),
    )
    return agg.select(
        F.col("userId").cast("bigint").alias("user_id"),
        F.col("sessionId").alias("session_id"),
        epoch_ms_to_timestamp("_lo").alias("session_start"),
        epoch_ms_to_timestamp("_hi").alias("session_end"),
        "events",
        "plays",
        F.col("listened_seconds").cast("double").alias("listened_seconds"),
        F.col("_first.level").alias("level_at_start"),
    )


SESSION_SUMMARY_SQL = """
SELECT CAST(userId AS BIGINT) AS user_id, sessionId AS session_id, make_timestamp(min(ts) * 1000) AS session_start,
       make_timestamp(max(ts) * 1000) AS session_end, count(*) AS events,
       count(*) FILTER (WHERE page = 'NextSong') AS plays,
       coalesce(sum(length) FILTER (WHERE page = 'NextSong'), 0.0) AS listened_seconds,
       arg_min(level, (ts, itemInSession, level)) AS level_at_start
FROM (SELECT DISTINCT * FROM log_events WHERE ts IS NOT NULL) GROUP BY userId, sessionId"""


def weekly_listening_time(events: DataFrame) -> DataFrame:
    """Seconds of music per listener, ISO week and level."""
    rows = events.where(
        _is_play() & F.col("userId").isNotNull() & F.col("ts").isNotNull() & F.col("length").isNotNull()
    ).distinct()
    t = epoch_ms_to_timestamp("ts")
    return rows.groupBy(
        F.col("userId").cast("bigint").alias("user_id"),
        iso_year(t).alias("iso_year"),
        F.weekofyear(t).alias("iso_week"),
        "level",
    ).agg(F.count(_one()).alias("plays"), F.sum("length").alias("seconds"))


WEEKLY_LISTENING_TIME_SQL = """
SELECT CAST(userId AS BIGINT) AS user_id, CAST(isoyear(make_timestamp(ts * 1000)) AS INT) AS iso_year,
       CAST(weekofyear(make_timestamp(ts * 1000)) AS INT) AS iso_week, level, count(*) AS plays, sum(length) AS seconds
FROM (SELECT DISTINCT * FROM log_events WHERE page = 'NextSong' AND userId IS NOT NULL AND ts IS NOT NULL
      AND length IS NOT NULL) GROUP BY 1, 2, 3, 4"""


def weekly_sessions_per_user(events: DataFrame) -> DataFrame:
    """Average sessions per active ISO week; a session belongs to the week of
    its earliest event."""
    rows = events.where(F.col("userId").isNotNull() & F.col("ts").isNotNull())
    sessions = rows.groupBy("userId", "sessionId").agg(F.min("ts").alias("_start"))
    t = epoch_ms_to_timestamp("_start")
    sessions = sessions.select("userId", "sessionId", (iso_year(t) * 100 + F.weekofyear(t)).alias("_week"))
    per_user = sessions.groupBy("userId").agg(
        F.count(_one()).alias("sessions"), F.count_distinct("_week").alias("active_weeks")
    )
    return per_user.select(
        F.col("userId").cast("bigint").alias("user_id"),
        "sessions",
        "active_weeks",
        (F.col("sessions") / F.col("active_weeks")).alias("avg_sessions_per_week"),
    )


WEEKLY_SESSIONS_PER_USER_SQL = """
SELECT CAST(userId AS BIGINT) AS user_id, count(*) AS sessions, count(DISTINCT wk) AS active_weeks,
       count(*) / count(DISTINCT wk) AS avg_sessions_per_week
FROM (SELECT userId, sessionId, isoyear(make_timestamp(min(ts) * 1000)) * 100 + weekofyear(make_timestamp(min(ts) * 1000)) AS wk
      FROM log_events WHERE userId IS NOT NULL AND ts IS NOT NULL GROUP BY 1, 2) GROUP BY 1"""


def plays_by_hour_weekday(events: DataFrame) -> DataFrame:
    rows = distinct_rows(events.where(_is_play() & F.col("ts").isNotNull()), "userId", "ts")
    t = epoch_ms_to_timestamp("ts")
    return rows.groupBy(weekday_number(t).alias("weekday"), F.hour(t).alias("hour")).agg(
        F.count(_one()).alias("plays"), F.count_distinct("userId").alias("listeners")
    )


PLAYS_BY_HOUR_WEEKDAY_SQL = """
SELECT CAST(dayofweek(make_timestamp(ts * 1000)) AS INT) AS weekday, CAST(hour(make_timestamp(ts * 1000)) AS INT) AS hour,
       count(*) AS plays, count(DISTINCT userId) AS listeners
FROM (SELECT DISTINCT * FROM log_events WHERE page = 'NextSong' AND ts IS NOT NULL) GROUP BY 1, 2"""


def top_songs_per_day(events: DataFrame, k: int = 10) -> DataFrame:
    rows = events.where(
        _is_play() & F.col("ts").isNotNull() & F.col("song").isNotNull() & F.col("artist").isNotNull()
    )
    rows = distinct_rows(rows, "ts", "song", "artist")
    counts = rows.groupBy(utc_date("ts").alias("day"), "song", "artist").agg(F.count(_one()).alias("plays"))
    ranked = top_k_per_group(counts, ["day"], [F.col("plays").desc(), F.col("song"), F.col("artist")], k)
    return ranked.select("day", "rank", "song", "artist", "plays")


TOP_SONGS_PER_DAY_SQL = """
SELECT day, CAST(rk AS INT) AS rank, song, artist, plays FROM (
  SELECT day, song, artist, plays, row_number() OVER (PARTITION BY day ORDER BY plays DESC, song, artist) AS rk
  FROM (SELECT CAST(make_timestamp(ts * 1000) AS DATE) AS day, song, artist, count(*) AS plays
        FROM (SELECT DISTINCT * FROM log_events WHERE page = 'NextSong' AND ts IS NOT NULL AND song IS NOT NULL
              AND artist IS NOT NULL) GROUP BY 1, 2, 3)) WHERE rk <= 10"""


def top_artists_by_level(events: DataFrame, k: int = 10) -> DataFrame:
    rows = distinct_rows(events.where(_is_play() & F.col("artist").isNotNull()), "userId", "level", "artist")
    counts = rows.groupBy("level", "artist").agg(
        F.count(_one()).alias("plays"), F.count_distinct("userId").alias("listeners")
    )
    ranked = top_k_per_group(counts, ["level"], [F.col("plays").desc(), F.col("artist")], k)
    return ranked.select("level", "rank", "artist", "plays", "listeners")


TOP_ARTISTS_BY_LEVEL_SQL = """
SELECT level, CAST(rk AS INT) AS rank, artist, plays, listeners FROM (
  SELECT *, row_number() OVER (PARTITION BY level ORDER BY plays DESC, artist) AS rk
  FROM (SELECT level, artist, count(*) AS plays, count(DISTINCT userId) AS listeners
        FROM (SELECT DISTINCT * FROM log_events WHERE page = 'NextSong' AND artist IS NOT NULL) GROUP BY 1, 2))
WHERE rk <= 10"""


def paid_conversions(events: DataFrame) -> DataFrame:
    """First free-to-paid move per listener, with the listener's first event
    time and the number of plays before the move."""
    rows = distinct_rows(events.where(F.col("userId").isNotNull() & F.col("ts").isNotNull()), "userId", "ts", "itemInSession", "level", "page")
    seq = with_neighbors(rows.select("userId", "ts", "itemInSession", "level"), ["userId"], ["ts", "itemInSession"], ["level"])
    conv = (
        seq.where((F.col("level") == "paid") & (F.col("prev_level") == "free"))
        .groupBy("userId")
        .agg(F.min("ts").alias("_conv"))
    )
    firsts = rows.groupBy("userId").agg(F.min("ts").alias("_first"))
    plays = rows.where(_is_play()).select("userId", "ts")
    before = count_before(plays, conv.select("userId", F.col("_conv").alias("at")), "free_plays")
    out = conv.join(firsts, "userId").join(before, "userId", "left")
    return out.select(
        F.col("userId").cast("bigint").alias("user_id"),
        epoch_ms_to_timestamp("_first").alias("first_seen"),
        epoch_ms_to_timestamp("_conv").alias("converted_at"),
        F.coalesce("free_plays", F.lit(0)).cast("bigint").alias("free_plays"),
    )


PAID_CONVERSIONS_SQL = """
WITH r AS (SELECT DISTINCT * FROM log_events WHERE userId IS NOT NULL AND ts IS NOT NULL),
s AS (SELECT userId, ts, level, lag(level) OVER (PARTITION BY userId ORDER BY ts, itemInSession, level) AS prev FROM r),
c AS (SELECT userId, min(ts) AS conv FROM s WHERE level = 'paid' AND prev = 'free' GROUP BY 1)
SELECT CAST(c.userId AS BIGINT) AS user_id, make_timestamp((SELECT min(ts) FROM r WHERE r.userId = c.userId) * 1000) AS first_seen,
       make_timestamp(c.conv * 1000) AS converted_at,
       (SELECT count(*) FROM r WHERE r.userId = c.userId AND r.page = 'NextSong' AND r.ts < c.conv) AS free_plays
FROM c"""


def churned_users(events: DataFrame) -> DataFrame:
    rows = events.where(F.col("userId").isNotNull())
    cancels = rows.where((F.col("page") == "Cancellation Confirmation") & F.col("ts").isNotNull())
    first_cancel = cancels.groupBy("userId").agg(F.min(F.struct("ts", "level")).alias("_c"))
    reg = rows.groupBy("userId").agg(F.min("registration").alias("_reg"))
    plays = distinct_rows(rows.where(_is_play() & F.col("ts").isNotNull()), "userId", "ts")
    before = count_before(plays, first_cancel.select("userId", F.col("_c.ts").alias("at")), "plays")
    out = first_cancel.join(reg, "userId", "left").join(before, "userId", "left")
    reg_ms = F.col("_reg")
    cancel_ms = F.col("_c.ts")
    return out.select(
        F.col("userId").cast("bigint").alias("user_id"),
        epoch_ms_to_timestamp(reg_ms).alias("registered_at"),
        epoch_ms_to_timestamp(cancel_ms).alias("cancelled_at"),
        F.floor((cancel_ms.cast("decimal(20,3)") - reg_ms.cast("decimal(20,3)")) / F.lit(86_400_000)).cast("int").alias("tenure_days"),
        F.coalesce("plays", F.lit(0)).cast("bigint").alias("plays"),
        F.col("_c.level").alias("last_level"),
    )


CHURNED_USERS_SQL = """
WITH c AS (SELECT userId, arg_min(level, (ts, level)) AS last_level, min(ts) AS cts FROM log_events
           WHERE userId IS NOT NULL AND page = 'Cancellation Confirmation' AND ts IS NOT NULL GROUP BY 1),
r AS (SELECT userId, min(registration) AS reg FROM log_events WHERE userId IS NOT NULL GROUP BY 1)
SELECT CAST(c.userId AS BIGINT) AS user_id, make_timestamp(CAST(r.reg * 1000 AS BIGINT)) AS registered_at,
       make_timestamp(c.cts * 1000) AS cancelled_at, CAST(floor((c.cts - r.reg) / 86400000) AS INT) AS tenure_days,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM log_events p WHERE p.userId = c.userId AND p.page = 'NextSong'
                              AND p.ts < c.cts)) AS plays,
       c.last_level
FROM c LEFT JOIN r ON c.userId = r.userId"""


def user_retention_cohorts(events: DataFrame) -> DataFrame:
    rows = events.where(F.col("userId").isNotNull() & F.col("ts").isNotNull())
    weeks = rows.select("userId", week_monday(epoch_ms_to_timestamp("ts")).alias("week")).distinct()
    cohort = weeks.groupBy("userId").agg(F.min("week").alias("cohort_week"))
    sizes = cohort.groupBy("cohort_week").agg(F.count(_one()).alias("cohort_size"))
    active = weeks.join(cohort, "userId").select(
        "cohort_week", (F.datediff("week", "cohort_week") / 7).cast("int").alias("weeks_after"), "userId"
    )
    counts = active.groupBy("cohort_week", "weeks_after").agg(F.count(_one()).alias("active_users"))
    return counts.join(F.broadcast(sizes), "cohort_week").select("cohort_week", "weeks_after", "cohort_size", "active_users")


USER_RETENTION_COHORTS_SQL = """
WITH w AS (SELECT DISTINCT userId, CAST(date_trunc('week', make_timestamp(ts * 1000)) AS DATE) AS week
           FROM log_events WHERE userId IS NOT NULL AND ts IS NOT NULL),
c AS (SELECT userId, min(week) AS cohort_week FROM w GROUP BY 1),
s AS (SELECT cohort_week, count(*) AS cohort_size FROM c GROUP BY 1)
SELECT c.cohort_week, CAST((w.week - c.cohort_week) // 7 AS INT) AS weeks_after, s.cohort_size, count(*) AS active_users
FROM w JOIN c ON w.userId = c.userId JOIN s ON s.cohort_week = c.cohort_week GROUP BY 1, 2, 3"""


def new_vs_returning_by_day(events: DataFrame) -> DataFrame:
    days = (
        events.where(F.col("userId").isNotNull() & F.col("ts").isNotNull())
        .select("userId", utc_date("ts").alias("day"))
        .distinct()
    )
    first = days.groupBy("userId").agg(F.min("day").alias("_first"))
    return (
        days.join(first, "userId")
        .groupBy("day")
        .agg(_count_if(F.col("day") == F.col("_first")).alias("new_users"), _count_if(F.col("day") > F.col("_first")).alias("returning_users"))
    )


NEW_VS_RETURNING_BY_DAY_SQL = """
WITH d AS (SELECT DISTINCT userId, CAST(make_timestamp(ts * 1000) AS DATE) AS day FROM log_events
           WHERE userId IS NOT NULL AND ts IS NOT NULL),
f AS (SELECT userId, min(day) AS first_day FROM d GROUP BY 1)
SELECT day, count(*) FILTER (WHERE day = first_day) AS new_users, count(*) FILTER (WHERE day > first_day) AS returning_users
FROM d JOIN f USING (userId) GROUP BY 1"""


def error_rate_by_day(events: DataFrame) -> DataFrame:
    rows = events.where(F.col("ts").isNotNull())
    s = F.col("status")
    agg = rows.groupBy(utc_date("ts").alias("day")).agg(
        F.count(_one()).alias("requests"),
        _count_if(s.between(400, 599)).alias("errors"),
        _count_if(s.between(300, 399)).alias("redirects"),
    )
    return agg.withColumn("error_rate", F.col("errors") / F.col("requests"))


ERROR_RATE_BY_DAY_SQL = """
SELECT CAST(make_timestamp(ts * 1000) AS DATE) AS day, count(*) AS requests,
       count(*) FILTER (WHERE status BETWEEN 400 AND 599) AS errors,
       count(*) FILTER (WHERE status BETWEEN 300 AND 399) AS redirects,
       count(*) FILTER (WHERE status BETWEEN 400 AND 599) / count(*) AS error_rate
FROM log_events WHERE ts IS NOT NULL GROUP BY 1"""


def user_agent_breakdown(events: DataFrame) -> DataFrame:
    rows = distinct_rows(events.where(F.col("userAgent").isNotNull()), "userId", "userAgent", "page")
    agent = strip_outer_quotes("userAgent")
    return rows.groupBy(agent.alias("agent")).agg(
        F.count_distinct("userId").alias("listeners"),
        F.count(_one()).alias("events"),
        _count_if(_is_play()).alias("plays"),
        F.max(F.octet_length(agent)).alias("max_bytes"),
    )


USER_AGENT_BREAKDOWN_SQL = """
SELECT agent, count(DISTINCT userId) AS listeners, count(*) AS events, count(*) FILTER (WHERE page = 'NextSong') AS plays,
       CAST(max(strlen(agent)) AS INT) AS max_bytes
FROM (SELECT *, CASE WHEN length(userAgent) >= 2 AND starts_with(userAgent, '"') AND ends_with(userAgent, '"')
                     THEN substr(userAgent, 2, length(userAgent) - 2) ELSE userAgent END AS agent
      FROM (SELECT DISTINCT * FROM log_events WHERE userAgent IS NOT NULL)) GROUP BY agent"""


def listeners_by_state(events: DataFrame) -> DataFrame:
    rows = distinct_rows(events.where(F.col("userId").isNotNull() & F.col("location").isNotNull()), "userId", "location", "page")
    with_comma = rows.where(F.instr("location", ",") > 0)
    part = F.trim(F.substring_index("location", ",", -1))
    codes = with_comma.select("userId", "page", F.explode(F.split(part, "-")).alias("state"))
    return codes.groupBy("state").agg(F.count_distinct("userId").alias("listeners"), _count_if(_is_play()).alias("plays"))


LISTENERS_BY_STATE_SQL = """
SELECT state, count(DISTINCT userId) AS listeners, count(*) FILTER (WHERE page = 'NextSong') AS plays
FROM (SELECT userId, page, unnest(string_split(trim(split_part(location, ',', -1), ' '), '-')) AS state
      FROM (SELECT DISTINCT * FROM log_events WHERE userId IS NOT NULL AND location IS NOT NULL)
      WHERE contains(location, ',')) GROUP BY state"""


def favorite_song_per_user(events: DataFrame) -> DataFrame:
    rows = events.where(
        _is_play() & F.col("userId").isNotNull() & F.col("song").isNotNull() & F.col("artist").isNotNull()
    )
    rows = distinct_rows(rows, "userId", "ts", "song", "artist")
    per_song = rows.groupBy("userId", "song", "artist").agg(F.count(_one()).alias("plays"), F.max("ts").alias("_last"))
    totals = per_song.groupBy("userId").agg(F.sum("plays").alias("total_plays"))
    order = [F.col("plays").desc(), F.col("_last").desc_nulls_last(), F.col("song"), F.col("artist")]
    best = top_k_per_group(per_song, ["userId"], order, 1)
    return best.join(totals, "userId").select(
        F.col("userId").cast("bigint").alias("user_id"), "song", "artist", "plays", "total_plays"
    )


FAVORITE_SONG_PER_USER_SQL = """
WITH p AS (SELECT userId, song, artist, count(*) AS plays, max(ts) AS last_ts
           FROM (SELECT DISTINCT * FROM log_events WHERE page = 'NextSong' AND userId IS NOT NULL AND song IS NOT NULL
                 AND artist IS NOT NULL) GROUP BY 1, 2, 3)
SELECT CAST(userId AS BIGINT) AS user_id, song, artist, plays, total_plays FROM (
  SELECT *, sum(plays) OVER (PARTITION BY userId) AS total_plays,
         row_number() OVER (PARTITION BY userId ORDER BY plays DESC, last_ts DESC NULLS LAST, song, artist) AS rk FROM p)
WHERE rk = 1"""


def session_length_stats(events: DataFrame) -> DataFrame:
    rows = distinct_rows(events.where(F.col("userId").isNotNull() & F.col("ts").isNotNull()), "userId", "sessionId", "ts", "itemInSession", "level", "page")
    sessions = rows.groupBy("userId", "sessionId").agg(
        F.min(F.struct("ts", "itemInSession", "level")).alias("_first"),
        _count_if(_is_play()).alias("plays"),
        ((F.max("ts") - F.min("ts")) / F.lit(1000.0)).alias("seconds"),
    )
    return sessions.groupBy(F.col("_first.level").alias("level")).agg(
        F.count(_one()).alias("sessions"),
        F.avg("plays").alias("avg_plays"),
        (F.avg("seconds") / F.lit(60.0)).alias("avg_minutes"),
        F.max("plays").alias("max_plays"),
    )


SESSION_LENGTH_STATS_SQL = """
SELECT level, count(*) AS sessions, avg(plays) AS avg_plays, avg(seconds) / 60.0 AS avg_minutes, max(plays) AS max_plays
FROM (SELECT arg_min(level, (ts, itemInSession, level)) AS level, count(*) FILTER (WHERE page = 'NextSong') AS plays,
             (max(ts) - min(ts)) / 1000.0 AS seconds
      FROM (SELECT DISTINCT * FROM log_events WHERE userId IS NOT NULL AND ts IS NOT NULL) GROUP BY userId, sessionId)
GROUP BY level"""


def late_arrivals(events: DataFrame) -> DataFrame:
    file_date = F.to_date(F.regexp_extract("log_file", r"(\d{4}-\d{2}-\d{2})", 1))
    rows = events.select("log_file", file_date.alias("file_date"), utc_date("ts").alias("_d"))
    late = F.col("_d").isNotNull() & (F.col("_d") < F.col("file_date"))
    return rows.groupBy("log_file", "file_date").agg(
        F.count(_one()).alias("events"),
        _count_if(late).alias("late_events"),
        F.max(F.when(late, F.datediff("file_date", "_d"))).alias("max_days_late"),
    )


LATE_ARRIVALS_SQL = """
SELECT log_file, file_date, count(*) AS events, count(*) FILTER (WHERE d < file_date) AS late_events,
       CAST(max(file_date - d) FILTER (WHERE d < file_date) AS INT) AS max_days_late
FROM (SELECT log_file, CAST(regexp_extract(log_file, '(\\d{4}-\\d{2}-\\d{2})', 1) AS DATE) AS file_date,
             CAST(make_timestamp(ts * 1000) AS DATE) AS d FROM log_events) GROUP BY 1, 2"""


def duplicate_events(events: DataFrame) -> DataFrame:
    copies = events.groupBy("log_file", *row_key(events)).agg(F.count(_one()).alias("_n"))
    agg = copies.groupBy("log_file").agg(F.sum("_n").alias("events"), F.count(_one()).alias("distinct_events"))
    return agg.withColumn("repeated", F.col("events") - F.col("distinct_events"))


DUPLICATE_EVENTS_SQL = """
SELECT log_file, CAST(sum(n) AS BIGINT) AS events, count(*) AS distinct_events, CAST(sum(n) - count(*) AS BIGINT) AS repeated
FROM (SELECT log_file, count(*) AS n FROM log_events
      GROUP BY log_file, artist, auth, firstName, gender, itemInSession, lastName, length, level, location, method,
               page, registration, sessionId, song, status, ts, userAgent, userId) GROUP BY 1"""


# Columns that break ties after (ts, itemInSession), NULLs first, so the
# order of a session's rows is total even when distinct rows share a time.
TIE_BREAK = [
    "page", "length", "level", "song", "artist", "log_file", "location", "userAgent", "auth", "firstName",
    "lastName", "gender", "method", "registration", "status",
]
_TIE_BREAK_SQL = ", ".join(f"{c} NULLS FIRST" for c in TIE_BREAK)


def _session_window(df: DataFrame):
    """The order of a session's rows.  ``df`` may leave out the last tie-breakers, if rows
    that then tie are equal in all columns that a report looks at."""
    ties = [F.col(c).asc_nulls_first() for c in TIE_BREAK if c in df.columns]
    return Window.partitionBy("userId", "sessionId").orderBy("ts", "itemInSession", *ties)


def cut_short_plays(events: DataFrame) -> DataFrame:
    """Plays whose next event in the session comes before the song could end
    (one second of slack)."""
    rows = distinct_rows(events.where(F.col("userId").isNotNull() & F.col("ts").isNotNull()), "userId", "sessionId", "ts", "itemInSession", "page", "length")
    w = _session_window(rows)
    seq = rows.select("userId", "ts", "page", "length", F.lead("ts").over(w).alias("_next"))
    play = _is_play() & F.col("length").isNotNull()
    cut = play & F.col("_next").isNotNull() & (F.col("_next") < F.col("ts") + F.col("length") * 1000 - 1000)
    agg = seq.where(play).groupBy("userId").agg(F.count(_one()).alias("plays"), _count_if(cut).alias("cut_short"))
    return agg.select(
        F.col("userId").cast("bigint").alias("user_id"), "plays", "cut_short", (F.col("cut_short") / F.col("plays")).alias("cut_rate")
    )


CUT_SHORT_PLAYS_SQL = f"""
WITH s AS (SELECT userId, ts, page, length,
                  lead(ts) OVER (PARTITION BY userId, sessionId ORDER BY ts, itemInSession, {_TIE_BREAK_SQL}) AS nxt
           FROM (SELECT DISTINCT * FROM log_events WHERE userId IS NOT NULL AND ts IS NOT NULL))
SELECT CAST(userId AS BIGINT) AS user_id, count(*) AS plays,
       count(*) FILTER (WHERE nxt IS NOT NULL AND nxt < ts + length * 1000 - 1000) AS cut_short,
       count(*) FILTER (WHERE nxt IS NOT NULL AND nxt < ts + length * 1000 - 1000) / count(*) AS cut_rate
FROM s WHERE page = 'NextSong' AND length IS NOT NULL GROUP BY 1"""


def _session_plays(events: DataFrame) -> DataFrame:
    plays = events.where(
        _is_play() & F.col("userId").isNotNull() & F.col("ts").isNotNull() & F.col("song").isNotNull() & F.col("artist").isNotNull()
    )
    return distinct_rows(plays, "userId", "sessionId", "ts", "itemInSession", "page", "length", "level", "song", "artist")


def repeat_plays(events: DataFrame) -> DataFrame:
    """Songs played again right after themselves in a session, with the
    longest run of consecutive plays of the song."""
    plays = _session_plays(events)
    w = _session_window(plays)
    same = (F.lag("song").over(w) == F.col("song")) & (F.lag("artist").over(w) == F.col("artist"))
    seq = plays.withColumn("_rep", F.coalesce(same, F.lit(False)))
    seq = seq.withColumn("_run", F.sum(F.when(~F.col("_rep"), 1).otherwise(0)).over(w.rowsBetween(Window.unboundedPreceding, 0)))
    runs = seq.groupBy("userId", "sessionId", "_run", "song", "artist").agg(
        F.count(_one()).alias("_len"), _count_if(F.col("_rep")).alias("_reps")
    )
    return (
        runs.where(F.col("_reps") > 0)
        .groupBy(F.col("userId").cast("bigint").alias("user_id"), "song", "artist")
        .agg(F.sum("_reps").alias("repeats"), F.max("_len").cast("int").alias("longest_run"))
    )


REPEAT_PLAYS_SQL = f"""
WITH p AS (SELECT DISTINCT * FROM log_events WHERE page = 'NextSong' AND userId IS NOT NULL AND ts IS NOT NULL
           AND song IS NOT NULL AND artist IS NOT NULL),
s AS (SELECT *,
             coalesce(lag(song) OVER w = song AND lag(artist) OVER w = artist, false) AS rep
      FROM p WINDOW w AS (PARTITION BY userId, sessionId ORDER BY ts, itemInSession, {_TIE_BREAK_SQL})),
r AS (SELECT *, sum(CASE WHEN rep THEN 0 ELSE 1 END) OVER (PARTITION BY userId, sessionId ORDER BY ts, itemInSession, {_TIE_BREAK_SQL}
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run FROM s),
g AS (SELECT userId, sessionId, run, song, artist, count(*) AS len, count(*) FILTER (WHERE rep) AS reps FROM r GROUP BY ALL)
SELECT CAST(userId AS BIGINT) AS user_id, song, artist, CAST(sum(reps) AS BIGINT) AS repeats, CAST(max(len) AS INT) AS longest_run
FROM g WHERE reps > 0 GROUP BY 1, 2, 3"""


def song_transitions(events: DataFrame) -> DataFrame:
    plays = _session_plays(events)
    w = _session_window(plays)
    seq = plays.select(
        "userId",
        "sessionId",
        F.col("song").alias("from_song"),
        F.col("artist").alias("from_artist"),
        F.lead("song").over(w).alias("to_song"),
        F.lead("artist").over(w).alias("to_artist"),
    ).where(F.col("to_song").isNotNull())
    return seq.groupBy("from_song", "from_artist", "to_song", "to_artist").agg(
        F.count(_one()).alias("transitions"), F.count_distinct("userId", "sessionId").alias("sessions")
    )


SONG_TRANSITIONS_SQL = f"""
SELECT from_song, from_artist, to_song, to_artist, count(*) AS transitions, count(DISTINCT (userId, sessionId)) AS sessions
FROM (SELECT userId, sessionId, song AS from_song, artist AS from_artist, lead(song) OVER w AS to_song, lead(artist) OVER w AS to_artist
      FROM (SELECT DISTINCT * FROM log_events WHERE page = 'NextSong' AND userId IS NOT NULL AND ts IS NOT NULL
            AND song IS NOT NULL AND artist IS NOT NULL)
      WINDOW w AS (PARTITION BY userId, sessionId ORDER BY ts, itemInSession, {_TIE_BREAK_SQL}))
WHERE to_song IS NOT NULL GROUP BY 1, 2, 3, 4"""


def user_level_history(events: DataFrame) -> DataFrame:
    """Periods on one level per listener, as a slowly changing dimension."""
    rows = (
        events.where(F.col("userId").isNotNull() & F.col("ts").isNotNull())
        .select("userId", "ts", "itemInSession", "level")
        .distinct()
    )
    seq = with_neighbors(rows, ["userId"], ["ts", "itemInSession"], ["level"])
    starts = seq.where(F.col("prev_level").isNull() | (F.col("prev_level") != F.col("level")))
    w = Window.partitionBy("userId").orderBy("ts", "itemInSession")
    periods = starts.select("userId", "level", "ts", F.lead("ts").over(w).alias("_to"))
    return periods.select(
        F.col("userId").cast("bigint").alias("user_id"),
        "level",
        epoch_ms_to_timestamp("ts").alias("valid_from"),
        epoch_ms_to_timestamp("_to").alias("valid_to"),
        F.col("_to").isNull().alias("is_current"),
    )


USER_LEVEL_HISTORY_SQL = """
WITH r AS (SELECT DISTINCT userId, ts, itemInSession, level FROM log_events WHERE userId IS NOT NULL AND ts IS NOT NULL),
s AS (SELECT *, lag(level) OVER (PARTITION BY userId ORDER BY ts, itemInSession, level) AS prev FROM r),
p AS (SELECT userId, level, ts, lead(ts) OVER (PARTITION BY userId ORDER BY ts, itemInSession) AS nxt
      FROM s WHERE prev IS NULL OR prev <> level)
SELECT CAST(userId AS BIGINT) AS user_id, level, make_timestamp(ts * 1000) AS valid_from,
       make_timestamp(nxt * 1000) AS valid_to, nxt IS NULL AS is_current FROM p"""


def _job(fn):
    def run(spark: SparkSession, source_dir: str) -> DataFrame:
        return fn(tables.log_events(spark, source_dir))

    run.__name__ = f"{fn.__name__}_job"
    run.__doc__ = f"Read log_events from ``source_dir`` and run ``{fn.__name__}``."
    return run


daily_active_users_job = _job(daily_active_users)
session_summary_job = _job(session_summary)
weekly_listening_time_job = _job(weekly_listening_time)
weekly_sessions_per_user_job = _job(weekly_sessions_per_user)
plays_by_hour_weekday_job = _job(plays_by_hour_weekday)
top_songs_per_day_job = _job(top_songs_per_day)
top_artists_by_level_job = _job(top_artists_by_level)
paid_conversions_job = _job(paid_conversions)
churned_users_job = _job(churned_users)
user_retention_cohorts_job = _job(user_retention_cohorts)
new_vs_returning_by_day_job = _job(new_vs_returning_by_day)
error_rate_by_day_job = _job(error_rate_by_day)
user_agent_breakdown_job = _job(user_agent_breakdown)
listeners_by_state_job = _job(listeners_by_state)
favorite_song_per_user_job = _job(favorite_song_per_user)
session_length_stats_job = _job(session_length_stats)
late_arrivals_job = _job(late_arrivals)
duplicate_events_job = _job(duplicate_events)
cut_short_plays_job = _job(cut_short_plays)
repeat_plays_job = _job(repeat_plays)
song_transitions_job = _job(song_transitions)
user_level_history_job = _job(user_level_history)


def artist_skip_rates(events: DataFrame) -> DataFrame:
    """Per logged artist: plays and plays cut short (the next event of the
    session came before the song could end, with one second of slack), the
    skip signal behind weak recommendations."""
    rows = distinct_rows(events.where(F.col("userId").isNotNull() & F.col("ts").isNotNull()), "userId", "sessionId", "ts", "itemInSession", "page", "length", "level", "song", "artist")
    w = _session_window(rows)
    seq = rows.select("artist", "ts", "page", "length", F.lead("ts").over(w).alias("_next"))
    play = _is_play() & F.col("length").isNotNull() & F.col("artist").isNotNull()
    cut = F.col("_next").isNotNull() & (F.col("_next") < F.col("ts") + F.col("length") * 1000 - 1000)
    agg = seq.where(play).groupBy("artist").agg(F.count(_one()).alias("plays"), _count_if(cut).alias("cut_short"))
    return agg.withColumn("skip_rate", F.col("cut_short") / F.col("plays"))


artist_skip_rates_job = _job(artist_skip_rates)

ARTIST_SKIP_RATES_SQL = f"""
WITH s AS (SELECT artist, ts, page, length,
                  lead(ts) OVER (PARTITION BY userId, sessionId ORDER BY ts, itemInSession, {_TIE_BREAK_SQL}) AS nxt
           FROM (SELECT DISTINCT * FROM log_events WHERE userId IS NOT NULL AND ts IS NOT NULL))
SELECT artist, count(*) AS plays, count(*) FILTER (WHERE nxt IS NOT NULL AND nxt < ts + length * 1000 - 1000) AS cut_short,
       count(*) FILTER (WHERE nxt IS NOT NULL AND nxt < ts + length * 1000 - 1000) / count(*) AS skip_rate
FROM s WHERE page = 'NextSong' AND length IS NOT NULL AND artist IS NOT NULL GROUP BY 1"""
