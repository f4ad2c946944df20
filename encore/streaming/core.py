"""Stream sources, sinks and runners shared by the streaming jobs."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from encore.operators.sets import row_key
from encore.schemas import STAGING_EVENTS

LATE_DATA = "3 days"
LOG_EVENTS_DDL = "log_file string, " + STAGING_EVENTS.ddl()
LOG_LINES_DDL = "log_file string, line_no int, line string"


def event_time(ms: str | Column = "ts") -> Column:
    """Event time for watermarks: an instant (``TIMESTAMP``) from epoch
    milliseconds.  Window boundaries are computed from the epoch, so minute
    and hour windows align to whole UTC minutes and hours."""
    return F.timestamp_millis(F.col(ms) if isinstance(ms, str) else ms)


def read_stream(spark: SparkSession, landing: str, ddl: str, files_per_trigger: int = 1) -> DataFrame:
    """A stream of Parquet files under ``landing`` with a declared schema,
    oldest files first, ``files_per_trigger`` files per micro-batch."""
    return (
        spark.readStream.schema(ddl)
        .option("maxFilesPerTrigger", files_per_trigger)
        .option("recursiveFileLookup", "true")
        .parquet(landing)
    )


def read_event_stream(spark: SparkSession, landing: str, files_per_trigger: int = 1) -> DataFrame:
    return read_stream(spark, landing, LOG_EVENTS_DDL, files_per_trigger)


def keyed_sink(path: str):
    """A ``foreachBatch`` writer: each micro-batch's rows go to
    ``path/_batch=<id>``, overwritten if the batch is replayed after a
    restart, so every batch lands exactly once."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/_batch={batch_id}")

    return write


def stored_batches(spark: SparkSession, path: str, schema: T.StructType | str, before: int | None = None) -> DataFrame:
    """The rows that all micro-batches (or those ``before`` one) have written."""
    try:
        rows = spark.read.schema(_with_batch(spark, schema)).parquet(path)
    except AnalysisException as e:
        # No batch has written yet; any other failure is the caller's to see.
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)
    return (rows if before is None else rows.where(F.col("_batch") < before)).drop("_batch")


def stored_keys(spark: SparkSession, path: str, schema: T.StructType, part: T.StructField, parts: list, before: int) -> DataFrame:
    """Keys of the rows of ``schema`` that micro-batches ``before`` one have written with one
    of ``parts`` in the column ``part``, or with none.  Parquet skips files without such rows."""
    known = stored_batches(spark, path, schema if part.name in schema.names else T.StructType([*schema, part]), before)
    known = known.where(known[part.name].isin(parts) | known[part.name].isNull())
    return known.select(*row_key(known.select(*schema.names)))


def new_rows_sink(path: str, part: Column):
    """A ``foreachBatch`` writer that adds each distinct row once, however late a repeat
    comes.  Equal rows share ``part``, a value with few different ones in a batch, so only
    earlier rows with those are compared, by their keys.  If ``part`` is not a column of the
    batch, it is stored as one more.  A batch replayed after a restart replaces what it had
    written."""
    key = ["_row_0", "_row_1"]

    def write(batch: DataFrame, batch_id: int) -> None:
        columns = batch.columns
        # One exchange by the key serves the de-duplication and the comparison.
        rows = batch.select("*", *row_key(batch)).repartition(*key).distinct().persist()
        in_batch = rows.select(part).distinct()
        field, parts = in_batch.schema[0], [r[0] for r in in_batch.collect()]
        known = stored_keys(batch.sparkSession, path, batch.schema, field, parts, before=batch_id)
        added = [] if field.name in columns else [part]
        rows.join(known, key, "left_anti").select(*columns, *added).write.mode("overwrite").parquet(f"{path}/_batch={batch_id}")
        rows.unpersist()

    return write


def keyed_result(spark: SparkSession, path: str, schema: T.StructType | str, keys: list[str], deletes: bool = False) -> DataFrame:
    """The current result of a keyed sink: the row of the latest batch for
    each key.  With ``deletes``, rows carry a ``deleted`` flag and a key whose
    latest row is a deletion (a retraction) is left out."""
    try:
        rows = spark.read.schema(_with_batch(spark, schema)).parquet(path)
    except AnalysisException as e:
        # No batch has written yet; any other failure is the caller's to see.
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)
    w = Window.partitionBy(*keys).orderBy(F.col("_batch").desc())
    latest = rows.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn", "_batch")
    return latest.where(~F.col("deleted")).drop("deleted") if deletes else latest


def _with_batch(spark: SparkSession, schema) -> T.StructType:
    st = schema if isinstance(schema, T.StructType) else T._parse_datatype_string(schema)
    return T.StructType(list(st.fields) + [T.StructField("_batch", T.LongType())])


def run_available(writer, checkpoint: str) -> None:
    """Process everything available now, in micro-batches, then stop."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    exc = query.exception()
    if exc is not None:
        raise RuntimeError(str(exc))
