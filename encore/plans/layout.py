"""Storage-layout reports over stored warehouse tables.

They answer the questions a distribution and sort key should settle: is the
table spread evenly, are its files sorted, how much space does it take.  A
*slice* is a bucket for bucketed tables (the bucket id is recomputed from the
data as ``pmod(hash(key), buckets)``, the same function Spark uses to place
rows) and the file itself otherwise.  Per-file facts come from one scan using
the ``_metadata`` columns (file path, size and row index); sortedness uses the
bucketed neighbour operator over row indexes, so no file is reordered or
collected.

* ``file_stats``: table, slice, file, rows, bytes, first-column min/max, and
  sorted rows (rows before the first descent of the sort key in file order).
* ``describe_layout``, ``slice_ranges``, ``slice_distribution``,
  ``table_skew_report`` and ``table_storage_report`` build on it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from encore.operators.sequence import with_neighbors
from encore.schemas import STAR_TABLES
from encore.sources import tables
from encore.sources.warehouse import LAYOUT_PROPERTY_PREFIX, Warehouse


UNCOMPRESSED = "uncompressed"


@dataclass(frozen=True)
class Layout:
    table: str
    columns: list[tuple[str, str]]
    bucket_cols: list[str]
    num_buckets: int | None
    sort_cols: list[str]
    codecs: dict[str, str]

    @property
    def compressed(self) -> list[str]:
        return [column for column, codec in self.codecs.items() if codec != UNCOMPRESSED]


def _parse_cols(text: str) -> list[str]:
    return [c.strip().strip("`") for c in text.strip("[]").split(",") if c.strip()]


def column_codecs(rows: DataFrame) -> dict[str, str]:
    """How the columns of stored Parquet files are compressed, from file footers.

    File names end in the codec, so one footer is read for each kind of ending and no rows
    are.  Several codecs of one column are joined by ``+``; a table without rows has none.
    """
    context = rows.sparkSession.sparkContext
    jvm, conf = context._jvm, context._jsc.hadoopConfiguration()
    kinds = {file.rsplit("/", 1)[-1].partition(".")[2]: file for file in rows.inputFiles()}
    found: dict[str, set[str]] = {}
    for file in kinds.values():
        path = jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(file))
        reader = jvm.org.apache.parquet.hadoop.ParquetFileReader.open(jvm.org.apache.parquet.hadoop.util.HadoopInputFile.fromPath(path, conf))
        try:
            for block in reader.getFooter().getBlocks():
                for chunk in block.getColumns():
                    found.setdefault(chunk.getPath().toArray()[0], set()).add(chunk.getCodec().name().lower())
        finally:
            reader.close()
    return {column: "+".join(sorted(codecs)) for column, codecs in found.items()}


def table_layout(wh: Warehouse, table: str) -> Layout:
    """Columns, buckets and sort columns of a stored table from the catalog, and
    the compression of its files."""
    spark = wh.spark
    name = wh.qualified(table)
    info = {r.col_name: r.data_type for r in spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect()}
    cols = [(f.name, f.dataType.simpleString()) for f in spark.table(name).schema.fields]
    buckets = info.get("Num Buckets")
    sort_cols = _parse_cols(info.get("Sort Columns", ""))
    declared_sort = wh.properties(table).get(LAYOUT_PROPERTY_PREFIX + "sort_key", "")
    if not sort_cols and declared_sort:
        sort_cols = [declared_sort]
    return Layout(
        table=table,
        columns=cols,
        bucket_cols=_parse_cols(info.get("Bucket Columns", "")),
        num_buckets=int(buckets) if buckets else None,
        sort_cols=sort_cols,
        codecs=column_codecs(wh.read(table)),
    )


def describe_layout(wh: Warehouse, tables_: list[str]) -> DataFrame:
    """Per column: type, encoding (the codec of its stored values, NULL without
    any), distribution-key flag and sort-key position (0 when not a sort key)."""
    rows = []
    for t in tables_:
        lay = table_layout(wh, t)
        for name, dtype in lay.columns:
            pos = lay.sort_cols.index(name) + 1 if name in lay.sort_cols else 0
            rows.append((t, name, dtype, lay.codecs.get(name), name in lay.bucket_cols, pos))
    return wh.spark.createDataFrame(
        rows, "table_name string, column_name string, data_type string, encoding string, distkey boolean, sortkey int"
    )


def _scan(wh: Warehouse, table: str) -> tuple[DataFrame, Layout]:
    """One scan of a stored table: typed first column, file, size, row index,
    sort key and slice."""
    lay = table_layout(wh, table)
    df = wh.read(table)
    first = lay.columns[0][0]
    sort_col = lay.sort_cols[0] if lay.sort_cols else None
    cols = [
        F.col(first).alias("_first"),
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_size").alias("_size"),
        F.col("_metadata.row_index").alias("_row"),
    ]
    if sort_col:
        cols.append(F.col(sort_col).alias("_sort"))
    if lay.bucket_cols:
        cols.append(F.pmod(F.hash(*[F.col(c) for c in lay.bucket_cols]), F.lit(lay.num_buckets)).cast("string").alias("slice"))
    scan = df.select(*cols)
    if not lay.bucket_cols:
        scan = scan.withColumn("slice", F.col("file"))
    return scan, lay


def file_stats(wh: Warehouse, table: str) -> DataFrame:
    scan, lay = _scan(wh, table)
    stats = scan.groupBy("slice", "file").agg(
        F.count(F.lit(1)).alias("rows"),
        F.max("_size").cast("bigint").alias("bytes"),
        F.min("_first").cast("string").alias("min_value"),
        F.max("_first").cast("string").alias("max_value"),
    )
    if lay.sort_cols:
        seq = with_neighbors(scan.select("file", "_row", "_sort"), ["file"], ["_row"], ["_sort"], width=1_000_000)
        descent = seq.where(F.col("prev__sort").isNotNull() & (F.col("_sort") < F.col("prev__sort")))
        first_descent = descent.groupBy("file").agg(F.min("_row").alias("_fd"))
        stats = stats.join(first_descent, "file", "left").withColumn(
            "sorted_rows", F.coalesce(F.col("_fd"), F.col("rows")).cast("bigint")
        ).drop("_fd")
    else:
        stats = stats.withColumn("sorted_rows", F.lit(None).cast("bigint"))
    return stats.select(F.lit(table).alias("table_name"), "slice", "file", "rows", "bytes", "min_value", "max_value", "sorted_rows")


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def slice_ranges(wh: Warehouse, tables_: list[str]) -> DataFrame:
    """Per non-empty file of each table: its slice, rows and the range of the
    first column."""
    return _union([file_stats(wh, t) for t in tables_]).select(
        "table_name", "slice", "file", "rows", "min_value", "max_value"
    )


def slice_distribution(wh: Warehouse, tables_: list[str]) -> DataFrame:
    """Per table and slice: rows and the range of the first column."""
    parts = []
    for t in tables_:
        scan, _ = _scan(wh, t)
        parts.append(
            scan.groupBy("slice").agg(
                F.count(F.lit(1)).alias("rows"),
                F.min("_first").cast("string").alias("min_value"),
                F.max("_first").cast("string").alias("max_value"),
            ).select(F.lit(t).alias("table_name"), "slice", "rows", "min_value", "max_value")
        )
    return _union(parts)


def _slice_sizes(wh: Warehouse, table: str, measure: str) -> tuple[DataFrame, Layout]:
    lay = table_layout(wh, table)
    stats = file_stats(wh, table)
    value = "rows" if measure == "rows" else "bytes"
    per_slice = stats.groupBy("table_name", "slice").agg(F.sum(value).alias("_v"), F.sum("rows").alias("_rows"), F.sum("bytes").alias("_bytes"), F.sum("sorted_rows").alias("_sorted"))
    return per_slice, lay


def table_skew_report(wh: Warehouse, tables_: list[str], measure: str = "rows") -> DataFrame:
    """Per table: size in bytes, 0/1 flags for distribution key, sort key and
    encoding, skew ``(max - min) / greatest(min, 1)`` of slice sizes over
    populated slices, and percent of slices populated (of all buckets for a
    bucketed table; every file is a populated slice otherwise)."""
    parts = []
    for t in tables_:
        per_slice, lay = _slice_sizes(wh, t, measure)
        populated = per_slice.where(F.col("_v") > 0)
        agg = populated.agg(
            F.min("_v").alias("_min"), F.max("_v").alias("_max"), F.count(F.lit(1)).alias("_n"), F.sum("_bytes").alias("size_bytes")
        )
        all_slices = F.lit(lay.num_buckets) if lay.num_buckets else F.col("_n")
        parts.append(
            agg.select(
                F.lit(t).alias("table_name"),
                F.coalesce("size_bytes", F.lit(0)).cast("bigint").alias("size_bytes"),
                F.lit(1 if lay.bucket_cols else 0).alias("has_dist_key"),
                F.lit(1 if lay.sort_cols else 0).alias("has_sort_key"),
                F.lit(1 if lay.compressed else 0).alias("has_col_encoding"),
                ((F.col("_max") - F.col("_min")).cast("double") / F.greatest(F.coalesce(F.col("_min"), F.lit(0)), F.lit(1))).alias("ratio_skew_across_slices"),
                (F.lit(100.0) * F.col("_n") / all_slices).alias("pct_slices_populated"),
            )
        )
    return _union(parts)


def table_storage_report(wh: Warehouse, tables_: list[str], capacity: int | None = None, measure: str = "bytes") -> DataFrame:
    """Per table: distribution key (or ``even``), skew ``max / min`` of slice
    sizes, first sort key and number of sort keys, size in bytes and its
    percent of ``capacity`` (default: the total of the listed tables),
    encoding y/n, rows, and unsorted rows and their percent (NULL without a
    sort key).  Largest first."""
    parts = []
    for t in tables_:
        per_slice, lay = _slice_sizes(wh, t, measure)
        agg = per_slice.agg(
            F.max("_v").alias("_max"), F.min("_v").alias("_min"), F.sum("_bytes").alias("size_bytes"),
            F.sum("_rows").alias("rows"), F.sum("_sorted").alias("_sorted"),
        )
        has_sort = bool(lay.sort_cols)
        unsorted = (F.col("rows") - F.col("_sorted")) if has_sort else F.lit(None).cast("bigint")
        pct_unsorted = (
            F.when(F.col("rows") == 0, F.lit(0)).otherwise(unsorted.cast("decimal(32,0)") / F.col("rows") * 100).cast("decimal(5,2)")
            if has_sort else F.lit(None).cast("decimal(5,2)")
        )
        parts.append(
            agg.select(
                F.lit(t).alias("table_name"),
                F.lit(lay.bucket_cols[0] if lay.bucket_cols else "even").alias("distkey"),
                (F.col("_max").cast("decimal(32,0)") / F.col("_min")).cast("decimal(10,4)").alias("skew"),
                F.lit(lay.sort_cols[0] if lay.sort_cols else None).cast("string").alias("sortkey"),
                F.lit(len(lay.sort_cols)).alias("n_sortkeys"),
                F.coalesce("size_bytes", F.lit(0)).cast("bigint").alias("size_bytes"),
                F.expr(f"decode({len(lay.compressed)}, 0, 'n', 'y')").alias("enc"),
                F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
                unsorted.cast("bigint").alias("unsorted_rows"),
                pct_unsorted.alias("pct_unsorted"),
            )
        )
    report = _union(parts)
    total = F.lit(capacity) if capacity else F.sum("size_bytes").over(Window.partitionBy())
    report = report.withColumn(
        "pct_of_total",
        F.when(F.col("size_bytes") == 0, F.lit(0)).otherwise(F.col("size_bytes").cast("decimal(32,4)") / total * 100).cast("decimal(5,2)"),
    )
    cols = ["table_name", "distkey", "skew", "sortkey", "n_sortkeys", "size_bytes", "pct_of_total", "enc", "rows", "unsorted_rows", "pct_unsorted"]
    return report.select(*cols).orderBy(F.col("size_bytes").desc(), "table_name")


def stored_star_warehouse(spark: SparkSession, source_dir: str) -> Warehouse:
    """Build the five star tables from a data folder and store them with their
    layouts in a new warehouse."""
    from encore.operators import star
    from encore.plans.etl import fresh_warehouse
    from encore.schemas import SPECS

    events = tables.staging_events_from_log(tables.log_events(spark, source_dir))
    songs = tables.song_catalog(spark, source_dir)
    wh = fresh_warehouse(spark, "layout")
    built = {
        "fact_songplay": star.number_fact_rows(star.fact_rows(events, songs)),
        "dim_user": star.dim_user(events, check=False),
        "dim_song": star.dim_song(songs, check=False),
        "dim_artist": star.dim_artist(songs, check=False),
        "dim_time": star.dim_time(events),
    }
    for name, df in built.items():
        wh.write(df, SPECS[name])
    return wh


STAR_TABLE_NAMES = [s.name for s in STAR_TABLES]


def describe_layout_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return describe_layout(stored_star_warehouse(spark, source_dir), STAR_TABLE_NAMES)


def slice_ranges_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return slice_ranges(stored_star_warehouse(spark, source_dir), STAR_TABLE_NAMES)


def slice_distribution_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return slice_distribution(stored_star_warehouse(spark, source_dir), STAR_TABLE_NAMES)


def table_skew_report_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return table_skew_report(stored_star_warehouse(spark, source_dir), STAR_TABLE_NAMES)


def table_storage_report_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return table_storage_report(stored_star_warehouse(spark, source_dir), STAR_TABLE_NAMES)
