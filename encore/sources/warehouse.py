"""A folder of typed Parquet tables registered in the Spark catalog.

Each table of ``encore.schemas`` is an external catalog table under the
warehouse folder.  Writes are all-or-nothing: an overwrite writes a new
version folder with the table's layout and only then re-points the catalog
table at it (``ALTER TABLE ... SET LOCATION``), so a failed or stopped write
leaves the previous rows in place.  Appends go through Spark's job commit, so
a failed append adds no files.

Layouts: a distribution key becomes Spark buckets (``bucketBy``), so joins of
two tables bucketed on ``start_time`` need no shuffle; a sort key becomes
``sortBy`` within buckets, or a range partitioning plus in-partition sort for
tables with a sort key only, so files hold disjoint, sorted key ranges.

Old version folders stay until ``delete_own_old_versions``, which only removes those
that the same object created; ``old_versions`` lists them all.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.operators import constraints
from encore.schemas import ALL_TABLES, SPECS, TableSpec
from encore.sources.publications import Publications


# Table properties that record the declared layout; Spark can declare a sort
# order only together with buckets, so sort-only tables keep it here.
LAYOUT_PROPERTY_PREFIX = "layout."


class Warehouse:
    def __init__(self, spark: SparkSession, database: str, location: str, buckets: int | None = None):
        self.spark = spark
        self.database = database
        self.location = location.rstrip("/")
        self.publications = Publications(spark, self.location)
        self.followed = 0  # the publication that the catalog shows
        # Stored buckets must be read as they were written, also by a later session.
        self.buckets = buckets or self.publications.current().buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))

    # names and folders ------------------------------------------------------

    def qualified(self, table: str) -> str:
        return f"`{self.database}`.`{table}`"

    def _version_folder(self, table: str) -> str:
        return self.publications.new_folder(table)

    def exists(self, table: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.database}.{table}")

    # DDL ----------------------------------------------------------------------

    def create_database(self) -> None:
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.database}` LOCATION '{self.location}'")

    def _layout_clause(self, spec: TableSpec) -> str:
        if spec.dist_key:
            sort = f" SORTED BY (`{spec.sort_key}`)" if spec.sort_key else ""
            return f" CLUSTERED BY (`{spec.dist_key}`){sort} INTO {self.buckets} BUCKETS"
        return ""

    def create_table(self, spec: TableSpec) -> None:
        """Create the typed, empty table unless it exists."""
        self.create_database()
        cols = ", ".join(f"`{c.name}` {c.spark_type}{' NOT NULL' if c.not_null else ''}" for c in spec.columns)
        props = {"dist_key": spec.dist_key or "", "sort_key": spec.sort_key or ""}
        props_sql = ", ".join(f"'{LAYOUT_PROPERTY_PREFIX}{k}' = '{v}'" for k, v in props.items())
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.qualified(spec.name)} ({cols}) USING parquet"
            f"{self._layout_clause(spec)} LOCATION '{self._version_folder(spec.name)}' TBLPROPERTIES ({props_sql})"
        )

    def create_tables(self, specs=ALL_TABLES) -> None:
        for spec in specs:
            self.create_table(spec)

    def drop_tables(self, specs=ALL_TABLES) -> None:
        for spec in specs:
            self.spark.sql(f"DROP TABLE IF EXISTS {self.qualified(spec.name)}")

    def reset(self, specs=ALL_TABLES) -> None:
        """Drop and recreate the tables empty; running it twice equals once."""
        self.drop_tables(specs)
        self.create_tables(specs)
        for spec in specs:
            self._republish(spec.name, None)

    # reads and writes -------------------------------------------------------

    def properties(self, table: str) -> dict[str, str]:
        rows = self.spark.sql(f"SHOW TBLPROPERTIES {self.qualified(table)}").collect()
        return {r.key: r.value for r in rows}

    def read(self, table: str) -> DataFrame:
        now = self.publications.current()
        if now.folders.get(table) and now.version != self.followed:
            return self.publications.read(table)
        return self.spark.table(self.qualified(table))

    def _arrange(self, df: DataFrame, spec: TableSpec) -> DataFrame:
        df = df.select(*[F.col(c.name).cast(c.spark_type).alias(c.name) for c in spec.columns])
        if spec.dist_key:
            return df.repartition(self.buckets, spec.dist_key)
        if spec.sort_key:
            return df.repartitionByRange(self.buckets, F.col(spec.sort_key).asc_nulls_last()).sortWithinPartitions(spec.sort_key)
        return df

    def _writer(self, df: DataFrame, spec: TableSpec):
        w = self._arrange(df, spec).write.format("parquet")
        if spec.dist_key:
            w = w.bucketBy(self.buckets, spec.dist_key)
            if spec.sort_key:
                w = w.sortBy(spec.sort_key)
        return w

    def _republish(self, table: str, folder: str | None) -> None:
        """Keep what later processes find in step with a write to one table."""
        now = self.publications.current()
        if table in now.folders:
            self.publications.publish({table: [folder] if folder else []})
            self.followed += self.followed == now.version

    def write(self, df: DataFrame, spec: TableSpec | str, mode: str = "overwrite", widths: bool = False) -> None:
        """Store ``df`` as the table's rows (``overwrite``) or add them
        (``append``), with the table's layout.

        A NULL in a NOT NULL column, or with ``widths`` a text beyond its column's
        width, fails the write, and the table keeps its rows."""
        spec = SPECS[spec] if isinstance(spec, str) else spec
        self.create_table(spec)
        df = constraints.enforce(df, spec, widths)
        if mode == "append":
            self._writer(df, spec).mode("append").saveAsTable(self.qualified(spec.name))
            return
        if mode != "overwrite":
            raise ValueError(f"unknown mode {mode!r}")
        folder = self.stage(df, spec)
        self._republish(spec.name, folder)
        self.point_at(spec, folder)

    def stage(self, df: DataFrame, spec: TableSpec) -> str:
        """Write rows with the table's layout into a new folder, for ``point_at``;
        the table itself does not change."""
        folder = self._version_folder(spec.name)
        staged = f"{spec.name}__staged_{uuid.uuid4().hex[:8]}"
        self._writer(df, spec).option("path", folder).saveAsTable(self.qualified(staged))
        self.spark.sql(f"DROP TABLE IF EXISTS {self.qualified(staged)}")
        return folder

    def new_folder(self, table: str) -> str:
        """A fresh version folder for ``table``, for writers that lay out
        their own files before ``point_at``."""
        return self._version_folder(table)

    def point_at(self, spec: TableSpec | str, folder: str) -> None:
        """Make ``folder`` (files with at least the table's columns) the
        table's rows, in one catalog step."""
        spec = SPECS[spec] if isinstance(spec, str) else spec
        self.create_table(spec)
        self.spark.sql(f"ALTER TABLE {self.qualified(spec.name)} SET LOCATION '{folder}'")
        self.spark.sql(f"REFRESH TABLE {self.qualified(spec.name)}")

    def follow(self) -> None:
        """Point the catalog at the published folders of all tables; tables that grew by
        several folders are first written as one, with their layout.  Repeating it
        changes nothing, so a stop in between is mended by the next call."""
        self.create_tables()
        for table, folders in self.publications.current().folders.items():
            if not folders:
                continue
            if len(folders) > 1:
                rows = self.publications.read(table)
                folders = [self.stage(rows, SPECS[table]) if table in SPECS else self.publications.write(table, rows)]
                self.publications.publish({table: folders})
                folders = self.publications.current().folders[table]
            (folder,) = self.publications.paths(folders)
            if table in SPECS:
                self.point_at(table, folder)
            elif self.exists(table):
                self.spark.sql(f"ALTER TABLE {self.qualified(table)} SET LOCATION '{folder}'")
                self.spark.sql(f"REFRESH TABLE {self.qualified(table)}")
            else:
                self.spark.sql(f"CREATE TABLE {self.qualified(table)} USING parquet LOCATION '{folder}'")
        self.followed = self.publications.current().version

    # old versions -------------------------------------------------------------

    def old_versions(self) -> list[str]:
        """The version folders that no table shows any longer, whoever wrote them."""
        files = self.spark.sparkContext._jvm.org.apache.hadoop.fs
        pattern = files.Path(f"{self.location}/*/v-*")
        found = pattern.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern) or []
        shown = [f for folders in self.publications.current().folders.values() for f in folders]
        if self.spark.catalog.databaseExists(self.database):
            for table in self.spark.sql(f"SHOW TABLES IN `{self.database}`").where("NOT isTemporary").collect():
                about = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.qualified(table.tableName)}")
                shown += [r.data_type for r in about.where("col_name = 'Location'").collect()]
        # A table may show a part of a version folder.
        used = {part for f in shown for part in f.split("/") if part.startswith("v-")}
        return sorted(s.getPath().toString() for s in found if s.getPath().getName() not in used)

    def delete_own_old_versions(self) -> None:
        """Delete the old versions that were written through this object.  Rows read from
        them before can no longer be computed, and a run that stopped before its last
        step can no longer be continued by its id."""
        old = {folder.rsplit("/", 1)[-1] for folder in self.old_versions()}
        files = self.spark.sparkContext._jvm.org.apache.hadoop.fs
        for folder in self.publications.made:
            if folder.rsplit("/", 1)[-1] in old:
                path = files.Path(folder)
                path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)

    def write_plain(self, df: DataFrame, table: str, mode: str = "append") -> None:
        """Store an auxiliary table (quarantine, progress records) with no
        declared spec or layout."""
        self.create_database()
        if mode == "append" and self.exists(table):
            df.write.mode("append").saveAsTable(self.qualified(table))
            return
        if mode == "append" or not self.exists(table):
            df.write.format("parquet").option("path", self._version_folder(table)).saveAsTable(self.qualified(table))
            return
        folder = self._version_folder(table)
        df.write.format("parquet").mode("overwrite").parquet(folder)
        self.spark.sql(f"ALTER TABLE {self.qualified(table)} SET LOCATION '{folder}'")
        self.spark.sql(f"REFRESH TABLE {self.qualified(table)}")

    def row_counts(self, specs=ALL_TABLES) -> DataFrame:
        """(table_name, row_count) of the given tables, in order."""
        parts = [
            self.read(s.name).agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(s.name).alias("table_name"), "row_count")
            for s in specs
        ]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out
