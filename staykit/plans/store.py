"""Snapshot store: write a new version of a table, then publish it.

Layout under a store root (any Hadoop-compatible path shared by the cluster)::

    {root}/{table}/snapshot={key}/   one folder per written version
    {root}/_published/               append-only log: (table, snapshot, key, published_at, parts)

A version is written to its own folder and becomes current only when a row
naming it is appended to the log; several tables published together go in
one single-file append, so readers see all or none of them.  A failed job
leaves the previously published versions readable, and a snapshot folder is
never overwritten.  The log also records which keys
(batches, micro-batches) were applied, which makes replays no-ops.

A table can be kept in parts, one for each value of a column.  Its versions then
name a snapshot for every part, so a job writes only the parts that it changes and
the new version goes on using the others where they lie.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import AnalysisException

LOG = "_published"
LOG_SCHEMA = "table string, snapshot string, key string, published_at timestamp, parts string"
Parts = dict[str, str]  # value of the part column -> snapshot that holds the part


def literal_rows(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """A few driver-side rows (log entries, run events) built in the JVM, one partition."""
    st = T._parse_datatype_string(schema)
    structs = [F.struct(*[F.lit(v).cast(f.dataType).alias(f.name) for v, f in zip(row, st.fields)])
               for row in rows]
    return spark.range(1).select(F.inline(F.array(*structs)))


class SnapshotStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, table: str, snapshot: str) -> str:
        return f"{self.root}/{table}/snapshot={snapshot}"

    def write(self, df: DataFrame, table: str, snapshot: str, partition_by: str | None = None,
              fmt: str = "parquet") -> str:
        path = self.path(table, snapshot)
        w = df.write.mode("errorifexists").format(fmt)
        if partition_by:
            w = w.partitionBy(partition_by)
        w.save(path)
        return path

    @staticmethod
    def new_snapshot(key: str) -> str:
        """A name for one attempt at a run, so that a run can be repeated."""
        return f"{key}-{uuid.uuid4().hex[:12]}"

    def snapshot_of(self, table: str, key: str) -> str:
        """The table's version that was last published under a key."""
        return (self.log().filter((F.col("table") == table) & (F.col("key") == key))
                .agg(F.max_by("snapshot", "published_at")).first()[0])

    def publish(self, snapshots: dict[str, str | Parts], key: str) -> None:
        """Make versions current: a snapshot for each table, or one for each part of it."""
        now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        rows = [(t, v, key, now, None) if isinstance(v, str) else (t, None, key, now, json.dumps(v))
                for t, v in snapshots.items()]
        literal_rows(self.spark, rows, LOG_SCHEMA).write.mode("append").parquet(f"{self.root}/{LOG}")

    def write_parts(self, df: DataFrame, table: str, snapshot: str, column: str) -> Parts:
        """Write rows into one folder for each value of a column; return the parts that have rows.

        Rows are brought together by part, in tasks of even size, so that a part gets few files.
        """
        path = self.write(df.hint("rebalance", column), table, snapshot, partition_by=column)
        found = self.spark.read.schema(df.select(F.col(column).cast("string")).schema).parquet(path).distinct()
        return {row[0]: snapshot for row in found.collect()}

    def parts(self, table: str, key: str | None = None) -> Parts | None:
        """The parts of the table's current version, or of the one last published under a key; None if there is none."""
        log = self.log()
        if log is None:
            return None
        rows = log.filter((F.col("table") == table) & F.col("parts").isNotNull())
        if key is not None:
            rows = rows.filter(F.col("key") == key)
        found = rows.agg(F.max_by("parts", F.struct("published_at", "key"))).first()[0]
        return None if found is None else json.loads(found)

    def read_parts(self, table: str, parts: Parts, column: str, schema: T.StructType) -> DataFrame:
        """Rows of some parts, wherever they lie; `schema` includes the part column."""
        if not parts:
            return self.spark.createDataFrame([], schema)
        paths = [f"{self.path(table, snapshot)}/{column}={part}" for part, snapshot in parts.items()]
        rows = self.spark.read.schema(schema).option("basePath", f"{self.root}/{table}").parquet(*paths)
        return rows.select(*schema.names)

    def keys(self) -> set[str]:
        """Every key that was published."""
        log = self.log()
        return set() if log is None else {row[0] for row in log.select("key").distinct().collect()}

    def log(self) -> DataFrame | None:
        try:
            return self.spark.read.schema(LOG_SCHEMA).parquet(f"{self.root}/{LOG}")
        except AnalysisException:
            return None

    def current(self, table: str) -> str | None:
        log = self.log()
        if log is None:
            return None
        row = (log.filter(F.col("table") == table)
               .agg(F.max_by("snapshot", F.struct("published_at", "key")).alias("s")).first())
        return None if row is None else row["s"]

    def applied(self, key: str) -> bool:
        log = self.log()
        return log is not None and log.filter(F.col("key") == key).limit(1).count() > 0

    def read(self, table: str, fmt: str = "parquet", schema=None) -> DataFrame | None:
        """The published version of ``table``; a known ``schema`` skips the footer scan."""
        snap = self.current(table)
        if snap is None:
            return None
        reader = self.spark.read.format(fmt)
        if schema is not None:
            reader = reader.schema(schema)
        return reader.load(self.path(table, snap))

    def append(self, df: DataFrame, table: str) -> None:
        """Append-only tables (event logs, quarantine): one folder, appended files."""
        df.write.mode("append").parquet(f"{self.root}/{table}")

    def read_appended(self, table: str, schema: str) -> DataFrame:
        try:
            return self.spark.read.schema(schema).parquet(f"{self.root}/{table}")
        except AnalysisException:
            return self.spark.createDataFrame([], schema)
