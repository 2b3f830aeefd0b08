"""File sinks: replica and KPI tables, CSV exports and the raw change layer."""

from __future__ import annotations

import os
import uuid
from datetime import datetime, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

GROUP = 9  # characters that versions listed together share: a day, or a thousand batches


def new_version() -> str:
    """A name for a version that sorts after all earlier ones."""
    return datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f") + uuid.uuid4().hex[:6]


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Publish `df` as a new version of the table at `path` and return that version read back.

    Reading back cuts the lineage: later steps start from the files, not from
    a re-run of the plan, which also survives the loss of executors. Versions
    returned earlier stay readable. With `partition_by`, rows are first brought
    together by these columns, so the number of files follows the size of the data.
    """
    version = new_version()
    publish_counted(df, path, version, count=False, partition_by=partition_by)
    out = df.sparkSession.read.schema(df.schema).parquet(os.path.join(path, f"v={version}"))
    return out.select(*df.columns)


def write_counted(df: DataFrame, path: str, mode: str = "overwrite") -> int:
    """Write `df` as Parquet at `path` and return the rows written, counted during the write."""
    observed = Observation(f"rows_{uuid.uuid4().hex[:8]}")
    df.observe(observed, F.count(F.lit(1)).alias("rows")).write.mode(mode).parquet(path)
    return observed.get["rows"]


def publish_version(df: DataFrame, table_dir: str, version: str | None = None) -> str:
    """Write a new version of a table and publish it only once it is complete.

    Data go to `<table_dir>/v=<version>`; afterwards an empty file named after
    the version is made under `<table_dir>/_published`. Readers take the
    newest published version, so they never see a half-written table, and a
    rerun simply publishes another complete version.
    """
    version, _ = publish_counted(df, table_dir, version, count=False)
    return version


def publish_counted(
    df: DataFrame, table_dir: str, version: str | None = None, count: bool = True, partition_by: list[str] | None = None
) -> tuple[str, int | None]:
    """`publish_version` that also returns the rows written, counted during the write itself."""
    version = version or new_version()
    rows = None
    if count:
        observed = Observation(f"rows_{uuid.uuid4().hex[:8]}")
        df = df.observe(observed, F.count(F.lit(1)).alias("rows"))
    writer = df.hint("rebalance", *partition_by).write.partitionBy(*partition_by) if partition_by else df.write
    writer.mode("overwrite").parquet(os.path.join(table_dir, f"v={version}"))
    if count:
        rows = observed.get["rows"]
    mark_published(df.sparkSession, table_dir, version)
    return version, rows


def mark_published(spark: SparkSession, table_dir: str, version: str) -> None:
    """Let readers see the complete version in `<table_dir>/v=<version>`, which may hold several tables."""
    fs, marker = _file_system(spark, os.path.join(table_dir, "_published", version[:GROUP], version))
    fs.create(marker, True).close()


def _file_system(spark: SparkSession, path: str):
    """The Hadoop file system that holds `path`, and the path as it takes it."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()), place


def names_in(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders directly in a folder, sorted; none if there is no such folder."""
    fs, place = _file_system(spark, path)
    if not fs.exists(place):
        return []
    return sorted(found.getPath().getName() for found in fs.listStatus(place))


def read_if_any(spark: SparkSession, path: str, schema) -> DataFrame:
    """Parquet rows under `path`, or none if nothing was ever written there; any other fault is raised."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as fault:
        if fault.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def latest_version(spark: SparkSession, table_dir: str, before: str | None = None) -> str | None:
    """Newest published version id (optionally only those before `before`), or None if nothing was published."""
    markers = os.path.join(table_dir, "_published")
    for group in reversed(names_in(spark, markers)):
        if before is None or group <= before[:GROUP]:
            versions = [v for v in names_in(spark, os.path.join(markers, group)) if not v.startswith(".") and (before is None or v < before)]
            if versions:
                return versions[-1]
    return None


def read_version(spark: SparkSession, table_dir: str, version: str) -> DataFrame:
    return spark.read.parquet(os.path.join(table_dir, f"v={version}"))


def read_published(spark: SparkSession, table_dir: str) -> DataFrame:
    """The newest published version of a table written with `publish_version`."""
    return read_version(spark, table_dir, latest_version(spark, table_dir))


def upsert_version(
    updates: DataFrame, table_dir: str, keys: list[str], version: str
) -> None:
    """Publish a new version: the previous one with `updates` replacing rows of equal keys.

    Used by streaming sinks in update mode; `version` is the zero-padded batch
    id, so a replayed batch rewrites the same version from the same input.
    """
    spark = updates.sparkSession
    prev = latest_version(spark, table_dir, before=version)
    merged = updates
    if prev is not None:
        old = read_version(spark, table_dir, prev).select(*updates.columns)
        merged = old.join(updates.select(*keys), keys, "left_anti").unionByName(updates)
    publish_version(merged, table_dir, version)


def export_csv(df: DataFrame, path: str, date_format: str = "yyyy-MM-dd") -> None:
    """Write a result as CSV with a header line, replacing the previous export as a whole."""
    (
        df.write.mode("overwrite")
        .option("header", True)
        .option("dateFormat", date_format)
        .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss")
        .csv(path)
    )


def read_csv(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read a CSV export back with its header and declared types."""
    return spark.read.schema(schema).option("header", True).option("dateFormat", "yyyy-MM-dd").csv(path)


def land_raw(changes: DataFrame, root: str, table_name: str) -> DataFrame:
    """Append captured change rows to `<root>/<table_name>`, partitioned by commit date.

    Every row and column is kept as captured (struct images included);
    writing only appends. Returns rows written per commit date.
    """
    dated = changes.withColumn("commit_date", F.to_date("commit_ts"))
    dated.hint("rebalance", "commit_date").write.mode("append").partitionBy("commit_date").parquet(os.path.join(root, table_name))
    return dated.groupBy("commit_date").agg(F.count(F.lit(1)).alias("rows_written")).select(
        F.lit(table_name).alias("table_name"), "commit_date", "rows_written"
    )
