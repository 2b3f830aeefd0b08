"""Reading tables from a folder of Parquet (or CSV) files.

A table folder holds one `<name>.parquet` (a file or a directory of part
files) per table. Every read applies the declared schema, so column pruning
and filter pushdown reach the Parquet scan and nothing is inferred.
"""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from .specs import SPECS, TableSpec


def table_path(root: str, name: str, fmt: str = "parquet") -> str:
    return os.path.join(root, f"{name}.{fmt}")


def scan_table(
    spark: SparkSession, path: str, spec: TableSpec | str, fmt: str = "parquet"
) -> DataFrame:
    """Read one table at `path` with its declared columns and types."""
    if isinstance(spec, str):
        spec = SPECS[spec]
    reader = spark.read.schema(spec.schema).format(fmt)
    if fmt == "csv":
        reader = reader.option("header", True)
    return reader.load(path)


def file_schemas(spark: SparkSession, path: str) -> list[T.StructType]:
    """The different schemas among the Parquet files of a table, each once.

    Reading a folder takes the schema of one of its files for all of them, so
    each file's footer is read here: a small task per file, many at a time.
    """
    paths = sorted(spark.read.parquet(path).inputFiles())
    with ThreadPoolExecutor(max_workers=16) as pool:
        found = pool.map(lambda file: spark.read.parquet(unquote(file)).schema, paths)
    return list({schema.json(): schema for schema in found}.values())


class Tables:
    """Lazy accessor for the tables of one folder: `Tables(spark, root).payments`."""

    def __init__(self, spark: SparkSession, root: str, fmt: str = "parquet"):
        self.spark = spark
        self.root = root
        self.fmt = fmt

    def path(self, name: str) -> str:
        return table_path(self.root, name, self.fmt)

    def get(self, name: str) -> DataFrame:
        return scan_table(self.spark, self.path(name), SPECS[name], self.fmt)

    def __getattr__(self, name: str) -> DataFrame:
        if name in SPECS:
            return self.get(name)
        raise AttributeError(name)


def stream_table(
    spark: SparkSession, path: str, spec: TableSpec | str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Read a table as a stream of its files, with its declared schema.

    `path` is a folder of Parquet files, or one Parquet file, which is then
    picked out of its folder by name (the file source only watches folders).
    """
    if isinstance(spec, str):
        spec = SPECS[spec]
    reader = spark.readStream.schema(spec.schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if "://" not in path and os.path.isfile(path):
        folder, name = os.path.split(path)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)
