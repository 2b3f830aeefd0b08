"""Tables that grow batch by batch and stay cheap to look things up in."""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from . import files

WHOLE = "-whole"  # ends the name of a part that holds all earlier rows of its place too


class Ledger:
    """Rows filed under a `place`, a string column such as a date or a range of keys.

    Every batch adds one part to each place it has rows for. Looking rows up
    reads only the places asked for, and of these never more than `most_parts`
    parts: the batch that would exceed them writes the place anew as a whole,
    through `merge` if that can shorten it. Parts are named after the batch
    (`version`), so a batch that is replayed sees what came before it and
    replaces its own parts. Nothing is deleted.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str | T.StructType, merge: Callable[[DataFrame], DataFrame] = lambda rows: rows, most_parts: int = 12
    ):
        self.spark, self.path, self.merge, self.most_parts = spark, path, merge, most_parts
        columns = T.StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.schema = T.StructType([*columns.fields, T.StructField("place", T.StringType())])

    def parts(self, place: str, before: str) -> list[str]:
        """Folders that together hold the rows of a place as they were before a version."""
        folder = os.path.join(self.path, f"place={place}")
        names = [n for n in files.names_in(self.spark, folder) if n.startswith("part=") and n[5:].removesuffix(WHOLE) < before]
        last = max((i for i, n in enumerate(names) if n.endswith(WHOLE)), default=0)
        return [os.path.join(folder, n) for n in names[last:]]

    def rows(self, places: list[str], before: str) -> DataFrame:
        """All rows of some places, with `place`, as they were before a version."""
        paths = [path for place in places for path in self.parts(place, before)]
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        stored = T.StructType([*self.schema.fields, T.StructField("part", T.StringType())])
        found = self.spark.read.schema(stored).option("basePath", self.path).parquet(*paths)
        return found.drop("part")

    def add(self, rows: DataFrame, places: list[str], version: str) -> None:
        """File the rows of a batch; `places` are all places that occur in them."""
        crowded = [p for p in places if len(self.parts(p, version)) >= self.most_parts]
        out = rows.withColumn("part", F.lit(version))
        if crowded:
            inside = F.col("place").isin(crowded)
            whole = self.merge(self.rows(crowded, version).unionByName(rows.where(inside)))
            out = out.where(~inside).unionByName(whole.withColumn("part", F.lit(version + WHOLE)))
        writer = out.hint("rebalance", "place").write.partitionBy("place", "part").mode("overwrite")
        writer.option("partitionOverwriteMode", "dynamic").parquet(self.path)
