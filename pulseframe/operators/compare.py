"""Comparing two copies of a table row by row, without shuffling the rows that agree."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BRANCHES = 256  # buckets under each node of the checksum tree


def _filed(table: DataFrame, key: str, buckets: int) -> DataFrame:
    """The table with a bucket per key and a checksum per row; nulls count as values of their own."""
    columns = [F.col(c) for c in table.columns]
    checksum = F.xxhash64(*columns, *(c.isNull() for c in columns))
    return table.where(F.col(key).isNotNull()).withColumn("_bucket", F.pmod(F.xxhash64(key), F.lit(buckets))).withColumn("_checksum", checksum)


def _sums(rows: DataFrame, side: str) -> DataFrame:
    return rows.groupBy("_bucket").agg(F.struct(F.sum("_rows").alias("rows"), F.bit_xor("_checksum").alias("checksum")).alias(side))


def unequal_buckets(source: DataFrame, target: DataFrame, levels: int) -> DataFrame:
    """Buckets whose checksums differ, found from the root of a tree down: below equal nodes nothing is compared.

    Each side is read once and reduced to a number of rows and a checksum per
    bucket before anything is shuffled; at most BRANCHES ** levels buckets remain.
    """
    leaves = [_sums(side.withColumn("_rows", F.lit(1)), "sums").select("_bucket", "sums.*").toDF("_bucket", "_rows", "_checksum").persist() for side in (source, target)]
    unequal = None
    for level in reversed(range(levels)):
        width = BRANCHES**level
        nodes = []
        for leaf, side in zip(leaves, ("s", "t")):
            if unequal is not None:
                parents = F.broadcast(unequal.select(F.col("_bucket").alias("_parent")))
                leaf = leaf.join(parents, F.floor(F.col("_bucket") / (width * BRANCHES)) == F.col("_parent"), "left_semi")
            nodes.append(_sums(leaf.withColumn("_bucket", F.floor(F.col("_bucket") / width)), side))
        unequal = nodes[0].join(nodes[1], "_bucket", "full").where(~F.col("s").eqNullSafe(F.col("t"))).select("_bucket")
        found = [(r[0],) for r in unequal.collect()]
        unequal = source.sparkSession.createDataFrame(found, "_bucket bigint")
    for leaf in leaves:
        leaf.unpersist()
    return unequal


def row_differences(source: DataFrame, target: DataFrame, key: str, levels: int = 2) -> DataFrame:
    """One row per key that differs: row_key, difference (missing, extra or changed), changed_columns.

    Both tables have the same columns and unique keys. Values compare exactly
    and null equals only null. Only rows of buckets with unequal checksums are
    joined, so two copies that agree are not shuffled at all.
    """
    a, b = (_filed(side.select(*source.columns), key, BRANCHES**levels) for side in (source, target))
    unequal = F.broadcast(unequal_buckets(a, b, levels))
    sides = [
        side.join(unequal, "_bucket", "left_semi").select(F.col(key).alias("row_key"), F.struct(*source.columns).alias(name))
        for side, name in ((a, "s"), (b, "t"))
    ]
    others = [c for c in source.columns if c != key]
    changed = F.concat_ws(",", *(F.when(~F.col(f"s.{c}").eqNullSafe(F.col(f"t.{c}")), F.lit(c)) for c in others))
    difference = F.when(F.col("t").isNull(), "missing").when(F.col("s").isNull(), "extra").when(changed != "", "changed")
    return (
        sides[0].join(sides[1], "row_key", "full")
        .select("row_key", difference.alias("difference"), F.when(difference == "changed", changed).alias("changed_columns"))
        .where("difference is not null")
    )
