"""Comparing all rows of two tables that share a key, in blocks of bounded size."""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _each(n: str) -> Column:
    return F.explode(F.sequence(F.lit(0).cast("bigint"), F.col(n) - 1))


def compared(
    asked: DataFrame,
    filed: DataFrame,
    keys: list[str],
    ids: tuple[str, str],
    compare: Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame],
    schema: str,
    block: int = 4096,
    few_keys: bool = False,
) -> DataFrame:
    """Call `compare(asked rows, filed rows)` so that every asked row meets every filed row of its keys once.

    Keys with more than `block` rows on a side are split by a hash of the
    side's column in `ids`; each part of one side then meets each part of the
    other in a task of its own. A crowded key thus takes more tasks, not a
    larger one. With `few_keys`, for keys whose number does not grow with the
    tables, every task gets the size of each key, and rows move only once.
    """
    parts = filed.groupBy(*keys).agg(F.ceil(F.count(F.lit(1)) / block).alias("parts"))
    turns = asked.groupBy(*keys).agg(F.ceil(F.count(F.lit(1)) / block).alias("turns"))
    sizes = parts.join(turns, keys)
    if few_keys:
        sizes = F.broadcast(sizes)
    asked = asked.toDF(*asked.columns)  # new columns, so that a table can be compared with itself
    asked = asked.join(sizes, keys).withColumn("turn", F.pmod(F.xxhash64(ids[0]), "turns")).withColumn("part", _each("parts"))
    filed = filed.join(sizes, keys).withColumn("part", F.pmod(F.xxhash64(ids[1]), "parts")).withColumn("turn", _each("turns"))
    by = [*keys, "part", "turn"]
    meeting = asked.drop("parts", "turns").groupBy(*by).cogroup(filed.drop("parts", "turns").groupBy(*by))
    return meeting.applyInPandas(compare, schema)
