"""Small helpers the operations share: stored intermediate tables, free column names, key filters."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseframe.session import job_dir

FILTER_BITS = 26


def stored(df: DataFrame, name: str, compression: str = "snappy") -> DataFrame:
    """Write `df` to a new folder of the cluster's shared folder and read it back.

    Later steps then start from files every executor can read, so a lost
    executor costs no more than its own tasks, and nothing is computed twice.
    """
    path = job_dir(df.sparkSession, f"llm-{name}", fresh=True)
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, wanted: str) -> str:
    """`wanted`, with underscores added until no column of `df` has that name in any case."""
    taken = {c.lower() for c in df.columns}
    while wanted.lower() in taken:
        wanted += "_"
    return wanted


def key_filter(keys: DataFrame, bits: int = FILTER_BITS) -> np.ndarray:
    """A bitmap of `2**bits` bits (8 MB by default, however many keys) with the bit of every key set.

    `keys` has one column of 64-bit hashes. A key whose bit is clear is surely
    absent; one whose bit is set may be absent and needs an exact check.
    """
    place = F.shiftrightunsigned(keys[keys.columns[0]], 64 - bits) + F.lit(1)
    rows = (
        keys.select(place.alias("place"))
        .groupBy(F.bitmap_bucket_number("place").alias("bucket"))
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("bitmap"))
    )
    out = np.zeros((max(1, (1 << bits) // 32768), 4096), np.uint8)
    for bucket, bitmap in rows.toLocalIterator():
        out[bucket - 1] = np.frombuffer(bitmap, np.uint8)
    return out.reshape(-1)


def may_hold(bitmap: np.ndarray, keys: np.ndarray, bits: int = FILTER_BITS) -> np.ndarray:
    """For every unsigned 64-bit key, whether its bit in the bitmap of `key_filter` is set."""
    place = keys >> np.uint64(64 - bits)
    return (bitmap[(place >> np.uint64(3)).astype(np.int64)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 == 1


def among(bitmap: np.ndarray, key: Column) -> Column:
    """Condition that drops most rows whose bigint `key` is not in the bitmap, ahead of a join that drops the rest."""
    shared = SparkSession.active().sparkContext.broadcast(bitmap)

    @F.pandas_udf("boolean")
    def held(keys: pd.Series) -> pd.Series:
        return pd.Series(may_hold(shared.value, keys.to_numpy(np.int64).view(np.uint64)))

    return held(key)
