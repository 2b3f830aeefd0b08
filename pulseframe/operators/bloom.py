"""Bloom filters over key columns: drop most rows that cannot match before an exact join drops the rest."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BITS_A_KEY = 12
MOST_BITS = 1 << 30  # 128 MB, the most that is ever broadcast
BUCKET_BITS = 32_768  # bits that one aggregated bitmap holds


class BloomFilter:
    """Built by Spark from a column of keys, with a size that follows their number.

    `may_hold(column)` is true for every key and for about one other value in
    forty. Beyond `most_bits` the filter would let too much through or grow too
    large to broadcast, so none is built and `may_hold` is always true: the
    exact join behind it then does all the work.
    """

    def __init__(self, keys: DataFrame, column: str, most_bits: int = MOST_BITS):
        wanted = BITS_A_KEY * keys.count()
        self.bits = max(BUCKET_BITS, 1 << max(0, wanted - 1).bit_length())
        self.bitmap = None
        if wanted > most_bits:
            return
        hashed = F.xxhash64(column)
        probes = F.array(*(self._place(h) for h in (hashed, F.shiftrightunsigned(hashed, 32))))
        place = F.col("place") + 1  # the bitmap functions count from 1
        buckets = (
            keys.select(F.explode(probes).alias("place"))
            .groupBy(F.bitmap_bucket_number(place).alias("bucket"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
        )
        bitmap = np.zeros((self.bits // BUCKET_BITS, BUCKET_BITS // 8), np.uint8)
        for bucket, bits in buckets.toLocalIterator():
            bitmap[bucket - 1] = np.frombuffer(bits, np.uint8)
        self.bitmap = SparkSession.active().sparkContext.broadcast(bitmap.reshape(-1))

    def _place(self, hashed: Column) -> Column:
        return hashed.bitwiseAND(F.lit(self.bits - 1))

    def may_hold(self, column: str | Column) -> Column:
        if self.bitmap is None:
            return F.lit(True)
        bitmap, last = self.bitmap, self.bits - 1

        @F.pandas_udf("boolean")
        def held(hashes: pd.Series) -> pd.Series:
            found = np.ones(len(hashes), bool)
            for shift in (0, 32):
                place = (hashes.to_numpy(np.int64).view(np.uint64) >> np.uint64(shift)).astype(np.int64) & last
                found &= bitmap.value[place >> 3] >> (place & 7).astype(np.uint8) & 1 == 1
            return pd.Series(found)

        return held(F.xxhash64(column))
