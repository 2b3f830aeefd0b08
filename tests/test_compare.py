"""Row-level comparison of two copies of a table, and incremental loads from a database."""

from pyspark.sql import functions as F
from pulseframe.operators.compare import row_differences, unequal_buckets, _filed


def test_every_difference_is_named_and_swapping_the_sides_swaps_it(spark):
    schema = "id long, a string, b int"
    source = spark.createDataFrame([(i, "x", i) for i in range(500)] + [(900, None, 1), (901, "y", None)], schema)
    target = spark.createDataFrame([(i, "x", i) for i in range(5, 500)] + [(900, "", None), (901, "Y", None), (902, "z", 2)], schema)
    want = {(i, "missing", None) for i in range(5)} | {(900, "changed", "a,b"), (901, "changed", "a"), (902, "extra", None)}
    assert {tuple(r) for r in row_differences(source, target, "id").collect()} == want
    swap = {"missing": "extra", "extra": "missing", "changed": "changed"}
    assert {tuple(r) for r in row_differences(target, source, "id").collect()} == {(k, swap[d], c) for k, d, c in want}
    assert row_differences(source, source, "id").count() == 0
    assert row_differences(source, target.limit(0), "id").count() == 502


def test_only_buckets_with_differences_are_compared(spark):
    source = spark.range(20_000).withColumn("v", F.lit(1))
    target = source.withColumn("v", F.when(F.col("id") == 7, 2).otherwise(1))
    a, b = (_filed(side, "id", 256**2) for side in (source, target))
    assert unequal_buckets(a, b, 2).count() == 1
