"""Questions over ranges of days, answered from stored daily summaries instead of the raw rows.

A summary (sketch) has a bounded size however many rows it stands for, and
summaries of several days merge into that of the whole range. The raw rows are
read once, when their day is summarised.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.expr import micros_between

QUANTILE_SIZE = 1000  # ranks are off by about 0.3% of the rows
SET_SIZE = 14  # 2**14 hashes a set; counts are off by about 1% of both sets together


def _windows(daily: DataFrame, date: str, keys: list[str], days: tuple[int, ...], existing: list[str]) -> DataFrame:
    """Every stored row once for each window that holds its day: the last `window_days` days up to each date that
    has rows of the same `existing` columns."""
    ends = daily.select(*existing, F.col(date).alias("end")).distinct()
    length = F.explode(F.array(*map(F.lit, days))).alias("window_days")
    spread = daily.select("*", length).withColumn("end", F.explode(F.sequence(F.col(date), F.date_add(F.col(date), F.col("window_days") - 1))))
    return spread.join(ends, [*existing, "end"], "left_semi").drop(date).withColumnRenamed("end", date)


def daily_latencies(changes: DataFrame) -> DataFrame:
    """One summary of commit-to-apply latency per table and date of apply: table_name, apply_date, changes, latencies.

    `changes` has table_name, seq, commit_ts and apply_ts; a repeated seq counts once, unapplied changes do not.
    """
    latency = micros_between("commit_ts", "apply_ts") / F.lit(1_000_000.0)
    applied = changes.where("apply_ts is not null").dropDuplicates(["table_name", "seq"])
    return applied.groupBy("table_name", F.to_date("apply_ts").alias("apply_date")).agg(
        F.count(F.lit(1)).alias("changes"), F.kll_sketch_agg_double(latency, QUANTILE_SIZE).alias("latencies")
    )


def latency_ranges(daily: DataFrame, days: tuple[int, ...] = (1, 7, 30)) -> DataFrame:
    """Median, 95th and 99th percentile latency over the last days up to each date, from `daily_latencies`."""
    ranges = _windows(daily, "apply_date", ["table_name"], days, ["table_name"]).groupBy("table_name", "apply_date", "window_days")
    merged = ranges.agg(F.sum("changes").alias("changes"), F.kll_merge_agg_double("latencies", QUANTILE_SIZE).alias("all"))
    quantiles = {"p50_sec": 0.5, "p95_sec": 0.95, "p99_sec": 0.99}
    return merged.select(
        "table_name", "apply_date", "window_days", "changes", *(F.kll_sketch_get_quantile_double("all", F.lit(q)).alias(name) for name, q in quantiles.items())
    )


def daily_customers(events: DataFrame, devices: DataFrame, merchants: DataFrame) -> DataFrame:
    """The set of customers per date, dimension and segment as a summary: metric_date, dimension, segment, customers."""
    # A row per customer, day and key before the join: repeated use adds nothing to a set.
    def segments(key: str, table: DataFrame, column: str) -> DataFrame:
        used = events.select(F.to_date("event_ts").alias("metric_date"), key, "customer_id").where(F.col(key).isNotNull()).distinct()
        return used.join(table.select(key, F.col(column).alias("segment")), key).select("metric_date", F.lit(column).alias("dimension"), "segment", "customer_id")

    both = segments("device_id", devices, "device_type").unionByName(segments("merchant_id", merchants, "merchant_category"))
    return both.groupBy("metric_date", "dimension", "segment").agg(F.theta_sketch_agg("customer_id", SET_SIZE).alias("customers"))


def shared_customers(daily: DataFrame, days: tuple[int, ...] = (7, 30)) -> DataFrame:
    """Customers that two segments share, and those of only one, over the last days up to each date."""
    keys = ["metric_date", "window_days", "dimension"]
    merged = _windows(daily, "metric_date", ["dimension", "segment"], days, []).groupBy(*keys, "segment").agg(F.theta_union_agg("customers", SET_SIZE).alias("customers"))
    first = merged.select(*keys, F.col("segment").alias("first_segment"), F.col("customers").alias("a"))
    second = merged.toDF(*keys, "second_segment", "b")

    def size(sketch: Column) -> Column:
        return F.theta_sketch_estimate(sketch)

    # Dimensions have a handful of segments, so pairs of them are few.
    return first.join(second, keys).where("first_segment < second_segment").select(
        *keys, "first_segment", "second_segment",
        size(F.theta_intersection("a", "b")).alias("shared_customers"), size(F.theta_difference("a", "b")).alias("first_only"), size(F.theta_difference("b", "a")).alias("second_only"),
    )
