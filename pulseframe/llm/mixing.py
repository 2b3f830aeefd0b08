"""Mixing sources into one training order with weights that change over time.

Every source has a weight schedule over training time 0 to 1. Its integral
says how many of the mix's words come from the source; inverting the running
integral says when each of them is due. Documents of a source stand in a fixed
pseudo-random order, each takes the time at which its first word is due, and
the mix is all of them in order of time.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .tables import free_name

Schedule = list[tuple[float, float]]  # (time, weight), straight lines between; first time 0, last 1
BUCKET_BITS = 12


def count_words(text: Column) -> Column:
    """Runs of anything but ASCII blanks; null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def integral(schedule: Schedule) -> np.ndarray:
    """Running integral of a schedule at each of its times."""
    times, weights = np.array(schedule, float).T
    return np.concatenate(([0.0], np.cumsum(np.diff(times) * (weights[1:] + weights[:-1]) / 2)))


def due_at(schedule: Schedule, share: np.ndarray) -> np.ndarray:
    """Time by which a schedule has asked for `share` (0 to 1) of its total."""
    times, weights = np.array(schedule, float).T
    done = integral(schedule)
    wanted = share * done[-1]
    part = np.clip(np.searchsorted(done, wanted, "right") - 1, 0, len(times) - 2)
    rest, first = wanted - done[part], weights[part]
    slope = (weights[part + 1] - first) / (times[part + 1] - times[part])
    # Root of first * t + slope / 2 * t**2 = rest, in the form that is stable for a slope near 0.
    below = first + np.sqrt(np.maximum(first**2 + 2 * slope * rest, 0))
    return np.clip(times[part] + np.divide(2 * rest, below, out=np.zeros_like(rest), where=below > 0), 0, 1)


def targets(sizes: dict, schedules: dict, share: float, most: float) -> dict:
    """Words wanted of each source: `share` of all words by integrated weight, none over `most` times its size.

    What a capped source cannot give goes to the others by weight.
    """
    weights = {s: integral(schedules[s])[-1] for s in sizes}
    left, out, free = share * sum(sizes.values()), {}, set(sizes)
    while free:
        total = sum(weights[s] for s in free)
        wanted = {s: left * weights[s] / total if total else 0.0 for s in free}
        full = [s for s in free if wanted[s] > most * sizes[s]]
        if not full:
            return out | wanted
        for s in full:
            out[s] = most * sizes[s]
            left -= out[s]
            free.discard(s)
    return out


def mix(docs: DataFrame, schedules_for, size: Column, share: float = 1.5, most: float = 2.0) -> DataFrame:
    """`docs` (doc_id, source and any others) with size, source_size, target, taken and positions.

    `schedules_for` maps the sorted list of sources (code points, null last) to
    a schedule each. A source's documents are read in a fixed order, again from
    the start if its target exceeds its size; the last one is cut where the
    target is met. `taken` counts the words read of a document, `positions` has
    the time of each reading. Empty documents are never read. Repeated rows
    count each. Existing columns of these names are replaced.

    Running sums go over hash buckets first, so a source of any size is dealt
    to many tasks. Only one row per source passes through the driver.
    """
    names = ("size", "source_size", "target", "taken", "positions")
    docs = docs.drop(*names).withColumn("size", size)
    number, order, bucket, before = (free_name(docs, n) for n in ("source_number", "order", "bucket", "before"))
    sizes = {r.source: r.words for r in docs.groupBy("source").agg(F.sum("size").alias("words")).collect()}
    sources = sorted(sizes, key=lambda s: (s is None, s or ""))
    schedules = schedules_for(sources)
    wanted = targets(sizes, schedules, share, most)
    spark = docs.sparkSession
    known = spark.createDataFrame(
        [(s, n, sizes[s], float(wanted[s])) for n, s in enumerate(sources)],
        f"`{number}_source` string, `{number}` int, source_size bigint, target double",
    )
    rows = docs.join(F.broadcast(known), docs["source"].eqNullSafe(known[f"{number}_source"])).drop(f"{number}_source")
    rows = rows.withColumn(order, F.xxhash64("doc_id", "size")).withColumn(bucket, F.shiftrightunsigned(order, 64 - BUCKET_BITS))

    sums = rows.groupBy(number, bucket).agg(F.sum("size").alias(before))
    earlier = Window.partitionBy(number).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.withColumn(before, F.coalesce(F.sum(before).over(earlier), F.lit(0)))
    within = Window.partitionBy(number, bucket).orderBy(order, "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    first = F.col(before) + F.coalesce(F.sum("size").over(within), F.lit(0))
    rows = rows.join(starts, [number, bucket]).withColumn(before, first)

    lines = [schedules[s] for s in sources]

    @F.pandas_udf("double")
    def time_due(source: pd.Series, part: pd.Series) -> pd.Series:
        out = np.zeros(len(source))
        for n in source.unique():
            own = (source == n).to_numpy()
            out[own] = due_at(lines[n], part[own].to_numpy(float))
        return pd.Series(out)

    end = F.floor("target").cast("bigint")
    reading = [F.col(before) + F.lit(n) * F.col("source_size") for n in range(int(np.ceil(most)))]
    taken = [F.greatest(F.lit(0), F.least("size", end - r)) for r in reading]
    times = [F.when(t > 0, time_due(number, r / F.col("target"))) for r, t in zip(reading, taken)]
    rows = rows.withColumn("taken", sum(taken[1:], taken[0])).withColumn("positions", F.array_compact(F.array(*times)))
    return rows.drop(number, order, bucket, before)


def in_training_order(mixed: DataFrame) -> DataFrame:
    """One row per reading of a document with its `position`, range-sorted by it; a column of that name is replaced."""
    rows = mixed.withColumn("position", F.explode("positions")).drop("positions")
    return rows.repartitionByRange("position").sortWithinPartitions("position")
