"""Per-batch monitoring of replication and stored KPIs kept equal to a full re-query."""

from __future__ import annotations

import os
from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.expr import day, micros_between, round_ratio, seconds_3
from ..plans import kpis


def start_lag_monitor(
    changes: DataFrame,
    facts: Callable[[], list[DataFrame]],
    clock: Callable[[], str | datetime],
    out: str,
    checkpoint: str,
    available_now: bool = True,
):
    """After every micro-batch of changes, append lag per replicated table and fact freshness.

    `changes` is a stream of (table_name, seq, commit_ts, apply_ts). Rows go to
    `<out>/batch_id=<id>`: one per replicated table seen in the batch (changes,
    newest commit, mean and worst commit-to-apply lag; a change delivered twice
    counts once) and one per fact table (freshness). After each batch, `facts`
    opens the events, transactions and payments anew and `clock` tells the time
    to measure at, so a source that stalls grows stale.
    """

    def sink(batch: DataFrame, batch_id: int) -> None:
        lag = micros_between("commit_ts", "apply_ts")
        per_table = batch.dropDuplicates(["table_name", "seq"]).groupBy("table_name").agg(
            F.count(F.lit(1)).alias("rows"),
            F.max("commit_ts").alias("latest_ts"),
            F.sum(lag).alias("_s"),
            F.count(lag).alias("_n"),
            F.max(lag).alias("_m"),
        ).select(
            "table_name",
            F.lit("changes").alias("kind"),
            "rows",
            "latest_ts",
            round_ratio("_s", F.col("_n") * F.lit(1_000_000), 3).alias("avg_lag_sec"),
            seconds_3("_m").alias("max_lag_sec"),
            F.lit(None).cast("long").alias("freshness_sec"),
        )
        fresh = kpis.freshness(*facts(), clock()).select(
            "table_name",
            F.lit("facts").alias("kind"),
            F.lit(None).cast("long").alias("rows"),
            F.col("latest_event_ts").alias("latest_ts"),
            F.lit(None).cast("double").alias("avg_lag_sec"),
            F.lit(None).cast("double").alias("max_lag_sec"),
            "freshness_sec",
        )
        per_table.unionByName(fresh).withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode(
            "overwrite"
        ).parquet(os.path.join(out, f"batch_id={batch_id:012d}"))

    writer = changes.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


MONITOR_COLUMNS = [
    "batch_id", "table_name", "kind", "rows", "latest_ts", "avg_lag_sec", "max_lag_sec", "freshness_sec",
]


def daily_event_kpis(events: DataFrame) -> DataFrame:
    """Daily active users, conversion and funnel sessions, one row per event date."""
    return (
        kpis.conversion_rate(events)
        .join(kpis.daily_active_users(events), "metric_date", "left")
        .join(kpis.funnel_daily(events), "metric_date", "left")
        .select(
            "metric_date", "daily_active_users", "login_users", "converted_users", "conversion_rate_pct",
            *[c for _, c in kpis.FUNNEL_COLUMNS],
        )
    )


def as_insert_changes(events: DataFrame) -> DataFrame:
    """An insert-only event feed as row changes: each event an insert at seq = event_id."""
    return events.select(
        F.col("event_id").alias("seq"),
        F.lit("I").alias("op"),
        F.lit(None).cast(events.schema.simpleString()).alias("before"),
        F.struct(*events.columns).alias("after"),
    )


def _keyed_event_changes(changes: DataFrame) -> DataFrame:
    """Change rows as keyed fact rows: event_id, seq, deleted, event_date and the event columns.

    A delete (or the old key of a key-changing update) is a row with
    `deleted` set, dated by its before image, so that date is recomputed too.
    """
    image_cols = [f.name for f in changes.schema["after"].dataType.fields]
    op = F.col("op")
    live = changes.where(op != "D").select(
        F.col("seq"), F.lit(False).alias("deleted"), *[F.col(f"after.{c}").alias(c) for c in image_cols]
    )
    gone = changes.where(
        (op == "D") | ((op == "U") & (F.col("before.event_id") != F.col("after.event_id")))
    ).select(F.col("seq"), F.lit(True).alias("deleted"), *[F.col(f"before.{c}").alias(c) for c in image_cols])
    moved_date = changes.where(
        (op == "U") & (F.col("before.event_id") == F.col("after.event_id"))
        & (F.to_date("before.event_ts") != F.to_date("after.event_ts"))
    ).select(F.col("seq"), F.lit(True).alias("deleted"), *[F.col(f"before.{c}").alias(c) for c in image_cols])
    return (
        live.unionByName(gone)
        .unionByName(moved_date)
        .where(F.col("event_id").isNotNull())
        .withColumn("event_date", day("event_ts"))
    )


def start_kpi_refresh(
    spark: SparkSession, changes: DataFrame, out: str, checkpoint: str, available_now: bool = True
):
    """Keep daily event KPIs under `out` equal to a full re-query as events change.

    `changes` is a stream of (seq, op, before, after) with event-row images;
    an insert-only feed can be wrapped by `as_insert_changes`. Nothing is
    ever rewritten in place:

    * each micro-batch appends its keyed changes to `facts_log`, partitioned
      by event date (a folder per batch, so a replay overwrites itself);
    * the dates it touched (by before and after images, so an update that
      moves an event to another day touches both) are recomputed from their
      log partitions alone, each (event_id, date) taking its highest-seq row;
    * one row per touched date is appended to `kpi_log`, marked deleted when
      the date has no events left.

    `read_daily_event_kpis` takes the newest row per date and drops deleted
    dates, so late rows, updates and deletes all end equal to a re-query.
    """
    facts_dir = os.path.join(out, "facts_log")
    kpi_dir = os.path.join(out, "kpi_log")

    def sink(batch: DataFrame, batch_id: int) -> None:
        spark_ = batch.sparkSession
        version = f"batch_id={batch_id:012d}"
        keyed = _keyed_event_changes(batch)
        keyed.write.mode("overwrite").partitionBy("event_date").parquet(os.path.join(facts_dir, version))
        landed = spark_.read.schema(keyed.schema).parquet(os.path.join(facts_dir, version))
        if landed.isEmpty():
            return
        touched = landed.select("event_date").distinct()
        # A semi-join on the partition column: dynamic partition pruning reads only touched dates.
        history = spark_.read.parquet(facts_dir).join(touched, "event_date", "left_semi")
        # Per event and date the newest row decides: an event moved to another day
        # leaves a deleted row at its old date with the same seq as its new row.
        value_cols = [c for c in history.columns if c not in ("batch_id", "event_id", "event_date")]
        current = (
            history.groupBy("event_id", "event_date")
            .agg(F.max_by(F.struct(*value_cols), "seq").alias("r"))
            .select("event_id", "event_date", "r.*")
            .where(~F.col("deleted"))
        )
        kpis_now = daily_event_kpis(current)
        rows = touched.withColumnRenamed("event_date", "metric_date").join(kpis_now, "metric_date", "left")
        rows.withColumn("deleted", F.col("login_users").isNull()).withColumn(
            "batch_id", F.lit(batch_id).cast("long")
        ).write.mode("overwrite").parquet(os.path.join(kpi_dir, version))

    writer = changes.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_daily_event_kpis(spark: SparkSession, out: str) -> DataFrame:
    """The stored daily event KPIs: the newest row per date, dates without events dropped."""
    cols = [
        "metric_date", "daily_active_users", "login_users", "converted_users", "conversion_rate_pct",
        *[c for _, c in kpis.FUNNEL_COLUMNS],
    ]
    log = spark.read.parquet(os.path.join(out, "kpi_log"))
    newest = log.groupBy("metric_date").agg(
        F.max_by(F.struct(*[c for c in cols if c != "metric_date"], "deleted"), "batch_id").alias("r")
    )
    return newest.where(~F.col("r.deleted")).select("metric_date", *[F.col(f"r.{c}").alias(c) for c in cols[1:]])
