"""Daily KPIs of all three facts, kept current by what each change adds and takes back.

The facts start as they were read once; from then on a change log tells what
happened to them. For every fact row the ledger knows what it counts for: its
day, its amount, its success, its active user. A change takes back what the row
counted for so far and adds what it counts for now, so a batch costs what it
changes and not what the facts hold. Changes may come in any order and more
than once: the highest log position of a row decides.

Distinct users cannot be added up, so the active events of each user and day
are counted; a user enters the day's number with the first and leaves with the
last of them.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.expr import ACTIVE_EVENT_TYPES, clean_event_type, clean_status, pct
from ..sources import files
from ..sources.ledger import Ledger

KEYS_A_PLACE = 10_000_000
COUNTERS = ["users", "transactions", "value", "attempts", "successes", "events"]
COUNTS = "day date, amount decimal(12,2), success boolean, user bigint"
# Key, amount, success and active user of each fact.
FACTS = {
    "txn": ("transaction_id", lambda c: c("amount"), None, None),
    "payment": ("payment_id", None, lambda c: clean_status(c("payment_status")) == "SUCCESS", None),
    "event": ("event_id", None, None, lambda c: F.when(clean_event_type(c("event_type")).isin(*ACTIVE_EVENT_TYPES), c("customer_id"))),
}


def _counts(fact: str, image: str | None) -> Column:
    """What a fact row counts for; `image` is the struct that holds it, or None for the row itself."""
    _, amount, success, user = FACTS[fact]

    def column(name: str) -> Column:
        return F.col(f"{image}.{name}" if image else name)

    parts = {"amount": (amount, "decimal(12,2)"), "success": (success, "boolean"), "user": (user, "bigint")}
    values = [(f(column) if f else F.lit(None)).cast(kind).alias(name) for name, (f, kind) in parts.items()]
    return F.struct(F.to_date(column("event_ts")).alias("day"), *values)


def _newest(rows: DataFrame) -> DataFrame:
    """One row per fact row: the one with the highest log position."""
    columns = [c for c in rows.columns if c not in ("fact", "key", "place")]
    return rows.groupBy("place", "fact", "key").agg(F.max_by(F.struct(*columns), "seq").alias("r")).select("fact", "key", "r.*", "place")


def _placed(rows: DataFrame) -> DataFrame:
    return rows.withColumn("place", F.concat_ws("-", "fact", F.floor(F.col("key") / KEYS_A_PLACE)))


def rows_at_start(txns: DataFrame, payments: DataFrame, events: DataFrame) -> DataFrame:
    """The facts as first read: fact, key, seq (before every change), counts, place."""
    out = None
    for fact, table in (("txn", txns), ("payment", payments), ("event", events)):
        part = table.select(F.lit(fact).alias("fact"), F.col(FACTS[fact][0]).alias("key"), F.lit(-1).cast("bigint").alias("seq"), _counts(fact, None).alias("counts"))
        out = part if out is None else out.unionByName(part)
    return _newest(_placed(out.where("key is not null")))


def rows_changed(changes: DataFrame) -> DataFrame:
    """The rows that a change log leaves, in the same form; removed rows count for nothing."""
    out = None
    for fact, (key, *_) in FACTS.items():
        before, after = F.col(f"{fact}_before.{key}"), F.col(f"{fact}_after.{key}")
        gone = F.lit(None).cast(f"struct<{COUNTS.replace(' ', ':').replace(',:', ',')}>")
        now = F.struct(after.alias("key"), _counts(fact, f"{fact}_after").alias("counts"))
        left = F.struct(before.alias("key"), gone.alias("counts"))
        moved = (F.col("op") == "U") & (before != after)
        rows = F.when(F.col("op") == "D", F.array(left)).when(moved, F.array(now, left)).otherwise(F.array(now))
        part = changes.select(F.lit(fact).alias("fact"), "seq", F.inline(rows)).where("key is not null")
        out = part if out is None else out.unionByName(part)
    return _newest(_placed(out.select("fact", "key", "seq", "counts")))


class DailyKpis:
    """The stored state under `out`: fact rows, active users per day, and the daily totals as versions."""

    def __init__(self, spark: SparkSession, out: str):
        self.spark, self.moves, self.totals = spark, os.path.join(out, "moves"), os.path.join(out, "totals")
        self.rows = Ledger(spark, os.path.join(out, "rows"), f"fact string, key bigint, seq bigint, counts struct<{COUNTS}>", _newest)
        self.users = Ledger(spark, os.path.join(out, "users"), "user bigint, n bigint", lambda r: r.groupBy("place", "user").agg(F.sum("n").alias("n")))

    def start(self, txns: DataFrame, payments: DataFrame, events: DataFrame) -> None:
        """Take the facts as they are; does nothing if that was done before."""
        if files.latest_version(self.spark, self.totals) is None:
            self._apply(rows_at_start(txns, payments, events), f"{0:012d}")

    def apply_batch(self, changes: DataFrame, batch_id: int) -> None:
        self._apply(rows_changed(changes), f"{batch_id + 1:012d}")

    def _stored(self, rows: DataFrame, name: str) -> DataFrame:
        path = os.path.join(self.moves, name)
        rows.write.mode("overwrite").parquet(path)
        return self.spark.read.schema(rows.schema).parquet(path)

    def _apply(self, rows: DataFrame, version: str) -> None:
        rows = self._stored(rows, f"{version}-rows")
        places = [r.place for r in rows.select("place").distinct().collect()]
        if not places:
            return
        key = ["place", "fact", "key"]
        known = self.rows.rows(places, version).join(rows.select(*key), key, "left_semi")
        known = _newest(known).select(*key, F.col("seq").alias("old_seq"), F.col("counts").alias("old"))
        newer = F.col("old_seq").isNull() | (F.col("seq") > F.col("old_seq"))
        moves = self._stored(rows.join(known, key, "left").where(newer).drop("old_seq"), f"{version}-moves")
        self.rows.add(moves.drop("old"), places, version)

        sides = F.array(F.struct(F.lit(1).alias("sign"), F.col("counts").alias("c")), F.struct(F.lit(-1).alias("sign"), F.col("old").alias("c")))
        signed = moves.select("fact", F.inline(sides)).where("c.day is not null").select("fact", "sign", "c.*")

        def total(fact: str, value: Column = F.lit(1)) -> Column:
            return F.coalesce(F.sum(F.when(F.col("fact") == fact, F.col("sign") * value)), F.lit(0))

        totals = signed.groupBy("day").agg(
            F.lit(0).alias("users"), total("txn").alias("transactions"), total("txn", F.col("amount")).alias("value"), total("payment").alias("attempts"),
            total("payment", F.col("success").cast("int")).alias("successes"), total("event").alias("events"),
        )
        totals = totals.unionByName(self._user_moves(signed, version), allowMissingColumns=True)
        last = files.latest_version(self.spark, self.totals, before=version)
        if last is not None:
            totals = totals.unionByName(files.read_version(self.spark, self.totals, last))
        kinds = {c: "decimal(22,2)" if c == "value" else "bigint" for c in COUNTERS}
        summed = totals.groupBy("day").agg(*(F.coalesce(F.sum(c), F.lit(0)).cast(kind).alias(c) for c, kind in kinds.items()))
        files.publish_version(summed.where("transactions <> 0 or attempts <> 0 or events <> 0"), self.totals, version)

    def _user_moves(self, signed: DataFrame, version: str) -> DataFrame:
        """(day, users): how many active users each day wins or loses."""
        changed = signed.where("user is not null").groupBy(F.col("day").cast("string").alias("place"), "user").agg(F.sum("sign").alias("n"))
        changed = self._stored(changed.where("n <> 0"), f"{version}-users")
        days = [r.place for r in changed.select("place").distinct().collect()]
        known = self.users.rows(days, version).join(changed.select("place", "user"), ["place", "user"], "left_semi")
        known = known.groupBy("place", "user").agg(F.sum("n").alias("had"))
        self.users.add(changed, days, version)
        had = F.coalesce("had", F.lit(0))
        entered = F.when((had == 0) & (F.col("n") > 0), 1).when((had > 0) & (had + F.col("n") == 0), -1).otherwise(0)
        moved = changed.join(known, ["place", "user"], "left").select(F.col("place").cast("date").alias("day"), entered.alias("users"))
        return moved.groupBy("day").agg(F.sum("users").alias("users"))

    def result(self) -> DataFrame:
        """One row per day that has rows in any fact; numbers without rows behind them are null."""
        rows = files.read_published(self.spark, self.totals)

        def if_any(count: str, value: str | Column, name: str) -> Column:
            return F.when(F.col(count) > 0, F.col(value) if isinstance(value, str) else value).alias(name)

        return rows.select(
            F.col("day").alias("metric_date"),
            if_any("users", "users", "daily_active_users"),
            if_any("transactions", "transactions", "transaction_count"),
            if_any("transactions", "value", "gross_transaction_value"),
            if_any("attempts", "attempts", "payment_attempts"),
            if_any("attempts", "successes", "successful_payments"),
            if_any("attempts", pct("successes", "attempts"), "payment_success_rate_pct"),
        )


def start_daily_kpis(
    spark: SparkSession, facts: tuple[DataFrame, DataFrame, DataFrame], changes: DataFrame, out: str, checkpoint: str, available_now: bool = True
):
    """Keep the KPIs under `out` current from a stream of fact changes; returns (query, state).

    `facts` are the transactions, payments and events that the log starts from.
    Restarting with the same folders resumes where the stream stopped.
    """
    state = DailyKpis(spark, out)
    state.start(*facts)
    writer = changes.writeStream.foreachBatch(state.apply_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start(), state
