"""Replica building: full load plus row changes, with or without transaction cuts."""

from __future__ import annotations

import re
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.expr import micros_between, mean_seconds_3, seconds_3, ts_literal
from ..operators import cdc
from ..sources.specs import SPECS
from .kpis import _as_datetime

ACCOUNT_COLUMNS = SPECS["accounts"].columns
ORDER_COLUMNS = [f.name for f in SPECS["order_changes"].schema["after"].dataType.fields]


def empty_orders(spark) -> DataFrame:
    return spark.createDataFrame([], SPECS["order_changes"].schema["after"].dataType)


def matching_tables(names, include: str = "%") -> list[str]:
    """Table names matching a SQL LIKE pattern (`%` any run, `_` one character), in order."""
    pattern = "^" + "".join(".*" if c == "%" else "." if c == "_" else re.escape(c) for c in include) + "$"
    return [n for n in names if re.match(pattern, n)]


def full_load(
    sources: dict[str, DataFrame], target_root: str, include: str = "%", prep_mode: str = "drop"
) -> dict[str, str]:
    """Copy every source table whose name matches `include` under `target_root/<name>`.

    prep_mode "drop" replaces the target table (schema included); "truncate"
    replaces its rows but keeps the target's existing columns and types;
    "none" appends to whatever is there. Returns the path written per table.
    """
    written = {}
    for name in matching_tables(list(sources), include):
        df, path = sources[name], f"{target_root}/{name}"
        if prep_mode == "drop":
            df.write.mode("overwrite").parquet(path)
        elif prep_mode == "truncate":
            existing = df.sparkSession.read.parquet(path).schema
            df.select(*[F.col(f.name).cast(f.dataType) for f in existing]).write.mode("overwrite").parquet(path)
        elif prep_mode == "none":
            df.write.mode("append").parquet(path)
        else:
            raise ValueError(f"unknown prep_mode {prep_mode!r}")
        written[name] = path
    return written


def replicate_accounts(accounts: DataFrame, account_changes: DataFrame, start_seq: int) -> DataFrame:
    """The accounts snapshot brought current with every change after the load start."""
    applied = cdc.apply_changes(accounts, cdc.after_load(account_changes, start_seq), "account_id")
    return applied.select(*ACCOUNT_COLUMNS)


def replicate_orders(order_changes: DataFrame) -> DataFrame:
    """The orders ledger, empty at load start, built from its whole change log."""
    start = empty_orders(order_changes.sparkSession)
    return cdc.apply_changes(start, order_changes, "id").select(*ORDER_COLUMNS)


def atomic_replicas(
    accounts: DataFrame,
    account_changes: DataFrame,
    order_changes: DataFrame,
    start_seq: int,
    up_to_seq: int | None = None,
) -> tuple[DataFrame, DataFrame]:
    """(accounts, orders) replicas with whole source transactions only, from one cut.

    Changes after `start_seq` (and up to `up_to_seq`) count; everything from
    the first incomplete transaction on is held back, in both tables alike.
    Both results carry `last_seq`.
    """
    acc = cdc.after_load(account_changes, start_seq)
    orders = cdc.after_load(order_changes, start_seq)
    if up_to_seq is not None:
        acc = acc.where(F.col("seq") <= F.lit(up_to_seq))
        orders = orders.where(F.col("seq") <= F.lit(up_to_seq))
    cut = cdc.first_incomplete_seq(acc, orders)
    acc_rep = cdc.apply_changes(accounts, cdc.before_cut(acc, cut), "account_id")
    ord_rep = cdc.apply_changes(
        empty_orders(accounts.sparkSession), cdc.before_cut(orders, cut), "id"
    )
    return acc_rep, ord_rep


def replicate_atomic(
    accounts: DataFrame, account_changes: DataFrame, order_changes: DataFrame, start_seq: int
) -> DataFrame:
    """Both replicas in one table: table_name, row_key, customer_id, amount, status, last_seq."""
    acc, orders = atomic_replicas(accounts, account_changes, order_changes, start_seq)
    return cdc.replica_rows(acc, "accounts", "account_id", "balance").unionByName(
        cdc.replica_rows(orders, "orders", "id", "amount")
    )


def accounts_as_of(
    accounts: DataFrame,
    account_changes: DataFrame,
    order_changes: DataFrame,
    start_seq: int,
    up_to_seq: int,
) -> DataFrame:
    """The accounts replica as it stood at log position `up_to_seq` (whole transactions only)."""
    acc, _ = atomic_replicas(accounts, account_changes, order_changes, start_seq, up_to_seq)
    return acc.select(*ACCOUNT_COLUMNS)


def account_history(accounts: DataFrame, account_changes: DataFrame, start_seq: int, start_ts) -> DataFrame:
    """Every version that an account has had since the load, with the log positions and times between which it held.

    A version ends where the next change of its account begins; deletes and
    updates that change the key only end one. The changes of an account are put
    in order day by day and the days are then linked by their first changes, so
    an account with a large share of all changes is not sorted in one task.
    """
    loaded = accounts.select(
        F.col("account_id").alias("key"), F.lit(start_seq).cast("bigint").alias("seq"), ts_literal(_as_datetime(start_ts)).alias("commit_ts"),
        F.struct(*ACCOUNT_COLUMNS).alias("image"),
    )
    later = cdc.keyed_changes(cdc.after_load(account_changes, start_seq), "account_id", "commit_ts").dropDuplicates(["key", "seq"])
    changes = loaded.unionByName(later.select("key", "seq", "commit_ts", "image")).withColumn("day", F.to_date("commit_ts"))
    at = F.struct("seq", "commit_ts")
    in_day = changes.withColumn("next", F.lead(at).over(Window.partitionBy("key", "day").orderBy("seq")))
    days = changes.groupBy("key", "day").agg(F.min(at).alias("first"))
    days = days.select("key", "day", F.lead("first").over(Window.partitionBy("key").orderBy("first")).alias("next_day"))
    ended = F.coalesce("next", "next_day")
    return in_day.join(days, ["key", "day"]).where("image is not null").select(
        F.col("key").alias("account_id"),
        F.col("seq").alias("valid_from_seq"),
        ended["seq"].alias("valid_to_seq"),
        F.col("commit_ts").alias("valid_from_ts"),
        ended["commit_ts"].alias("valid_to_ts"),
        *(F.col(f"image.{c}").alias(c) for c in ACCOUNT_COLUMNS[1:]),
    )


def overdraft_periods(
    accounts: DataFrame, account_changes: DataFrame, order_changes: DataFrame, start_seq: int, start_ts, positions: int = 360_000_000_000_000
) -> DataFrame:
    """Every longest stretch of an account's balance below zero: where it began and ended, its lowest point and the order behind it.

    Balances come from the snapshot and then from each later change; a delete,
    or an update that moves the account to another key, ends a stretch. The
    order is the first posted one of the transaction that began it. Changes are
    put in order in blocks of `positions` log positions (an hour by default),
    which are then linked by one row each, so an account with a large share of
    all changes is not sorted in one task.
    """
    loaded = accounts.select(
        F.col("account_id").alias("key"), F.lit(start_seq).cast("bigint").alias("seq"), ts_literal(_as_datetime(start_ts)).alias("commit_ts"),
        F.lit(None).cast("bigint").alias("txn_id"), "balance",
    )
    later = cdc.keyed_changes(cdc.after_load(account_changes, start_seq), "account_id", "commit_ts").dropDuplicates(["key", "seq"])
    changes = loaded.unionByName(later.select("key", "seq", "commit_ts", "txn_id", F.col("image.balance").alias("balance")))
    changes = changes.withColumn("below", F.coalesce(F.col("balance") < 0, F.lit(False))).withColumn("block", F.floor(F.col("seq") / positions))

    in_block = Window.partitionBy("key", "block").orderBy("seq")
    rows = changes.withColumn("was_below", F.lag("below").over(in_block))
    begins = F.col("below") & ~F.col("was_below")  # null, not counted, for the first change of a block
    rows = rows.withColumn("begun", F.count_if(begins).over(in_block))

    # What each block must know of those before it: whether the last balance was below zero and how many stretches had begun.
    of_account = Window.partitionBy("key").orderBy("block")
    blocks = rows.groupBy("key", "block").agg(
        F.min_by("below", "seq").alias("first_below"), F.max_by("below", "seq").alias("last_below"), F.max("begun").alias("begun_inside")
    )
    blocks = blocks.withColumn("before", F.coalesce(F.lag("last_below").over(of_account), F.lit(False)))
    blocks = blocks.withColumn("begun_first", (F.col("first_below") & ~F.col("before")).cast("bigint"))
    total = F.sum(F.col("begun_first") + F.col("begun_inside")).over(of_account) - F.col("begun_inside")
    blocks = blocks.select("key", "block", "before", total.alias("begun_before"))

    linked = rows.join(blocks, ["key", "block"]).withColumn("was_below", F.coalesce("was_below", "before"))
    at = F.struct("seq", "commit_ts", "txn_id")
    stretches = linked.where("below or was_below").groupBy("key", (F.col("begun_before") + F.col("begun")).alias("stretch")).agg(
        F.min(F.when(F.col("below"), at)).alias("start"),
        F.min(F.when(~F.col("below"), at)).alias("end"),
        F.min(F.when(F.col("below"), F.col("balance"))).alias("lowest_balance"),
    )
    posted = txn_orders(order_changes, "txn_id").groupBy("txn_id").agg(F.min("id").alias("order_id"))
    return stretches.withColumn("txn_id", F.col("start.txn_id")).join(posted, "txn_id", "left").select(
        F.col("key").alias("account_id"),
        F.col("start.seq").alias("from_seq"),
        F.col("start.commit_ts").alias("from_ts"),
        F.col("end.seq").alias("to_seq"),
        F.col("end.commit_ts").alias("to_ts"),
        "lowest_balance",
        "order_id",
    )


def txn_orders(order_changes: DataFrame, *also: str) -> DataFrame:
    """Posted orders: inserts with status exactly 'TXN', each seq once, with the log columns in `also`."""
    return (
        order_changes.where((F.col("op") == "I") & (F.col("after.status") == "TXN"))
        .dropDuplicates(["seq"])
        .select("seq", *also, "after.*")
    )


def post_orders(accounts: DataFrame, orders: DataFrame) -> DataFrame:
    """Debit every account of each order's customer by the order amount (no overdraft check)."""
    per_customer = orders.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("debited_orders"), F.sum("amount").alias("total_debit")
    )
    return accounts.select("account_id", "customer_id", "balance").join(
        per_customer, "customer_id", "left"
    ).select(
        "account_id",
        "customer_id",
        F.coalesce("debited_orders", F.lit(0).cast("long")).alias("debited_orders"),
        F.coalesce("total_debit", F.lit(0)).cast("decimal(22,2)").alias("total_debit"),
        (F.col("balance") - F.coalesce("total_debit", F.lit(0))).cast("decimal(22,2)").alias("new_balance"),
    )


def verify_posting(orders: DataFrame, accounts: DataFrame) -> DataFrame:
    """Latest TXN order per customer beside each of that customer's account balances."""
    latest = (
        orders.where(F.col("status") == "TXN")
        .groupBy("customer_id")
        .agg(F.max_by(F.struct("id", "amount", "event_ts"), F.struct("event_ts", "id")).alias("o"))
    )
    return latest.join(accounts.select("customer_id", "account_id", "balance"), "customer_id", "left").select(
        "customer_id",
        F.col("o.id").alias("order_id"),
        F.col("o.amount").alias("order_amount"),
        F.col("o.event_ts").alias("order_event_ts"),
        "account_id",
        "balance",
    )


def live_order_lag(orders: DataFrame, as_of, n: int = 10) -> DataFrame:
    """The n highest-id LIVE orders with their age at poll time (not replication delay)."""
    at = ts_literal(_as_datetime(as_of))
    return (
        orders.where(F.col("status") == "LIVE")
        .orderBy(F.desc("id"))
        .limit(n)
        .select(
            "id",
            "status",
            F.col("event_ts").alias("source_commit_ts"),
            at.alias("target_seen_ts"),
            seconds_3(micros_between("event_ts", at)).alias("lag_sec"),
        )
    )


def age_summary(rows: DataFrame, as_of, count_name: str) -> DataFrame:
    """One row: count, mean and maximum age at poll time in seconds (3 places)."""
    at = ts_literal(_as_datetime(as_of))
    m = micros_between("event_ts", at)
    return rows.agg(
        F.count(F.lit(1)).alias(count_name),
        F.sum(m).alias("_sum"),
        F.max(m).alias("_max"),
    ).select(
        count_name,
        mean_seconds_3("_sum", count_name).alias("avg_lag_sec"),
        seconds_3("_max").alias("max_lag_sec"),
    )


def live_order_lag_summary(orders: DataFrame, as_of, lookback_sec: int = 60) -> DataFrame:
    """Count, mean and maximum age of LIVE orders newer than `as_of - lookback_sec`."""
    at = _as_datetime(as_of)
    recent = orders.where(
        (F.col("status") == "LIVE")
        & (F.col("event_ts") > ts_literal(at - timedelta(seconds=lookback_sec)))
    )
    return age_summary(recent, as_of, "live_rows")
