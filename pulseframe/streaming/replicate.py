"""Continuous replication: both change logs read as streams, applied in whole transactions.

Each micro-batch (through `foreachBatch`) moves the replica from its last
published version to a new one:

1. new change rows, without those that earlier batches already brought, join
   the rows still pending;
2. per transaction, distinct rows are counted against txn_size; the cut is
   the smallest seq of any incomplete transaction;
3. pending rows before the cut are reduced to one row per changed key (the
   highest seq wins; deleted keys stay as tombstones, so an older change that
   arrives late cannot revive them) and written as the batch's delta;
4. rows of transactions not wholly applied stay pending, so a transaction
   split across batches waits for the rest;
5. the pending rows and the cut are written as version `batch_id` and only
   then published; readers combine the newest base with the deltas after it.

Replaying a batch recomputes the same version from the same inputs, so
replays are harmless, and a restart resumes from the checkpoint. Every
batch's new rows are also kept in a change history; if a late transaction
ever moves the cut back behind what was published, the replica is rebuilt
from the snapshot and that history, so the published result always equals a
batch apply of everything read so far.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..sources import files
from ..sources.ledger import Ledger
from ..sources.specs import ACCOUNT_IMAGE, ORDER_IMAGE, change_log_schema

# Each replicated table keeps its row images, with their types, in a column of its own.
IMAGES = {"accounts": ("account_image", ACCOUNT_IMAGE), "orders": ("order_image", ORDER_IMAGE)}
IMAGE_COLUMNS = [column for column, _ in IMAGES.values()]
ENVELOPE_COLUMNS = [
    "table_name", "seq", "op", "txn_id", "txn_size", "commit_ts",
    "before_key", "after_key", "customer_id", "amount", "status", *IMAGE_COLUMNS,
]
REPLICA_COLUMNS = [
    "table_name", "row_key", "last_seq", "deleted", "customer_id", "amount", "status", *IMAGE_COLUMNS,
]


def _images(table_name: str, image: F.Column) -> list[F.Column]:
    """The image columns of a row of `table_name`: its own holds `image`, the others are null."""
    return [(image if name == table_name else F.lit(None)).cast(schema).alias(column) for name, (column, schema) in IMAGES.items()]


def change_envelope(changes: DataFrame, table_name: str, key: str, amount: str) -> DataFrame:
    """Project a table's change log onto the shared envelope."""
    return changes.select(
        F.lit(table_name).alias("table_name"),
        "seq",
        "op",
        "txn_id",
        "txn_size",
        "commit_ts",
        F.col(f"before.{key}").alias("before_key"),
        F.col(f"after.{key}").alias("after_key"),
        F.col("after.customer_id").alias("customer_id"),
        F.col(f"after.{amount}").cast("decimal(12,2)").alias("amount"),
        F.col("after.status").alias("status"),
        *_images(table_name, F.col("after")),
    )


def snapshot_replica(accounts: DataFrame) -> DataFrame:
    """The full-load snapshot in replica form (no deciding change yet)."""
    return accounts.select(
        F.lit("accounts").alias("table_name"),
        F.col("account_id").alias("row_key"),
        F.lit(None).cast("long").alias("last_seq"),
        F.lit(False).alias("deleted"),
        "customer_id",
        F.col("balance").cast("decimal(12,2)").alias("amount"),
        "status",
        *_images("accounts", F.struct(*(f.name for f in ACCOUNT_IMAGE))),
    )


def _keyed(changes: DataFrame) -> DataFrame:
    """Envelope rows as replica rows keyed by the row they decide."""
    op = F.col("op")
    main = changes.select(
        "table_name",
        F.when(op == "D", F.col("before_key")).otherwise(F.col("after_key")).alias("row_key"),
        F.col("seq").alias("last_seq"),
        (op == "D").alias("deleted"),
        F.when(op != "D", F.col("customer_id")).alias("customer_id"),
        F.when(op != "D", F.col("amount")).alias("amount"),
        F.when(op != "D", F.col("status")).alias("status"),
        *(F.when(op != "D", F.col(c)).alias(c) for c in IMAGE_COLUMNS),
    )
    moved = changes.where(
        (op == "U") & F.col("before_key").isNotNull() & (F.col("before_key") != F.col("after_key"))
    ).select(
        "table_name",
        F.col("before_key").alias("row_key"),
        F.col("seq").alias("last_seq"),
        F.lit(True).alias("deleted"),
        F.lit(None).cast("long").alias("customer_id"),
        F.lit(None).cast("decimal(12,2)").alias("amount"),
        F.lit(None).cast("string").alias("status"),
        *_images("", F.lit(None)),
    )
    return main.unionByName(moved).where(F.col("row_key").isNotNull())


def merge_replica(replica: DataFrame, changes: DataFrame) -> DataFrame:
    """Per (table, key) the row with the highest seq wins; snapshot rows rank lowest."""
    rows = replica.select(*REPLICA_COLUMNS).unionByName(_keyed(changes))
    winner = F.max_by(F.struct(*REPLICA_COLUMNS[2:]), F.coalesce("last_seq", F.lit(-1).cast("long")))
    return rows.groupBy("table_name", "row_key").agg(winner.alias("w")).select(
        "table_name", "row_key", "w.*"
    )


def transaction_cut(rows: DataFrame) -> int | None:
    """Smallest seq of any transaction with fewer distinct rows than txn_size, or None."""
    per_txn = rows.groupBy("txn_id").agg(
        F.count_distinct("seq").alias("n"), F.max("txn_size").alias("size"), F.min("seq").alias("first")
    )
    return per_txn.where(F.col("n") < F.col("size")).agg(F.min("first")).first()[0]


def _before(df: DataFrame, cut: int | None) -> DataFrame:
    return df if cut is None else df.where(F.col("seq") < F.lit(cut))


def _pending_after(rows: DataFrame, cut: int | None) -> DataFrame:
    """Rows of every transaction not wholly before the cut, flagged `applied` if before it."""
    if cut is None:
        return rows.limit(0)
    open_txns = rows.groupBy("txn_id").agg(F.max("seq").alias("last")).where(F.col("last") >= F.lit(cut))
    return rows.join(open_txns.select("txn_id"), "txn_id", "left_semi").withColumn(
        "applied", F.col("seq") < F.lit(cut)
    )


class ReplicaStream:
    """Replication state under `out`, versioned by batch id.

    * `state/base`: full replica versions (written at the first batch's
      compaction, after a rebuild, and every `compact_every` batches);
    * `state/delta/after=<base>/batch_id=<id>`: only the keys a batch changed
      since that base, with tombstones for removed rows;
    * `state/pending`: change rows not yet applied, per version;
    * `state/meta`: cut, highest applied seq, base version and deltas since it.

    The current replica is the base plus the deltas after it, reduced per key
    by the highest seq, so a batch writes what it changed, not the replica.
    """

    def __init__(self, spark: SparkSession, accounts: DataFrame, out: str, compact_every: int = 20):
        self.spark = spark
        self.accounts = accounts
        self.out = out
        self.compact_every = compact_every
        self.base_dir = os.path.join(out, "state", "base")
        self.delta_dir = os.path.join(out, "state", "delta")
        self.pending_dir = os.path.join(out, "state", "pending")
        self.meta_dir = os.path.join(out, "state", "meta")
        self.landed_dir = os.path.join(out, "landed")
        self.tables_dir = os.path.join(out, "tables")
        envelope = change_envelope(spark.createDataFrame([], change_log_schema(ACCOUNT_IMAGE)), "accounts", "account_id", "balance")
        self.history = Ledger(spark, os.path.join(out, "history"), envelope.schema)  # by commit date

    def _deltas(self, base: str | None) -> str:
        return os.path.join(self.delta_dir, f"after={base or 'snapshot'}")

    def _replica(self, base: str | None, deltas_after_base: int, version: str) -> DataFrame:
        """Base replica plus the deltas written after it up to `version`, reduced per key."""
        rows = (
            snapshot_replica(self.accounts)
            if base is None
            else files.read_version(self.spark, self.base_dir, base)
        ).select(*REPLICA_COLUMNS)
        if deltas_after_base == 0:
            return rows
        deltas = self.spark.read.parquet(self._deltas(base)).where(F.col("batch_id").cast("long") <= F.lit(int(version)))
        rows = rows.unionByName(deltas.select(*REPLICA_COLUMNS))
        winner = F.max_by(F.struct(*REPLICA_COLUMNS[2:]), F.coalesce("last_seq", F.lit(-1).cast("long")))
        return rows.groupBy("table_name", "row_key").agg(winner.alias("w")).select(
            "table_name", "row_key", "w.*"
        )

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        spark = self.spark
        version = f"{batch_id:012d}"
        new = batch.select(*ENVELOPE_COLUMNS).dropDuplicates(["seq"])
        new = new.withColumn("place", F.coalesce(F.to_date("commit_ts").cast("string"), F.lit("undated"))).persist()
        # Copies of a row share its commit time, so only the same dates can hold them.
        dates = [r.place for r in new.select("place").distinct().collect()]
        known = self.history.rows(dates, version)
        landed = os.path.join(self.landed_dir, f"batch_id={version}")
        count = files.write_counted(new.join(known.select("seq"), "seq", "left_anti").select(*ENVELOPE_COLUMNS, "place"), landed)
        new.unpersist()
        if count == 0:
            return  # nothing new: the published version stays current
        new = spark.read.parquet(landed).select(*ENVELOPE_COLUMNS, "place")
        self.history.add(new, dates, version)
        new = new.drop("place")
        prev = files.latest_version(spark, self.meta_dir, before=version)

        if prev is None:
            pending = new.limit(0).withColumn("applied", F.lit(False))
            prev_applied, base, deltas = None, None, 0
        else:
            pending = files.read_version(spark, self.pending_dir, prev)
            meta = files.read_version(spark, self.meta_dir, prev).first()
            prev_applied, base, deltas = meta["max_applied"], meta["base"], meta["deltas"]

        # The working set feeds the cut, the changes to apply and the next pending rows: keep it.
        work = (
            pending.unionByName(new.withColumn("applied", F.lit(False)))
            .groupBy("seq")
            .agg(F.max_by(F.struct(*ENVELOPE_COLUMNS, "applied"), "applied").alias("r"))
            .select("r.*")
            .persist()
        )
        cut = transaction_cut(work)
        if cut is not None and prev_applied is not None and cut <= prev_applied:
            # A late transaction moved the cut behind changes already published:
            # rebuild from the snapshot and the whole history, as a new base.
            places = [n.removeprefix("place=") for n in files.names_in(spark, self.history.path) if n.startswith("place=")]
            history = self.history.rows(places, f"{batch_id + 1:012d}").select(*ENVELOPE_COLUMNS).dropDuplicates(["seq"])
            cut = transaction_cut(history)
            to_apply = _before(history, cut)
            rebuilt = merge_replica(snapshot_replica(self.accounts), to_apply)
            files.publish_version(rebuilt.select(*REPLICA_COLUMNS), self.base_dir, version)
            pending = _pending_after(history.withColumn("applied", F.lit(False)), cut)
            applied = to_apply.agg(F.max("seq")).first()[0]
            base, deltas = version, 0
        else:
            to_apply = _before(work.where(~F.col("applied")), cut).select(*ENVELOPE_COLUMNS)
            changed = merge_replica(snapshot_replica(self.accounts).limit(0), to_apply)
            changed.select(*REPLICA_COLUMNS).write.mode("overwrite").parquet(
                os.path.join(self._deltas(base), f"batch_id={version}")
            )
            deltas += 1
            pending = _pending_after(work, cut)
            top = to_apply.agg(F.max("seq")).first()[0]
            applied = max([v for v in (prev_applied, top) if v is not None], default=None)
            if base is None or deltas >= self.compact_every:
                # Fold the deltas into a new base so reads stay short.
                compacted = self._replica(base, deltas, version)
                files.publish_version(compacted.select(*REPLICA_COLUMNS), self.base_dir, version)
                base, deltas = version, 0

        files.publish_version(pending.select(*ENVELOPE_COLUMNS, "applied"), self.pending_dir, version)
        files.publish_version(
            spark.createDataFrame(
                [(cut, applied, base, deltas)], "cut long, max_applied long, base string, deltas int"
            ),
            self.meta_dir,
            version,
        )
        work.unpersist()

    def _present(self, version: str | None) -> DataFrame:
        if version is None:  # no batch yet: the replica is the snapshot
            rep = snapshot_replica(self.accounts)
        else:
            meta = files.read_version(self.spark, self.meta_dir, version).first()
            rep = self._replica(meta["base"], meta["deltas"], version)
        return rep.where(~F.col("deleted"))

    def result(self) -> DataFrame:
        """Present rows of both replicas: table_name, row_key, customer_id, amount, status, last_seq."""
        return self._present(files.latest_version(self.spark, self.meta_dir)).select(
            "table_name", "row_key", "customer_id", "amount", "status", "last_seq"
        )

    def publish_tables(self) -> None:
        """Write the accounts and orders replicas as typed tables of the newest cut, published together.

        Both lie in one version, which readers see only once both are whole.
        """
        current = files.latest_version(self.spark, self.meta_dir)
        version = current or f"{0:012d}"
        if files.latest_version(self.spark, self.tables_dir) != version:
            rows = self._present(current).select(*IMAGE_COLUMNS, "table_name")
            files.publish_counted(rows, self.tables_dir, version, count=False, partition_by=["table_name"])

    def read_tables(self) -> dict[str, DataFrame]:
        """The published accounts and orders, with the source's columns and types, at the same cut."""
        version = files.latest_version(self.spark, self.tables_dir)
        columns = T.StructType([T.StructField(column, schema) for column, schema in IMAGES.values()]).add("table_name", "string")
        both = self.spark.read.schema(columns).parquet(os.path.join(self.tables_dir, f"v={version}"))
        return {name: both.where(F.col("table_name") == name).select(f"{column}.*") for name, (column, _) in IMAGES.items()}


def start_replication(
    spark: SparkSession,
    accounts: DataFrame,
    account_changes: DataFrame,
    order_changes: DataFrame,
    start_seq: int,
    out: str,
    checkpoint: str,
    available_now: bool = True,
    compact_every: int = 20,
):
    """Start the replication stream over two streaming change logs; returns (query, state).

    Rows may arrive in any order and more than once, one log wholly before the
    other included: each batch drops what the stored history already holds.
    """
    changes = (
        change_envelope(account_changes, "accounts", "account_id", "balance")
        .unionByName(change_envelope(order_changes, "orders", "id", "amount"))
        .where(F.col("seq") > F.lit(start_seq))
    )
    state = ReplicaStream(spark, accounts, out, compact_every)
    writer = changes.writeStream.foreachBatch(state.apply_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start(), state
