"""Streams fed file by file, stopped and restarted, end equal to the batch queries."""

import os
import shutil

import pyarrow.parquet as pq
import pytest

from frames import assert_same_rows, duck_rows, expected_sql
from pulseframe.jobs import DEFAULT_LOAD_START_SEQ
from pulseframe.plans import replication
from pulseframe.sources import files
from pulseframe.sources.tables import Tables, stream_table
from pulseframe.sources.specs import FACT_CHANGES
from pulseframe.streaming import daily_kpis, monitor, replicate


def split_table(src: str, dest_dir: str, parts: int) -> list[str]:
    """Write the rows of one Parquet file, in file order, as `parts` files; returns their paths."""
    t = pq.read_table(src)
    os.makedirs(dest_dir, exist_ok=True)
    size = -(-t.num_rows // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(dest_dir, f"part-{i:03d}.parquet")
        pq.write_table(t.slice(i * size, size), path)
        paths.append(path)
    return paths


def staged(src: str, scratch: str, name: str, parts: int):
    """Split a table into `parts` files kept aside; returns (stream folder, list of files to release)."""
    held = split_table(src, os.path.join(scratch, "held", name), parts)
    live = os.path.join(scratch, "live", name)
    os.makedirs(live, exist_ok=True)
    return live, held


def write_into(df, folder, name):
    """Write a small DataFrame as one Parquet file named `name` inside `folder`."""
    tmp = folder + "-tmp-" + name
    df.coalesce(1).write.parquet(tmp)
    part = [f for f in os.listdir(tmp) if f.endswith(".parquet")][0]
    shutil.copy(os.path.join(tmp, part), os.path.join(folder, f"{name}.parquet"))


def release(files, live):
    for f in files:
        shutil.copy(f, live)


@pytest.mark.parametrize("compact_every", [20, 2])
def test_replication_stream_survives_restart(spark, sf001, scratch, compact_every):
    t = Tables(spark, sf001)
    acc_live, acc_held = staged(t.path("account_changes"), scratch, "account_changes", 4)
    ord_live, ord_held = staged(t.path("order_changes"), scratch, "order_changes", 4)
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")

    def run():
        q, state = replicate.start_replication(
            spark, t.accounts,
            stream_table(spark, acc_live, "account_changes", max_files_per_trigger=1),
            stream_table(spark, ord_live, "order_changes", max_files_per_trigger=1),
            DEFAULT_LOAD_START_SEQ, out, ckpt, compact_every=compact_every)
        q.awaitTermination()
        return state

    release(acc_held[:2], acc_live)
    release(ord_held[:1], ord_live)
    run()
    release(acc_held[2:], acc_live)
    release(ord_held[1:], ord_live)
    state = run()

    expected = replication.replicate_atomic(t.accounts, t.account_changes, t.order_changes, DEFAULT_LOAD_START_SEQ)
    assert_same_rows(state.result(), expected.columns, [tuple(r) for r in expected.collect()])
    state.publish_tables()
    replicas = replication.atomic_replicas(t.accounts, t.account_changes, t.order_changes, DEFAULT_LOAD_START_SEQ)
    for got, want in zip(state.read_tables().values(), replicas):
        want = want.drop("last_seq")
        assert_same_rows(got, want.columns, [tuple(r) for r in want.collect()])


def test_replication_reads_a_level_number_of_files_over_fifty_batches(spark, scratch):
    from decimal import Decimal

    from rows import table, ts

    def change(n):
        image = {"account_id": n % 3, "customer_id": 1, "account_type": "wallet", "balance": Decimal(n), "currency": "INR", "opened_ts": ts("2026-01-01"), "status": "ACTIVE"}
        return {"seq": 1000 + n, "op": "I", "txn_id": n, "txn_size": 1, "commit_ts": ts("2026-03-20"), "after": image}

    state = replicate.ReplicaStream(spark, table(spark, "accounts", []), scratch, compact_every=5)
    log = table(spark, "account_changes", [change(n) for n in range(50)])
    rows = replicate.change_envelope(log, "accounts", "account_id", "balance").collect()
    schema, parts, deltas = replicate.change_envelope(log, "accounts", "account_id", "balance").schema, [], []
    for n, row in enumerate(rows):
        state.apply_batch(spark.createDataFrame([row], schema), n)
        parts.append(len(state.history.parts("2026-03-20", "9")))
        deltas.append(files.read_version(spark, state.meta_dir, f"{n:012d}").first()["deltas"])
    assert max(parts) <= state.history.most_parts + 1 and max(deltas) <= 5
    assert {r.row_key: int(r.amount) for r in state.result().collect()} == {0: 48, 1: 49, 2: 47}


def test_replication_stream_rebuilds_when_a_late_transaction_moves_the_cut(spark, scratch):
    from decimal import Decimal

    from rows import table, ts

    def acc(aid, bal):
        return {"account_id": aid, "customer_id": 1, "account_type": "wallet", "balance": Decimal(bal),
                "currency": "INR", "opened_ts": ts("2026-01-01"), "status": "ACTIVE"}

    def ch(seq, txn, size, after):
        return {"seq": seq, "op": "U", "txn_id": txn, "txn_size": size, "commit_ts": ts("2026-03-20"),
                "before": acc(1, "0.00"), "after": after}

    snapshot = table(spark, "accounts", [acc(1, "1.00"), acc(2, "2.00")])
    live = os.path.join(scratch, "acc")
    os.makedirs(live)
    ord_live = os.path.join(scratch, "ord")
    os.makedirs(ord_live)
    write_into(table(spark, "order_changes", []), ord_live, "empty")
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")

    def run():
        q, state = replicate.start_replication(
            spark, snapshot, stream_table(spark, live, "account_changes"),
            stream_table(spark, ord_live, "order_changes"), 100, out, ckpt)
        q.awaitTermination()
        return state

    # First batch: transaction 20 (seq 120) is complete and gets published.
    write_into(table(spark, "account_changes", [ch(120, 20, 1, acc(1, "20.00"))]), live, "b1")
    assert {r.row_key: r.amount for r in run().result().collect()}[1] == Decimal("20.00")
    # Later, half of an older transaction (seq 110, 111) arrives: everything from 110 on is held back.
    write_into(table(spark, "account_changes", [ch(110, 10, 2, acc(2, "10.00"))]), live, "b2")
    got = {r.row_key: r.amount for r in run().result().collect()}
    assert got == {1: Decimal("1.00"), 2: Decimal("2.00")}
    # The rest of it arrives: both transactions apply.
    write_into(table(spark, "account_changes", [ch(111, 10, 2, acc(1, "11.00"))]), live, "b3")
    got = {r.row_key: r.amount for r in run().result().collect()}
    assert got == {1: Decimal("20.00"), 2: Decimal("10.00")}


def test_replication_loses_nothing_if_one_log_is_read_wholly_first(spark, sf001, scratch):
    t = Tables(spark, sf001)
    folders = {}
    for name in ("account_changes", "order_changes"):
        folders[name] = staged(t.path(name), scratch, name, 3)
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    for name in ("account_changes", "order_changes"):
        live, held = folders[name]
        release(held, live)
        query, state = replicate.start_replication(
            spark, t.accounts, stream_table(spark, folders["account_changes"][0], "account_changes"),
            stream_table(spark, folders["order_changes"][0], "order_changes"), DEFAULT_LOAD_START_SEQ, out, ckpt)
        query.awaitTermination()
    once, state_once = replicate.start_replication(
        spark, t.accounts, stream_table(spark, t.path("account_changes"), "account_changes"),
        stream_table(spark, t.path("order_changes"), "order_changes"), DEFAULT_LOAD_START_SEQ, out + "2", ckpt + "2")
    once.awaitTermination()
    want = state_once.result()
    assert want.where("table_name = 'orders'").count() > 0
    assert_same_rows(state.result(), want.columns, [tuple(r) for r in want.collect()])


def test_kpi_refresh_follows_updates_and_deletes(spark, scratch):
    from rows import event, table

    ev_schema = table(spark, "user_events", []).schema

    def img(e):
        return tuple(e[c] for c in [f.name for f in ev_schema.fields])

    change_schema = f"seq long, op string, before {ev_schema.simpleString()}, after {ev_schema.simpleString()}"
    a = event(1, 1, "login", "2026-03-02 10:00:00", session="s1")
    b = event(2, 2, "login", "2026-03-03 10:00:00", session="s2")  # the only event of 2026-03-03
    c = event(3, 3, "purchase_completed", "2026-03-02 11:00:00", session="s3")
    b_moved = event(2, 2, "login", "2026-03-02 12:00:00", session="s2")
    live = os.path.join(scratch, "changes")
    os.makedirs(live)
    batches = [
        [(10, "I", None, img(a)), (11, "I", None, img(b)), (12, "I", None, img(c))],
        [(13, "U", img(b), img(b_moved))],           # moves the only 03-03 event to 03-02
        [(14, "D", img(c), None), (14, "D", img(c), None)],  # delete, delivered twice
    ]
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    for i, rows in enumerate(batches):
        write_into(spark.createDataFrame(rows, change_schema), live, f"b{i}")
        stream = spark.readStream.schema(change_schema).parquet(live)
        monitor.start_kpi_refresh(spark, stream, out, ckpt).awaitTermination()
    got = {r.metric_date.isoformat(): r for r in monitor.read_daily_event_kpis(spark, out).collect()}
    assert set(got) == {"2026-03-02"}  # 03-03 lost its only event
    assert (got["2026-03-02"].login_users, got["2026-03-02"].converted_users) == (2, 0)
    final = table(spark, "user_events", [a, b_moved])
    want = monitor.daily_event_kpis(final).collect()
    assert [tuple(r) for r in want] == [tuple(got["2026-03-02"])]


def test_lag_monitor_counts_repeats_once_and_shows_a_stalled_source_ageing(spark, scratch):
    from rows import event, payment, table, ts, txn

    live = os.path.join(scratch, "changes")
    os.makedirs(live)
    schema = "table_name string, seq long, commit_ts timestamp_ntz, apply_ts timestamp_ntz"
    start, four, ten = ts("2026-03-01 10:00:00"), ts("2026-03-01 10:00:04"), ts("2026-03-01 10:00:10")
    facts = [
        table(spark, "user_events", [event(1, 1, "login", "2026-03-01 10:00:00")]),
        table(spark, "txns", [txn(1, 1, "COMPLETED", "2026-03-01 10:00:00")]),
        table(spark, "payments", [payment(1, 1, "SUCCESS", "2026-03-01 10:00:00")]),
    ]
    times = iter(["2026-03-01 10:01:00", "2026-03-01 10:05:00"])
    batches = [[("orders", 1, start, four), ("orders", 1, start, four), ("orders", 2, start, ten)], [("orders", 3, start, four)]]
    out = os.path.join(scratch, "out")
    for i, rows in enumerate(batches):
        write_into(spark.createDataFrame(rows, schema), live, f"b{i}")
        stream = spark.readStream.schema(schema).parquet(live)
        monitor.start_lag_monitor(stream, lambda: facts, lambda: next(times), out, os.path.join(scratch, "ckpt")).awaitTermination()
    got = spark.read.parquet(out).select(*monitor.MONITOR_COLUMNS).collect()
    assert {(r.batch_id, r.rows, r.avg_lag_sec, r.max_lag_sec) for r in got if r.kind == "changes"} == {(0, 2, 7.0, 10.0), (1, 1, 4.0, 4.0)}
    assert {(r.batch_id, r.freshness_sec) for r in got if r.kind == "facts"} == {(0, 60), (1, 300)}


def test_kpi_refresh_takes_an_empty_batch(spark, scratch):
    from rows import event, table

    live = os.path.join(scratch, "events")
    os.makedirs(live)
    for name, rows in (("b0", []), ("b1", [event(1, 1, "login", "2026-03-02 10:00:00")])):
        write_into(table(spark, "user_events", rows), live, name)
        changes = monitor.as_insert_changes(stream_table(spark, live, "user_events"))
        monitor.start_kpi_refresh(spark, changes, os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")).awaitTermination()
    assert [r.login_users for r in monitor.read_daily_event_kpis(spark, os.path.join(scratch, "out")).collect()] == [1]


def test_daily_kpis_follow_all_facts_across_a_restart_and_a_replayed_batch(spark, sf001, scratch):
    t = Tables(spark, sf001)
    live, held = staged(t.path("fact_changes"), scratch, "fact_changes", 5)
    out = os.path.join(scratch, "out")

    def run():
        changes = stream_table(spark, live, FACT_CHANGES, max_files_per_trigger=1)
        query, state = daily_kpis.start_daily_kpis(spark, (t.txns, t.payments, t.user_events), changes, out, os.path.join(scratch, "ckpt"))
        query.awaitTermination()
        return state

    release(held[3:], live)  # later changes first
    run()
    release(held[:3], live)
    state = run()
    cols, rows = duck_rows(sf001, expected_sql("stream_daily_kpis"))
    assert_same_rows(state.result(), cols, rows)
    changes = spark.read.schema(FACT_CHANGES.schema).parquet(live)
    state.apply_batch(changes.limit(0), 5)
    state.apply_batch(changes, 6)  # everything once more
    state.apply_batch(changes, 6)
    assert_same_rows(state.result(), cols, rows)


def test_ledger_reads_a_level_number_of_parts(spark, scratch):
    from pulseframe.sources.ledger import Ledger

    ledger = Ledger(spark, os.path.join(scratch, "ledger"), "n bigint", most_parts=4)
    for batch in range(14):
        rows = spark.createDataFrame([(batch, "a"), (batch, "b")][: 2 if batch % 5 == 0 else 1], "n bigint, place string")
        places = ["a", "b"][: rows.count()]
        ledger.add(rows, places, f"{batch:03d}")
        ledger.add(rows, places, f"{batch:03d}")  # a replay replaces its own part
        assert all(len(ledger.parts(p, "999")) <= 5 for p in "ab")
    assert sorted(r.n for r in ledger.rows(["a"], "999").collect()) == list(range(14))
    assert sorted(r.n for r in ledger.rows(["b", "c"], "010").collect()) == [0, 5]
