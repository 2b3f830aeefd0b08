"""Change apply: equal to a row-by-row replay however the log is ordered, batched or repeated."""

from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pulseframe.plans import replication
from rows import table, ts

START = 100


def account(aid, balance, status="ACTIVE", customer=1):
    return {"account_id": aid, "customer_id": customer, "account_type": "wallet",
            "balance": Decimal(balance), "currency": "INR", "opened_ts": ts("2026-01-01"), "status": status}


def change(seq, op, before=None, after=None, txn_id=None, txn_size=1):
    return {"seq": seq, "op": op, "txn_id": txn_id if txn_id is not None else seq, "txn_size": txn_size,
            "commit_ts": ts("2026-03-20 00:00:00"), "capture_ts": None, "apply_ts": None,
            "before": before, "after": after}


def replay(snapshot: dict, log: list[dict]) -> dict:
    """The intended semantics, one change at a time in seq order."""
    rows = dict(snapshot)
    for c in sorted({c["seq"]: c for c in log}.values(), key=lambda c: c["seq"]):
        if c["op"] == "D":
            rows.pop(c["before"]["account_id"], None)
            continue
        if c["op"] == "U" and c["before"] and c["before"]["account_id"] != c["after"]["account_id"]:
            rows.pop(c["before"]["account_id"], None)
        rows[c["after"]["account_id"]] = c["after"]
    return rows


def as_rows(df):
    return {r.account_id: (r.balance, r.status) for r in df.collect()}


@st.composite
def change_logs(draw):
    keys = st.integers(min_value=1, max_value=6)
    n = draw(st.integers(min_value=0, max_value=14))
    log = []
    for i in range(n):
        op = draw(st.sampled_from(["I", "U", "D"]))
        k = draw(keys)
        bal = f"{draw(st.integers(0, 999))}.00"
        if op == "D":
            log.append(change(START + 1 + i, "D", before=account(k, "0.00")))
        elif op == "U" and draw(st.booleans()):
            log.append(change(START + 1 + i, "U", before=account(draw(keys), "0.00"), after=account(k, bal)))
        else:
            log.append(change(START + 1 + i, op, before=account(k, "0.00") if op == "U" else None,
                              after=account(k, bal)))
    copies = draw(st.lists(st.sampled_from(log), max_size=4)) if log else []
    shuffled = draw(st.permutations(log + copies))
    snapshot = {k: account(k, "50.00") for k in draw(st.sets(keys, max_size=4))}
    return snapshot, shuffled


@settings(max_examples=25, deadline=None, suppress_health_check=list(HealthCheck))
@given(change_logs())
def test_apply_equals_replay(spark, case):
    snapshot, log = case
    target = table(spark, "accounts", list(snapshot.values()))
    changes = table(spark, "account_changes", log)
    got = as_rows(replication.replicate_accounts(target, changes, START))
    want = {k: (v["balance"], v["status"]) for k, v in replay(snapshot, log).items()}
    assert got == want


def test_insert_then_delete_and_delete_then_insert(spark):
    snap = table(spark, "accounts", [account(1, "5.00")])
    log = table(spark, "account_changes", [
        change(101, "I", after=account(2, "1.00")),
        change(102, "D", before=account(2, "1.00")),
        change(103, "D", before=account(1, "5.00")),
        change(104, "I", after=account(1, "7.00")),
        change(105, "D", before=account(9, "0.00")),  # absent key: nothing happens
        change(50, "U", before=account(1, "5.00"), after=account(1, "0.00")),  # before load start
    ])
    assert as_rows(replication.replicate_accounts(snap, log, START)) == {1: (Decimal("7.00"), "ACTIVE")}


def test_transactions_are_applied_whole(spark):
    """An order and its debit become visible together; a cut holds back everything after it."""
    snap = table(spark, "accounts", [account(1, "100.00")])
    acc_log = table(spark, "account_changes", [
        change(101, "U", before=account(1, "100.00"), after=account(1, "90.00"), txn_id=1, txn_size=2),
        change(103, "U", before=account(1, "90.00"), after=account(1, "80.00"), txn_id=2, txn_size=2),
        change(105, "U", before=account(1, "80.00"), after=account(1, "70.00"), txn_id=3, txn_size=1),
    ])
    order = {"id": 1, "customer_id": 1, "amount": Decimal("10.00"), "status": "TXN",
             "event_ts": ts("2026-03-20 00:00:00"), "created_at": None}
    ord_log = table(spark, "order_changes", [
        {**change(102, "I", after=order, txn_id=1, txn_size=2)},
        # txn 2's order row never arrived, so txn 2 and everything after it wait.
    ])
    acc, orders = replication.atomic_replicas(snap, acc_log, ord_log, START)
    assert as_rows(acc) == {1: (Decimal("90.00"), "ACTIVE")}
    assert [r.id for r in orders.collect()] == [1]
    as_of = replication.accounts_as_of(snap, acc_log, ord_log, START, up_to_seq=101)
    assert as_rows(as_of) == {1: (Decimal("100.00"), "ACTIVE")}  # txn 1 is cut at 101
    posted = replication.post_orders(snap, orders).first()
    assert (posted.debited_orders, posted.new_balance) == (1, Decimal("90.00"))
