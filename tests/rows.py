"""Small hand-built tables with the declared schemas, for edge-case tests."""

from __future__ import annotations

from datetime import datetime

from pulseframe.sources.specs import SPECS


def ts(s: str) -> datetime:
    return datetime.fromisoformat(s)


def table(spark, name: str, rows: list[dict]):
    """A DataFrame of table `name`; columns missing from a row are NULL."""
    spec = SPECS[name]
    data = [tuple(r.get(c) for c in spec.columns) for r in rows]
    return spark.createDataFrame(data, spec.schema)


def event(event_id, customer_id, event_type, when, session="s1", device=None, txn=None, merchant=None, meta=None):
    return {
        "event_id": event_id,
        "customer_id": customer_id,
        "session_id": session,
        "device_id": device,
        "event_type": event_type,
        "merchant_id": merchant,
        "transaction_id": txn,
        "event_ts": ts(when),
        "metadata_json": meta,
    }


def payment(payment_id, customer_id, status, when, txn=1, method="upi", reason=None, latency=100):
    return {
        "payment_id": payment_id,
        "transaction_id": txn,
        "customer_id": customer_id,
        "payment_method": method,
        "payment_status": status,
        "failure_reason": reason,
        "processor_latency_ms": latency,
        "event_ts": ts(when),
    }


def txn(transaction_id, customer_id, status, when, amount="10.00", merchant=1, channel="web"):
    from decimal import Decimal

    return {
        "transaction_id": transaction_id,
        "customer_id": customer_id,
        "merchant_id": merchant,
        "amount": Decimal(amount),
        "currency": "INR",
        "transaction_status": status,
        "channel": channel,
        "event_ts": ts(when),
        "created_ts": ts(when),
    }
