"""Declared table specifications.

Every table is read with the schema declared here, never an inferred one.
`key` is the primary key the replication jobs merge on; Spark does not
enforce it, so jobs that depend on it say so.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

TS = T.TimestampNTZType()


def _f(name: str, dtype: T.DataType, nullable: bool = True) -> T.StructField:
    return T.StructField(name, dtype, nullable)


ACCOUNT_IMAGE = T.StructType(
    [
        _f("account_id", T.LongType()),
        _f("customer_id", T.LongType()),
        _f("account_type", T.StringType()),
        _f("balance", T.DecimalType(12, 2)),
        _f("currency", T.StringType()),
        _f("opened_ts", TS),
        _f("status", T.StringType()),
    ]
)

ORDER_IMAGE = T.StructType(
    [
        _f("id", T.LongType()),
        _f("customer_id", T.LongType()),
        _f("amount", T.DecimalType(10, 2)),
        _f("status", T.StringType()),
        _f("event_ts", TS),
        _f("created_at", TS),
    ]
)


def change_log_schema(image: T.StructType) -> T.StructType:
    """Envelope of a captured row change: log position, transaction, clocks and images."""
    return T.StructType(
        [
            _f("seq", T.LongType()),
            _f("op", T.StringType()),
            _f("txn_id", T.LongType()),
            _f("txn_size", T.IntegerType()),
            _f("commit_ts", TS),
            _f("capture_ts", TS),
            _f("apply_ts", TS),
            _f("before", image),
            _f("after", image),
        ]
    )


@dataclass(frozen=True)
class TableSpec:
    name: str
    schema: T.StructType
    key: str | None

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]


SPECS: dict[str, TableSpec] = {
    s.name: s
    for s in [
        TableSpec(
            "regions",
            T.StructType(
                [
                    _f("region_id", T.LongType()),
                    _f("country", T.StringType()),
                    _f("state", T.StringType()),
                    _f("city", T.StringType()),
                    _f("timezone", T.StringType()),
                ]
            ),
            "region_id",
        ),
        TableSpec(
            "customers",
            T.StructType(
                [
                    _f("customer_id", T.LongType()),
                    _f("full_name", T.StringType()),
                    _f("email_hash", T.StringType()),
                    _f("customer_segment", T.StringType()),
                    _f("signup_ts", TS),
                    _f("region_id", T.LongType()),
                    _f("kyc_status", T.StringType()),
                    _f("is_active", T.BooleanType()),
                ]
            ),
            "customer_id",
        ),
        TableSpec(
            "merchants",
            T.StructType(
                [
                    _f("merchant_id", T.LongType()),
                    _f("merchant_name", T.StringType()),
                    _f("merchant_category", T.StringType()),
                    _f("region_id", T.LongType()),
                    _f("risk_tier", T.StringType()),
                    _f("created_ts", TS),
                ]
            ),
            "merchant_id",
        ),
        TableSpec(
            "devices",
            T.StructType(
                [
                    _f("device_id", T.LongType()),
                    _f("customer_id", T.LongType()),
                    _f("device_type", T.StringType()),
                    _f("os", T.StringType()),
                    _f("app_version", T.StringType()),
                    _f("browser", T.StringType()),
                    _f("first_seen_ts", TS),
                ]
            ),
            "device_id",
        ),
        TableSpec(
            "accounts",
            ACCOUNT_IMAGE,
            "account_id",
        ),
        TableSpec(
            "txns",
            T.StructType(
                [
                    _f("transaction_id", T.LongType()),
                    _f("customer_id", T.LongType()),
                    _f("merchant_id", T.LongType()),
                    _f("amount", T.DecimalType(12, 2)),
                    _f("currency", T.StringType()),
                    _f("transaction_status", T.StringType()),
                    _f("channel", T.StringType()),
                    _f("event_ts", TS),
                    _f("created_ts", TS),
                ]
            ),
            "transaction_id",
        ),
        TableSpec(
            "payments",
            T.StructType(
                [
                    _f("payment_id", T.LongType()),
                    _f("transaction_id", T.LongType()),
                    _f("customer_id", T.LongType()),
                    _f("payment_method", T.StringType()),
                    _f("payment_status", T.StringType()),
                    _f("failure_reason", T.StringType()),
                    _f("processor_latency_ms", T.IntegerType()),
                    _f("event_ts", TS),
                ]
            ),
            "payment_id",
        ),
        TableSpec(
            "user_events",
            T.StructType(
                [
                    _f("event_id", T.LongType()),
                    _f("customer_id", T.LongType()),
                    _f("session_id", T.StringType()),
                    _f("device_id", T.LongType()),
                    _f("event_type", T.StringType()),
                    _f("merchant_id", T.LongType()),
                    _f("transaction_id", T.LongType()),
                    _f("event_ts", TS),
                    _f("metadata_json", T.StringType()),
                ]
            ),
            "event_id",
        ),
        TableSpec("account_changes", change_log_schema(ACCOUNT_IMAGE), None),
        TableSpec("order_changes", change_log_schema(ORDER_IMAGE), None),
        TableSpec(
            "questions",
            T.StructType(
                [
                    _f("question_id", T.LongType()),
                    _f("asked_ts", TS),
                    _f("question", T.StringType()),
                ]
            ),
            "question_id",
        ),
        TableSpec(
            "query_catalog",
            T.StructType(
                [
                    _f("position", T.LongType()),
                    _f("query_id", T.StringType()),
                    _f("description", T.StringType()),
                    _f("examples", T.ArrayType(T.StringType())),
                    _f("hints", T.ArrayType(T.StringType())),
                ]
            ),
            "position",
        ),
    ]
}

# Changes to the three facts; each row fills the images of one of them.
FACT_CHANGES = TableSpec(
    "fact_changes",
    T.StructType(
        [_f("seq", T.LongType()), _f("op", T.StringType()), _f("commit_ts", TS)]
        + [
            _f(f"{image}_{side}", SPECS[table].schema)
            for image, table in (("txn", "txns"), ("payment", "payments"), ("event", "user_events"))
            for side in ("before", "after")
        ]
    ),
    None,
)

# The source tables a full load copies, in load order.
SOURCE_TABLES = (
    "regions",
    "customers",
    "merchants",
    "devices",
    "accounts",
    "txns",
    "payments",
    "user_events",
)

# Name of each fact table as the source database calls it.
SOURCE_NAMES = {"txns": "transactions"}
