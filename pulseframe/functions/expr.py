"""Column expressions shared by every job.

All of them are plain Catalyst expressions, so they stay inside whole-stage
code generation and push down where the optimizer can push them.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

# Event types that make a customer "active" for the daily-active-user KPIs.
ACTIVE_EVENT_TYPES = ("login", "payment_initiated", "purchase_completed")

# Every event type the product emits, in the order the event catalogue lists them.
KNOWN_EVENT_TYPES = (
    "login",
    "view_home",
    "view_merchant",
    "add_payment_method",
    "payment_initiated",
    "payment_success",
    "payment_failed",
    "purchase_completed",
    "purchase_abandoned",
    "logout",
)

# Funnel steps in order: (step number, step name = event type).
FUNNEL_STEPS = (
    (1, "login"),
    (2, "view_merchant"),
    (3, "payment_initiated"),
    (4, "payment_success"),
    (5, "purchase_completed"),
)

# Payment statuses a processor reports.
PAYMENT_STATUSES = ("SUCCESS", "FAILED", "PENDING")


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ts_literal(value: str | datetime) -> Column:
    """A wall-clock timestamp literal without a zone (TIMESTAMP_NTZ)."""
    if isinstance(value, datetime):
        value = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    return F.lit(str(value)).cast("timestamp_ntz")


def day(ts: str | Column) -> Column:
    """Calendar date of a wall-clock timestamp; zones are ignored on purpose."""
    return F.to_date(col_(ts))


def minute(ts: str | Column) -> Column:
    """A wall-clock timestamp floored to its minute, still TIMESTAMP_NTZ."""
    return F.window(col_(ts), "1 minute").start


def event_kind(c: str | Column = "event_type") -> Column:
    """Event type as the KPI queries compare it: lower-cased."""
    return F.lower(col_(c))


def clean_event_type(c: str | Column = "event_type") -> Column:
    """Event type as the cleaned facts store it: trimmed and lower-cased."""
    return F.lower(F.trim(col_(c)))


def clean_status(c: str | Column) -> Column:
    """Statuses compare trimmed and upper-cased (source rows mix the case)."""
    return F.upper(F.trim(col_(c)))


def micros_between(start: str | Column, end: str | Column) -> Column:
    """Signed microseconds from start to end."""
    return F.timestamp_diff("MICROSECOND", col_(start), col_(end))


def whole_seconds_between(start: str | Column, end: str | Column) -> Column:
    """Whole seconds from start to end, truncated toward zero."""
    return F.timestamp_diff("SECOND", col_(start), col_(end))


def round_ratio(num: str | Column, den: str | Column, places: int) -> Column:
    """num / den rounded half away from zero to `places` decimals, as a double.

    Computed with exact integer arithmetic on decimals, so the result is the
    one the exact ratio rounds to; floating point division does not always
    give it (100 * 23 / 160 must give 14.38). NULL when den is 0 or NULL.
    """
    n = col_(num).cast("decimal(38,0)")
    d = col_(den).cast("decimal(38,0)")
    scale = 10**places
    q = F.abs(n) * F.lit(2 * scale) + d
    b = d * F.lit(2)
    k = (q - F.pmod(q, b)) / b  # exact: q - pmod(q, b) is a multiple of b
    return F.when(d != 0, (F.signum(n) * k / F.lit(float(scale))).cast("double"))


def pct(num: str | Column, den: str | Column) -> Column:
    """100 * num / den rounded half up to 2 places; NULL when den is 0."""
    return round_ratio(col_(num) * F.lit(100), den, 2)


def seconds_3(micros: str | Column) -> Column:
    """Microseconds as seconds rounded half up to 3 places, as a double."""
    return round_ratio(micros, F.lit(1_000_000), 3)


def mean_seconds_3(sum_micros: str | Column, n: str | Column) -> Column:
    """Mean of microsecond values, in seconds rounded half up to 3 places."""
    return round_ratio(sum_micros, col_(n) * F.lit(1_000_000), 3)


def count_if(cond: Column) -> Column:
    return F.count(F.when(cond, F.lit(1)))
