"""Physical plans: no Python evaluation, filters and projections reach the scan, no row-level pairing."""

import contextlib
import io
import os
import re
from collections import Counter

import pytest

from pulseframe import jobs
from pulseframe.sources import files

BATCH_QUERIES = [
    "daily_active_users", "conversion_rate", "payment_success_rate", "failed_payments_by_reason",
    "funnel_daily", "geo_segmentation", "geo_all_events", "device_segmentation", "device_conversion",
    "overview_today", "live_activity_trend", "reconciliation_daily", "freshness", "headline_metrics",
    "active_users_by_segment", "payment_reliability", "geo_device_segments", "trailing_metrics",
    "route_questions", "question_terms", "tag_questions", "compact_changes", "replicate_orders",
    "cdc_latency", "row_lag", "processor_latency_quantiles", "approx_daily_active_users",
]


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", BATCH_QUERIES)
def test_no_python_evaluation(spark, sf001, name):
    p = plan(getattr(jobs, name)(spark, sf001))
    assert "EvalPython" not in p and "PythonUDF" not in p


def test_time_bound_is_pushed_to_the_scan(spark, sf001):
    p = plan(jobs.row_lag(spark, sf001))
    assert "PushedFilters: [IsNotNull(event_ts), GreaterThan(event_ts," in p


def test_only_needed_columns_are_read(spark, sf001):
    p = plan(jobs.daily_active_users(spark, sf001))
    assert "metadata_json" not in p and "session_id" not in p


@pytest.mark.parametrize("name", ["geo_segmentation", "geo_all_events", "device_segmentation"])
def test_pairing_is_computed_from_aggregates(spark, sf001, name):
    p = plan(getattr(jobs, name)(spark, sf001))
    assert "CartesianProduct" not in p and "BroadcastNestedLoopJoin" not in p
    # Every join input is an aggregate or a dimension scan, never the raw event rows twice.
    assert p.count("HashAggregate") >= 4


def test_kpi_refresh_reads_every_table_once(spark, sf001, monkeypatch):
    publish, found, tables = files.publish_counted, {}, Counter()

    def watched(df, table_dir, *args):
        leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
        leaves = [leaves.apply(i) for i in range(leaves.size())]
        cached = [leaf.cacheBuilder().isCachedColumnBuffersLoaded() for leaf in leaves if leaf.nodeName().startswith("InMemoryRelation")]
        found[os.path.basename(table_dir)] = cached
        tables["read"] += len(leaves) - len(cached)
        return publish(df, table_dir, *args)

    monkeypatch.setattr(files, "publish_counted", watched)
    assert [r.kpi_name for r in jobs.refresh_kpis(spark, sf001).collect()] == list(jobs.REFRESHED_KPIS)
    assert len(found.pop("freshness")) == 3  # fills the cache with each fact table
    assert all(all(cached) for cached in found.values())
    assert tables["read"] == 2  # customers and regions


def test_events_without_a_device_take_no_pass_of_their_own(spark, sf001):
    p = plan(jobs.device_segmentation(spark, sf001))
    assert len(re.findall(r"Location: .*user_events", p)) == 2  # conversion, and devices of transactions


def test_latest_change_per_key_is_an_aggregate_not_a_sort(spark, sf001):
    p = plan(jobs.compact_changes(spark, sf001))
    assert "max_by" in p and "Window" not in p
