"""Plan shape and skew behaviour of the core operators."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal

from revbridge.operators import reports
from revbridge.operators.matching import MATCHED_COLUMNS, match_subscriptions
from revbridge.operators.staging import stage_opportunities, stage_subscriptions
from revbridge.plans import feed, inputs
from revbridge.schemas import OPPORTUNITIES, SUBSCRIPTIONS
from revbridge.session import session_conf


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_snapshot_needs_no_range_join_and_no_python(spark, sf_small):
    plan = _plan(inputs.snapshot(spark, sf_small))
    assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan
    assert "Generate" in plan
    assert "EvalPython" not in plan


def test_match_with_hot_deal_and_null_keys_equals_left_join(spark):
    # Made-up deals and subscriptions for the test: deal O1 is billed by 300
    # subscriptions, some of them copies; O3 has none; one reference is NULL.
    day = dt.date(2024, 1, 1)
    opps = [("O1", "A1", "Closed Won", day, Decimal("1200.00"), "New Business", 12),
            ("O1", "A1", "Closed Won", day, Decimal("1200.00"), "New Business", 12),
            ("O2", "A2", "Closed Lost - Churn", day, Decimal("10.00"), "New Business", 12),
            ("O3", None, "Closed Won", None, None, None, None)]
    subs = [(f"S{i % 200}", "O1", "A1", day, dt.date(2025, 1, 1), Decimal("100.00"), "USD", "Active")
            for i in range(300)]
    subs += [("S900", "O2", "A2", day, day, Decimal("1.00"), "USD", "Canceled"),
             ("S901", None, "A9", day, day, Decimal("1.00"), "USD", "Active")]
    o = stage_opportunities(spark.createDataFrame(opps, OPPORTUNITIES))
    s = stage_subscriptions(spark.createDataFrame(subs, SUBSCRIPTIONS))
    got = Counter(tuple(r) for r in match_subscriptions(o, s).collect())
    ol, sl = o.collect(), s.collect()
    expected = Counter()
    for orow in ol:
        hits = [srow for srow in sl if srow.crm_opportunity_id is not None
                and srow.crm_opportunity_id == orow.opportunity_id]
        for srow in hits or [None]:
            merged = {**orow.asDict(), **({k: None for k in s.columns} if srow is None else srow.asDict())}
            expected[tuple(merged[c] for c in MATCHED_COLUMNS)] += 1
    assert got == expected
    assert sum(got.values()) == 2 * 300 + 1 + 1


def test_sizing_scales_with_the_input():
    from revbridge.session import sizing_conf

    small = sizing_conf(10 * 1024 * 1024)
    assert small["spark.sql.shuffle.partitions"] == "8"
    big = sizing_conf(100 * 1024**4)
    assert big["spark.sql.shuffle.partitions"] == str(100 * 1024**4 // (128 * 1024 * 1024))
    assert sizing_conf(100 * 1024**4, max_partitions=5000)["spark.sql.shuffle.partitions"] == "5000"
    mid = sizing_conf(1024**4)
    assert mid["spark.sql.shuffle.partitions"] == str(1024**4 // (128 * 1024 * 1024))


def test_status_shift_without_broadcast_joins(spark, sf_mid):
    expected = sorted(feed.status_shift_after_feed(spark, sf_mid).collect(), key=str)
    with session_conf(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):  # as on tables too large to broadcast
        assert sorted(feed.status_shift_after_feed(spark, sf_mid).collect(), key=str) == expected


def test_overlapping_spans_count_a_subscription_once_a_month(spark):
    # Made-up spans for the test; S1 is billed twice in February and March.
    jan, feb, mar, apr = (dt.date(2024, month, 1) for month in (1, 2, 3, 4))
    spans = [("S1", jan, mar, "1"), ("S1", feb, mar, "2"), ("S1", feb, apr, None), ("S2", apr, apr, "5")]
    schema = "subscription_id string, first_month date, last_month date, mrr_amount decimal(16,2), crm_account_id string"
    df = spark.createDataFrame([(s, lo, hi, m and Decimal(m), "A") for s, lo, hi, m in spans], schema)
    accounts = spark.createDataFrame([("A", "Acme", "SMB", None)] * 2, "account_id string, account_name string, segment string, region string")
    got = {r.report_month: (r.active_subscriptions, r.total_mrr) for r in reports.mrr_trend_by_segment(df, accounts).collect()}
    assert got == {jan: (1, 2), feb: (1, 6), mar: (1, 6), apr: (2, 10)}
