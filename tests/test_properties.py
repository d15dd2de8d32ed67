"""Properties of the snapshot and the reports on generated and real data."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from revbridge.functions.dates import month_window
from revbridge.operators.marts import live_months

AS_OF = dt.date(2024, 6, 15)
dates = st.one_of(st.none(), st.dates(min_value=dt.date(2020, 1, 1), max_value=dt.date(2027, 12, 31)))


def _brute_force(intervals):
    first, last = month_window(AS_OF, 24)
    months = []
    m = first
    while m <= last:
        months.append(m)
        m = dt.date(m.year + (m.month == 12), m.month % 12 + 1, 1)
    out = []
    for sid, start, end in intervals:
        if start is None or end is None:
            continue
        lo, hi = dt.date(start.year, start.month, 1), dt.date(end.year, end.month, 1)
        out += [(sid, m) for m in months if lo <= m < hi]
    return sorted(out)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(dates, dates), min_size=1, max_size=30))
def test_snapshot_months_equal_brute_force(spark, pairs):
    intervals = [(f"S{i}", s, e) for i, (s, e) in enumerate(pairs)]
    df = spark.createDataFrame(intervals, "subscription_id string, subscription_start_date date, "
                                          "subscription_end_date date")
    got = sorted(tuple(r) for r in live_months(df, AS_OF).select("subscription_id", "report_month").collect())
    assert got == _brute_force(intervals)


def test_bridge_law(spark, sf_mid):
    from revbridge.plans import accounts

    for r in accounts.mrr_bridge_monthly(spark, sf_mid).collect():
        assert r.opening_mrr + r.new_mrr + r.expansion_mrr + r.contraction_mrr + r.churn_mrr == r.closing_mrr
