"""Discrepancy episodes, closes, reasons, renewals and currencies on rows made up and worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as M

import pytest
from pyspark.sql import functions as F

from revbridge.operators import backlog, changes, currency, episodes, repair, revenue_changes, survival
from revbridge.operators.staging import stage_opportunities, stage_subscriptions
from revbridge.plans import finance
from revbridge.schemas import ACCOUNTS, EXCHANGE_RATES, OPPORTUNITIES, SUBSCRIPTION_CHANGES, SUBSCRIPTIONS

D = dt.date
START, END = D(2024, 1, 1), D(2025, 1, 1)
DEAL = ("O1", "A1", "Closed Won", START, M("1200.00"), "New Business", 12)


def at(day: int, hour: int = 0) -> dt.datetime:
    """An instant of January 2025 or, from day 32 on, of the months after it."""
    return dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(days=day - 1, hours=hour)


def subscription(i: str, mrr="100.00", status="Active", deal="O1", account="A1", end=END, code="USD", start=START):
    return (i, deal, account, start, end, None if mrr is None else M(mrr), code, status)


def change(n: int, i: str, kind: str, happened: dt.datetime, arrived: dt.datetime | None = None, reason=None, **state):
    row = (None,) * 7 if kind == "delete" else subscription(i, **state)[1:]
    return (n, i, kind, happened, arrived or happened, *row, reason)


@pytest.fixture(scope="module")
def tables(spark):
    def make(subscriptions, feed, opportunities=(DEAL,)):
        return (
            changes.base_state(spark.createDataFrame(subscriptions, SUBSCRIPTIONS)),
            changes.valid_changes(spark.createDataFrame(feed, SUBSCRIPTION_CHANGES), "received_at", "change_reason"),
            spark.createDataFrame(list(opportunities), OPPORTUNITIES),
        )

    return make


def test_episodes_survive_harmless_changes_and_end_with_deletes(tables):
    feed = [
        change(1, "S1", "update", at(2), mrr="100.00"),  # was too high: resolved
        change(2, "S1", "update", at(5), mrr="90.00"),
        change(3, "S1", "update", at(6), mrr="80.00"),  # same discrepancy, other cost
        change(4, "S1", "update", at(7), mrr="100.00"),  # replaced at once, so it never held
        change(5, "S1", "update", at(7), mrr="80.00"),
        change(6, "S1", "delete", at(9)),
        change(7, "S1", "insert", at(12), mrr="80.00"),  # a return begins anew
        change(8, "S1", "update", at(14), mrr="80.00", deal="unknown"),
        change(9, "S2", "update", at(3), mrr="100.00", end=D(2025, 1, 1)),
    ]
    base, once, deals = tables([subscription("S1", "130.00"), subscription("S2", end=D(2025, 1, 1))], feed, [DEAL, DEAL])
    got = episodes.discrepancy_episodes(changes.subscription_history(base, once), deals)
    mismatch = "MRR Mismatch"
    rows = {(r[0], r[1] and r[1].day, r[2] and r[2].day, *r[3:]) for r in got.where("subscription_id = 'S1'").collect()}
    assert rows == {
        ("S1", None, 2, "O1", mismatch, 1, M("360.00")),
        ("S1", 5, 9, "O1", mismatch, 3, M("240.00")),
        ("S1", 12, 14, "O1", mismatch, 1, M("240.00")),
    }
    assert got.where("subscription_id = 'S2'").count() == 0


def test_a_close_knows_only_what_had_arrived(tables):
    feed = [
        change(1, "S1", "update", at(10), at(40), mrr="150.00"),  # late for the first close
        change(1, "S1", "update", at(10), at(50), mrr="150.00"),  # delivered again
        change(2, "S2", "cancel", at(20), at(21), mrr="70.00", status="Canceled"),
        change(3, "S3", "insert", at(31), at(33), mrr=None),  # late, but worth nothing
        change(4, "S1", "update", at(60), at(60), mrr="10.00"),
    ]
    base, once, _ = tables([subscription("S1"), subscription("S2", "70.00")], feed)
    got = revenue_changes.close_restatement(base, once, [at(32), at(60), at(61)]).orderBy("close_at").collect()
    assert [tuple(r)[1:] for r in got] == [
        (M("100.00"), M("150.00"), 2, 1),
        (M("150.00"), M("150.00"), 0, 0),
        (M("10.00"), M("10.00"), 0, 0),
    ]
    none = revenue_changes.close_restatement(base.where("false"), once.where("false"), [at(32)]).collect()
    assert [tuple(r)[1:] for r in none] == [(0, 0, 0, 0)]


def test_effects_of_changes_add_up_to_the_difference(tables):
    feed = [
        change(2, "S1", "update", at(3), mrr="130.00", reason="upgrade"),
        change(1, "S1", "update", at(3), mrr="120.00", reason="upgrade"),  # same instant, earlier id
        change(3, "S1", "cancel", at(40), status="Canceled", reason=None),
        change(4, "S2", "insert", at(4), mrr="50.00", reason="upgrade"),
        change(5, "S2", "delete", at(5)),
        change(6, "S2", "insert", at(6), mrr="20.00", reason=""),
    ]
    base, once, _ = tables([subscription("S1"), subscription("S1"), subscription("S3", None)], feed)
    got = {tuple(r) for r in revenue_changes.mrr_change_by_reason(base, once).collect()}
    january = D(2025, 1, 1)
    assert got == {
        (january, "update", "upgrade", 2, 1, M("30.00")),
        (january, "insert", "upgrade", 1, 1, M("50.00")),
        (january, "delete", None, 1, 1, M("-50.00")),
        (january, "insert", "", 1, 1, M("20.00")),
        (D(2025, 2, 1), "cancel", None, 1, 1, M("-130.00")),
    }
    merged = changes.merged_subscriptions(base, once)
    before, after = (df.agg(F.sum(revenue_changes.active_mrr())).first()[0] for df in (base, merged))
    assert sum(r[5] for r in got) == after - before


def test_due_subscriptions_have_one_outcome_in_each_segment(spark, tables):
    due = D(2025, 2, 10)
    extract = [subscription(i, end=due) for i in ("renewed", "gone", "lapsed", "same")]
    extract += [subscription("later", end=D(2025, 4, 1)), subscription("ended", end=due, status="Canceled"), extract[0]]
    feed = [
        change(1, "renewed", "update", at(9), end=D(2026, 2, 10), mrr="110.00"),
        change(2, "gone", "delete", at(9)),
        change(3, "same", "update", at(9), end=due, status="Canceled"),
        change(4, "lapsed", "update", at(9), end=None),
    ]
    base, once, _ = tables(extract, feed)
    accounts = spark.createDataFrame([("A1", "x", "SMB", None), ("A1", "y", "SMB", None), ("A1", "x", None, None)], ACCOUNTS)
    got = revenue_changes.renewal_outcomes(accounts, base, changes.merged_subscriptions(base, once), D(2025, 1, 1), D(2025, 3, 31))
    expected = (4, 1, 2, 1, M("400.00"), M("110.00"), 0.25)
    assert {tuple(r) for r in got.collect()} == {(D(2025, 2, 1), s, *expected) for s in ("SMB", None)}


def test_months_take_the_latest_known_rate(spark):
    rates = [
        ("EUR", D(2023, 12, 28), M("1.1")), ("EUR", D(2023, 12, 28), M("1.1")), ("EUR", D(2023, 12, 29), None),
        ("EUR", D(2024, 1, 2), M("1.5")), ("EUR", D(2024, 3, 1), M("1.005")), ("eur", D(2024, 1, 1), M("9")), (None, START, M("9")),
    ]
    rows = [subscription("S1", "1.00", code="eur", end=D(2024, 5, 1)), subscription("S2", "-0.50", code="EUR", end=D(2024, 4, 1), start=D(2024, 3, 5))]
    rows += [subscription(i, code=c, end=D(2024, 2, 1)) for i, c in (("S3", None), ("S4", "usd"), ("EUR", "USD"), ("S5", "XYZ"), ("S6", ""))]
    got = currency.snapshot_in_dollars(
        stage_opportunities(spark.createDataFrame([DEAL], OPPORTUNITIES)),
        stage_subscriptions(spark.createDataFrame(rows, SUBSCRIPTIONS)),
        spark.createDataFrame(rates, EXCHANGE_RATES), D(2024, 6, 1), 6,
    ).collect()
    assert sorted((r.subscription_id, r.report_month.month, r.usd_rate, r.mrr_usd) for r in got if r.usd_rate is not None) == [
        ("EUR", 1, 1, 100), ("S1", 1, M("1.1"), M("1.10")), ("S1", 2, M("1.5"), M("1.50")), ("S1", 3, M("1.005"), M("1.01")),
        ("S1", 4, M("1.005"), M("1.01")), ("S2", 3, M("1.005"), M("-0.50")), ("S3", 1, 1, 100), ("S4", 1, 1, 100),
    ]
    assert sorted((r.subscription_id, r.mrr_usd) for r in got if r.usd_rate is None) == [("S5", None), ("S6", None)]


def test_repair_proposes_close_deals_only(spark):
    def deal(i, close, amount="1200.00", account="A1", stage="Closed Won"):
        return (i, account, stage, close, M(amount), "New Business", 12)

    day = D(2024, 3, 10)
    deals = [
        deal("d-near", D(2024, 3, 5)), deal("D-AFTER", D(2024, 3, 15)), deal("d-far", D(2024, 3, 4)), deal("d-near", D(2024, 3, 5)),
        deal("d-cents", day, "1200.60"), deal("d-more", day, "1200.72"), deal("d-lost", day, stage="Closed Lost"),
        deal("d-billed", day), deal("d-other", day, account="A2"), deal("d-none", day, account=None),
    ]
    rows = [
        subscription("S1", deal=None, start=day), subscription("S1", deal=None, start=day), subscription("S2", deal="gone", account="A2", start=day),
        subscription("S3", deal=" D-BILLED\t", start=day), subscription("S4", deal=None, account=None, start=day),
        subscription("S5", None, deal=None, start=day), subscription("S6", deal=None, start=None),
    ]
    got = repair.propose_deals(spark.createDataFrame(deals, OPPORTUNITIES), spark.createDataFrame(rows, SUBSCRIPTIONS)).collect()
    assert {(r.subscription_id, r.opportunity_id, r.deals_for_subscription, r.subscriptions_for_deal, r.is_certain) for r in got} == {
        ("S1", "d-near", 3, 1, False), ("S1", "D-AFTER", 3, 1, False), ("S1", "d-cents", 3, 1, False), ("S2", "d-other", 1, 1, True),
    }
    assert len(got) == 4


def test_a_large_account_spreads_over_date_and_price(spark):
    """All rows of one account: no bucket of the join holds more than a small share of them."""
    day, price = repair._buckets(F.date_add(F.lit(START), (F.col("id") % 700).cast("int")), (F.col("id") % 997).cast("decimal(16,2)"))
    sizes = spark.range(100_000).groupBy(day.alias("d"), price.alias("p")).count()
    assert sizes.agg(F.max("count")).first()[0] < 20


@pytest.fixture(scope="module")
def published(spark, sf_small, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("finance"))
    rows = finance.finance_reports_build(spark, sf_small, folder, "finance_test").collect()
    return {r.report_name: r for r in rows}, folder


def test_backlog_rolls_forward_and_earns_every_cent(spark):
    deals = [("O1", "A", "Closed Won", D(2024, 1, 31), M("100.00"), "x", 3), ("O2", "A", "Closed Won", D(2024, 2, 1), M("-0.05"), "x", 2)]
    deals += [deals[0], ("O3", "A", "Closed Won", D(2024, 2, 1), M("5.00"), "x", 0), ("O4", "A", "closed won", D(2024, 2, 1), M("5.00"), "x", 1)]
    staged = stage_opportunities(spark.createDataFrame(deals, OPPORTUNITIES))
    got = [tuple(r)[1:] for r in backlog.contract_backlog(staged, D(2024, 5, 9), 5).orderBy("report_month").collect()]
    assert got == [
        (0, 0, 0, 0, 0),
        (0, 100, M("33.33"), M("66.67"), M("66.67")),
        (M("66.67"), M("-0.05"), M("33.31"), M("33.31"), M("33.31")),
        (M("33.31"), 0, M("33.31"), 0, 0),
        (0, 0, 0, 0, 0),
        (0, 0, 0, 0, 0),
    ]


def test_survival_counts_running_subscriptions_until_they_drop_out(spark):
    as_of, accounts = D(2024, 3, 1), spark.createDataFrame([("A1", "x", "SMB", None), ("A1", "y", "SMB", None)], ACCOUNTS)
    rows = [
        subscription("S1", status="Canceled", end=D(2024, 1, 11)), subscription("S1", status="Canceled", end=D(2024, 1, 11)),
        subscription("S2", end=D(2024, 1, 21)), subscription("S3", status="Canceled", end=D(2024, 1, 31)),
        subscription("S4", status="Canceled", end=D(2024, 3, 2)), subscription("S5", status="Canceled", end=None),
        subscription("S6", status="Canceled", end=START), subscription("S7", start=as_of, end=D(2025, 1, 1)),
    ]
    got = survival.subscription_survival(accounts, spark.createDataFrame(rows, SUBSCRIPTIONS), as_of).orderBy("duration_days").collect()
    assert [tuple(r)[:4] for r in got] == [("SMB", 10, 4, 1), ("SMB", 30, 2, 1)]
    assert [r.survival for r in got] == pytest.approx([0.75, 0.375])
