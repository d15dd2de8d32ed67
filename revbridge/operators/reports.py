"""Reports over the reconciliation fact, the zombie fact and the MRR snapshot.

Each report aggregates before it joins wherever the join key allows, so the
large fact never crosses the network more than once, and hands joins to the
account dimension to adaptive execution: the dimension grows with the data, so
it is broadcast only when its measured size is under the broadcast threshold.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revbridge.functions.dates import days_between, month_floor
from revbridge.functions.money import annualize
from revbridge.operators.marts import each_month
from revbridge.schemas import SEVERITIES, STAGE_CHURNED, STAGE_WON, TYPE_ADD_ON, TYPE_NEW
from revbridge.settings import VARIANCE_TOLERANCE

TOTAL_TYPE = "decimal(38,2)"


def _sum(c) -> F.Column:
    return F.sum(c).cast(TOTAL_TYPE)


def percent_of_total(n: F.Column, total: F.Column, places: int = 2, type_name: str = "decimal(5,2)") -> F.Column:
    """``n * 100 / total`` rounded half away from zero; NULL when total is 0."""
    ratio = n.cast("decimal(20,0)") * F.lit(Decimal(100)) / F.nullif(total, F.lit(0)).cast("decimal(20,0)")
    return F.round(ratio, places).cast(type_name)


def executive_summary(fact: DataFrame) -> DataFrame:
    """Rows, annual impact and share of all rows per status and severity.

    The share measures rows, not money.  The grand total comes from a window
    over the aggregated result (at most 30 rows), never over the fact itself.
    """
    grouped = fact.groupBy("reconciliation_status", "data_quality_severity").agg(
        F.count(F.lit(1)).alias("issue_count"),
        _sum("annual_financial_impact").alias("total_financial_impact"),
    )
    total = F.sum("issue_count").over(Window.partitionBy())
    return grouped.select(
        "reconciliation_status",
        "data_quality_severity",
        "issue_count",
        "total_financial_impact",
        percent_of_total(F.col("issue_count"), total).alias("pct_of_total"),
    ).orderBy(
        F.desc_nulls_last("total_financial_impact"),
        F.asc("reconciliation_status"),
        F.asc("data_quality_severity"),
    )


def distinct_with_sums(df: DataFrame, keys: list[str], distinct_col: str, sums: dict, count_name: str) -> DataFrame:
    """Exact distinct count of ``distinct_col`` plus sums, per ``keys``.

    Aggregates twice, first per (keys, distinct value) and then per keys,
    instead of Spark's single-step rewrite that expands every row in two.  Both
    steps combine partially before their shuffle, sums of sums are exact, and a
    sum stays NULL when all of its inputs are.
    """
    first = df.groupBy(*keys, distinct_col).agg(*[F.sum(expr).alias(name) for name, expr in sums.items()])
    return first.groupBy(*keys).agg(
        F.count(distinct_col).alias(count_name),
        *[_sum(name).alias(name) for name in sums],
    )


def mrr_trend(snapshot: DataFrame) -> DataFrame:
    """Monthly MRR and ARR with the clean and at-risk parts, newest month first.

    Months without snapshot rows are absent.  At-risk MRR is the Critical part,
    which in the snapshot means zombies only; clean plus at-risk need not equal
    the total.

    One pass sums each month's money and notes each subscription's months as bits of
    an int per year.  Both combine before the shuffle, so a subscription crosses the
    network about once a year of the window where its months are stored together.
    """
    mrr = F.col("mrr_amount")
    sums = {
        "total_mrr": mrr,
        "total_arr": F.col("arr_amount"),
        "clean_mrr": F.when(F.col("reconciliation_status") == "Matched", mrr).otherwise(F.lit(0)),
        "at_risk_mrr": F.when(F.col("data_quality_severity") == "Critical", mrr).otherwise(F.lit(0)),
    }
    month, money = F.col("report_month"), F.col("money")
    parts = snapshot.select("*", F.explode(F.array(F.lit(True), F.lit(False))).alias("money"))
    combined = parts.groupBy(
        "money",
        F.when(money, month).alias("summed_month"),
        F.when(~money, F.col("subscription_id")).alias("subscription_id"),
        F.when(~money, F.year(month)).alias("year"),
    ).agg(
        F.bit_or(F.when(~money, F.expr("shiftleft(1, month(report_month))"))).alias("months"),
        *[F.sum(F.when(money, expr)).alias(name) for name, expr in sums.items()],
    )
    billed = F.expr("transform(filter(sequence(1, 12), m -> getbit(months, m) = 1), m -> make_date(year, m, 1))")
    return (
        combined.select("*", F.explode(F.when(money, F.array("summed_month")).otherwise(billed)).alias("report_month"))
        .groupBy("report_month")
        .agg(F.count("subscription_id").alias("active_subscriptions"), *[_sum(name).alias(name) for name in sums])
        .orderBy(F.desc("report_month"))
    )


def account_segments(accounts: DataFrame) -> DataFrame:
    """Distinct (account, segment, region) with the number of account rows holding it.

    A join to this instead of the raw account rows gives the same totals when
    sums are weighted by ``copies``, while any group of repeated account rows
    collapses map-side to one row: no account id can be hot on the dimension
    side of a join.
    """
    return accounts.groupBy(F.col("account_id").alias("crm_account_id"), "segment", "region").agg(
        F.count(F.lit(1)).alias("copies")
    )


def _weighted(c: str) -> F.Column:
    return F.col(c) * F.col("copies")


def _segment_rows(snapshot: DataFrame, accounts: DataFrame, keys: list[str]) -> DataFrame:
    """Snapshot rows pre-summed per (keys, account, subscription), joined to accounts.

    Summing before the join shrinks the join input and keeps the distinct
    subscription count exact; an account present in several account rows joins
    each of them (sums weighted by the copies of each distinct account row),
    and snapshot rows of unknown accounts drop out.
    """
    pre = snapshot.groupBy(*keys, "crm_account_id", "subscription_id").agg(
        F.sum("mrr_amount").alias("mrr"),
        F.sum("arr_amount").alias("arr"),
    )
    joined = pre.join(account_segments(accounts), "crm_account_id", "inner")
    return joined.select(*keys, "crm_account_id", "subscription_id", "segment", "region",
                         _weighted("mrr").alias("mrr"), _weighted("arr").alias("arr"))


def _segment_totals(rows: DataFrame, keys: list[str]) -> DataFrame:
    sums = {"total_mrr": F.col("mrr"), "total_arr": F.col("arr")}
    return distinct_with_sums(rows, keys, "subscription_id", sums, "active_subscriptions").select(
        *keys, "active_subscriptions", "total_mrr", "total_arr"
    )


def mrr_by_segment(snapshot: DataFrame, accounts: DataFrame, as_of: dt.date) -> DataFrame:
    """Current month's subscriptions, MRR and ARR per segment and region."""
    current = dt.date(as_of.year, as_of.month, 1)
    rows = _segment_rows(snapshot.where(F.col("report_month") == F.lit(current)), accounts, [])
    return _segment_totals(rows, ["segment", "region"]).orderBy(F.desc("total_mrr"), "segment", "region")


def mrr_trend_by_segment(spans: DataFrame, accounts: DataFrame) -> DataFrame:
    """Monthly subscriptions, MRR and ARR per segment and region.

    ``spans`` are the fact's rows with their first and last live month.  Joins and
    shuffles carry one row per span; months are only expanded in the task that
    sums them up.  Where spans of one subscription overlap, a month counts for the
    span that begins first, so each subscription counts once a month.
    """
    keys = ["segment", "region", "subscription_id"]
    mrr = F.col("mrr_amount")
    billed = spans.join(account_segments(accounts), "crm_account_id").groupBy(*keys, "first_month", "last_month").agg(
        F.sum(mrr * F.col("copies")).alias("mrr"), F.sum(annualize(mrr) * F.col("copies")).alias("arr")
    )
    earlier = Window.partitionBy(*keys).orderBy("first_month", "last_month").rowsBetween(Window.unboundedPreceding, -1)
    months = billed.withColumn("counted_to", F.max("last_month").over(earlier)).select("*", each_month())
    new = F.col("counted_to").isNull() | (F.col("report_month") > F.col("counted_to"))
    return months.groupBy("report_month", "segment", "region").agg(
        F.count_if(new).alias("active_subscriptions"), _sum("mrr").alias("total_mrr"), _sum("arr").alias("total_arr")
    )


def orphan_summary(fact: DataFrame) -> DataFrame:
    """One row over won deals never billed; count 0 and NULLs when there are none."""
    exp = F.col("crm_expected_mrr")
    return fact.where(F.col("reconciliation_status") == "Missing Subscription").agg(
        F.count(F.lit(1)).alias("orphaned_opportunities"),
        _sum(exp).alias("total_monthly_revenue_loss"),
        _sum("annual_financial_impact").alias("total_annual_revenue_loss"),
        F.round(F.sum(exp) / F.nullif(F.count(exp), F.lit(0)), 2).cast("decimal(20,2)").alias("avg_mrr_per_orphan"),
        F.min("close_date").alias("earliest_orphan_date"),
        F.max("close_date").alias("latest_orphan_date"),
    )


def orphaned_opportunities(fact: DataFrame, as_of: dt.date) -> DataFrame:
    """Work list of unbilled won deals with days waited since close."""
    return fact.where(F.col("reconciliation_status") == "Missing Subscription").select(
        "opportunity_id",
        "crm_account_id",
        "close_date",
        "opportunity_type",
        "crm_expected_mrr",
        "annual_financial_impact",
        days_between(F.col("close_date"), F.lit(as_of)).alias("days_unbilled"),
    )


def zombie_report(zombies: DataFrame) -> DataFrame:
    """Zombie alert list, largest annual revenue at risk first."""
    return zombies.select(
        "subscription_id",
        "crm_account_id",
        "churned_date",
        "monthly_revenue_leakage",
        "annual_revenue_at_risk",
        "days_billing_after_churn",
        "total_revenue_leaked",
    ).orderBy(F.desc_nulls_last("annual_revenue_at_risk"), F.asc("subscription_id"))


def source_profile(opportunities: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """One-row profile of the raw extracts.

    Both tables are tagged and unioned so that a single aggregate, with partial
    aggregation on every partition, produces the row.
    """
    o = opportunities.select(
        F.lit(1).alias("is_opp"),
        F.col("stage_name"),
        F.col("contract_term_months"),
        F.lit(None).cast("string").alias("status"),
    )
    s = subscriptions.select(
        F.lit(0).alias("is_opp"),
        F.lit(None).cast("string").alias("stage_name"),
        F.lit(None).cast("int").alias("contract_term_months"),
        F.col("status"),
    )
    is_opp = F.col("is_opp") == 1
    prof = o.unionByName(s).agg(
        F.count_if(is_opp).alias("opportunities"),
        F.count_if(F.col("stage_name") == STAGE_WON).alias("won"),
        F.count_if(F.col("stage_name") == STAGE_CHURNED).alias("churned"),
        F.count_if(F.col("contract_term_months") > 12).alias("multi_year"),
        F.count_if(~is_opp).alias("subscriptions"),
        F.count_if(F.col("status") == "Active").alias("active"),
        F.count_if(F.col("status") == "Canceled").alias("canceled"),
    )
    return prof.select(
        "opportunities",
        "won",
        "churned",
        "multi_year",
        percent_of_total(F.col("multi_year"), F.col("opportunities"), 1, "decimal(4,1)").alias("pct_multi_year"),
        "subscriptions",
        "active",
        "canceled",
    )


def reconciliation_by_segment(fact: DataFrame, accounts: DataFrame) -> DataFrame:
    """Deals, impact and expected MRR per segment, region and status.

    The fact is first summed per (account, status), which removes the skew of
    any hot account before the join; sums of sums are exact, and a sum stays
    NULL when all of its inputs are.
    """
    pre = fact.groupBy("crm_account_id", "reconciliation_status").agg(
        F.count(F.lit(1)).alias("deals"),
        F.sum("annual_financial_impact").alias("impact"),
        F.sum("crm_expected_mrr").alias("expected"),
    )
    joined = pre.join(account_segments(accounts), "crm_account_id", "left").withColumn(
        "copies", F.coalesce(F.col("copies"), F.lit(1))
    )
    return joined.groupBy("segment", "region", "reconciliation_status").agg(
        F.sum(_weighted("deals")).cast("bigint").alias("deals"),
        _sum(_weighted("impact")).alias("total_financial_impact"),
        _sum(_weighted("expected")).alias("expected_mrr"),
    )


def reconciliation_by_close_month(fact: DataFrame) -> DataFrame:
    """Outcomes by the month deals closed."""
    return fact.groupBy(month_floor(F.col("close_date")).alias("close_month"), "reconciliation_status").agg(
        F.count(F.lit(1)).alias("deals"),
        _sum("annual_financial_impact").alias("total_financial_impact"),
        _sum("crm_expected_mrr").alias("expected_mrr"),
        _sum("mrr_amount").alias("billed_mrr"),
    )


def zombie_leakage_by_segment(zombies: DataFrame, accounts: DataFrame) -> DataFrame:
    """Zombie leakage totals per segment and region (unknown accounts as NULL)."""
    pre = zombies.groupBy("crm_account_id", "subscription_id").agg(
        F.sum("monthly_revenue_leakage").alias("monthly"),
        F.sum("annual_revenue_at_risk").alias("annual"),
        F.sum("total_revenue_leaked").alias("leaked"),
    )
    joined = pre.join(account_segments(accounts), "crm_account_id", "left").withColumn(
        "copies", F.coalesce(F.col("copies"), F.lit(1))
    )
    sums = {
        "monthly_leakage": _weighted("monthly"),
        "annual_at_risk": _weighted("annual"),
        "total_leaked": _weighted("leaked"),
    }
    return distinct_with_sums(joined, ["segment", "region"], "subscription_id", sums, "zombies").select(
        "segment", "region", "zombies", *sums
    )


def top_accounts_by_impact(fact: DataFrame, top: int = 20) -> DataFrame:
    """The ``top`` accounts by total annual impact (ties by account id).

    Ranking uses a distributed top-k (``orderBy`` + ``limit``), so no single
    task sorts all accounts; only the kept rows are numbered.
    """
    per_account = (
        fact.where(F.col("crm_account_id").isNotNull())
        .groupBy("crm_account_id")
        .agg(
            _sum("annual_financial_impact").alias("total_impact"),
            F.count(F.lit(1)).alias("deals"),
            F.count_if(F.col("data_quality_severity") == "Critical").alias("critical_deals"),
        )
        .where(F.col("total_impact").isNotNull())
    )
    best = per_account.orderBy(F.desc("total_impact"), F.asc("crm_account_id")).limit(top)
    rank = F.row_number().over(Window.orderBy(F.desc("total_impact"), F.asc("crm_account_id")))
    return best.select(
        rank.cast("int").alias("impact_rank"), "crm_account_id", "total_impact", "deals", "critical_deals"
    )


def account_revenue_profile(fact: DataFrame) -> DataFrame:
    """Per-account roll-up with the worst severity found (NULL account included)."""
    rank = F.lit(len(SEVERITIES)).cast("int")
    for i, name in reversed(list(enumerate(SEVERITIES))):
        rank = F.when(F.col("data_quality_severity") == name, F.lit(i)).otherwise(rank)
    worst = F.min(F.when(F.col("data_quality_severity").isNotNull(), rank)).alias("worst_rank")
    grouped = fact.groupBy("crm_account_id").agg(
        F.count(F.lit(1)).alias("deals"),
        F.count_distinct("subscription_id").alias("subscriptions"),
        _sum("crm_expected_mrr").alias("expected_mrr"),
        _sum("mrr_amount").alias("billed_mrr"),
        _sum("annual_financial_impact").alias("total_impact"),
        worst,
    )
    names = F.array(*[F.lit(s) for s in SEVERITIES])
    return grouped.select(
        "crm_account_id",
        "deals",
        "subscriptions",
        "expected_mrr",
        "billed_mrr",
        "total_impact",
        F.when(F.col("worst_rank") < len(SEVERITIES), F.element_at(names, F.col("worst_rank") + 1)).alias(
            "worst_severity"
        ),
    )


def upsell_attach_rate(opportunities: DataFrame, accounts: DataFrame) -> DataFrame:
    """Share of accounts with won new business that also won an add-on, by segment.

    Deals are reduced to one row per account before the join, so a hot account
    costs one row; each (account, segment) pair then counts once.
    """
    per_account = (
        opportunities.where(F.col("is_won") & F.col("crm_account_id").isNotNull())
        .groupBy("crm_account_id")
        .agg(
            F.max(F.col("opportunity_type") == TYPE_NEW).alias("has_new"),
            F.max(F.col("opportunity_type") == TYPE_ADD_ON).alias("has_addon"),
        )
    )
    segments = accounts.select(F.col("account_id").alias("crm_account_id"), "segment").distinct()
    joined = per_account.join(segments, "crm_account_id", "left")
    has_new = F.coalesce(F.col("has_new"), F.lit(False))
    has_addon = F.coalesce(F.col("has_addon"), F.lit(False))
    grouped = joined.groupBy("segment").agg(
        F.count_distinct(F.when(has_new, F.col("crm_account_id"))).alias("new_accounts"),
        F.count_distinct(F.when(has_new & has_addon, F.col("crm_account_id"))).alias("addon_accounts"),
    )
    return grouped.select(
        "segment",
        "new_accounts",
        "addon_accounts",
        (F.col("addon_accounts").cast("double") / F.nullif(F.col("new_accounts"), F.lit(0))).alias("attach_rate"),
    )


def billing_start_lag(fact: DataFrame) -> DataFrame:
    """Distribution of days from close to billing start per deal type."""
    counts = (
        fact.where(F.col("days_to_billing_start").isNotNull())
        .groupBy("opportunity_type", "days_to_billing_start")
        .agg(F.count(F.lit(1)).alias("deals"))
    )
    per_type = F.sum("deals").over(Window.partitionBy("opportunity_type"))
    return counts.select(
        "opportunity_type",
        "days_to_billing_start",
        "deals",
        (F.col("deals").cast("double") / per_type).alias("share"),
    )


def unbilled_churned_deals(fact: DataFrame) -> DataFrame:
    """Churned deals rightly never billed, as the reconciliation reports them."""
    return fact.where(F.col("is_churned") & F.col("subscription_id").isNull()).select(
        "opportunity_id",
        "crm_account_id",
        "close_date",
        "crm_expected_mrr",
        "mrr_variance_abs",
        "reconciliation_status",
        "data_quality_severity",
        "annual_financial_impact",
    )


def term_mismatch_details(matched: DataFrame) -> DataFrame:
    """Billed deals whose calendar-month term differs from the contract term."""
    return matched.where(F.col("term_variance_months") > 0).select(
        "opportunity_id",
        "subscription_id",
        "contract_term_months",
        "actual_term_months",
        "term_variance_months",
        "subscription_status",
        "subscription_start_date",
        "subscription_end_date",
    )


def variance_tolerance_warnings(fact: DataFrame, limit: Decimal = VARIANCE_TOLERANCE) -> DataFrame:
    """Non-zombie deals whose absolute MRR variance exceeds ``limit``."""
    return fact.where(
        (F.col("mrr_variance_abs") > F.lit(limit)) & (F.col("reconciliation_status") != "Zombie Subscription")
    ).select("opportunity_id", "mrr_variance_abs", "reconciliation_status")


def upcoming_renewals(subscription_mrr: DataFrame, as_of: dt.date, window_days: int = 90) -> DataFrame:
    """Active subscriptions ending within ``window_days`` of ``as_of``."""
    end = F.col("subscription_end_date")
    return (
        subscription_mrr.where(
            (F.col("subscription_status") == "Active")
            & (end >= F.lit(as_of))
            & (end < F.date_add(F.lit(as_of), window_days))
        )
        .select(
            "subscription_id",
            "opportunity_id",
            "crm_account_id",
            "subscription_end_date",
            days_between(F.lit(as_of), end).alias("days_to_end"),
            "mrr_amount",
            "arr_amount",
        )
        .distinct()
    )


def active_past_end(subscriptions: DataFrame, as_of: dt.date) -> DataFrame:
    """Subscriptions still 'Active' after their billing end date."""
    end = F.col("subscription_end_date")
    return (
        subscriptions.where((F.col("status") == "Active") & (end < F.lit(as_of)))
        .select(
            "subscription_id",
            "crm_opportunity_id",
            "account_id",
            "subscription_end_date",
            days_between(end, F.lit(as_of)).alias("days_past_end"),
            "mrr",
        )
        .distinct()
    )


def early_cancellations(subscriptions: DataFrame) -> DataFrame:
    """Cancelled subscriptions with the days and calendar months they were billed."""
    from revbridge.functions.dates import month_boundaries

    start, end = F.col("subscription_start_date"), F.col("subscription_end_date")
    return (
        subscriptions.where((F.col("status") == "Canceled") & start.isNotNull() & end.isNotNull())
        .select(
            "subscription_id",
            "crm_opportunity_id",
            "account_id",
            "mrr",
            days_between(start, end).alias("served_days"),
            month_boundaries(start, end).alias("served_months"),
        )
        .distinct()
    )


def currency_exceptions(subscriptions: DataFrame) -> DataFrame:
    """Subscriptions not billed in exactly 'USD' (NULL and 'usd' included)."""
    cur = F.col("currency")
    return (
        subscriptions.where(cur.isNull() | (cur != "USD"))
        .select("subscription_id", "crm_opportunity_id", "currency", "mrr", "status")
        .distinct()
    )


def billing_account_mismatch(opportunities: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Subscription-deal pairs whose billing account differs from the deal's."""
    s = subscriptions.where(F.col("crm_opportunity_id").isNotNull()).select(
        "subscription_id", "crm_opportunity_id", F.col("account_id").alias("billing_account_id")
    )
    o = opportunities.select("opportunity_id", F.col("account_id").alias("crm_account_id"))
    pairs = s.join(o, s["crm_opportunity_id"] == o["opportunity_id"], "inner")
    return pairs.where(~F.col("crm_account_id").eqNullSafe(F.col("billing_account_id"))).select(
        "subscription_id", "opportunity_id", "crm_account_id", "billing_account_id"
    )


def deals_billed_twice(opportunities: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Deals referenced by two or more distinct subscriptions."""
    deals = opportunities.select(F.col("opportunity_id").alias("crm_opportunity_id")).distinct()
    subs = subscriptions.select("subscription_id", "crm_opportunity_id", "mrr", "subscription_start_date").distinct()
    billed = subs.join(deals, "crm_opportunity_id", "left_semi")
    return (
        billed.groupBy(F.col("crm_opportunity_id").alias("opportunity_id"))
        .agg(
            F.count_distinct("subscription_id").alias("subscriptions"),
            _sum("mrr").alias("total_mrr"),
            F.min("subscription_start_date").alias("first_start"),
        )
        .where(F.col("subscriptions") >= 2)
    )


# Upper bounds (in days) of the aging buckets of open discrepancies.
AGING_BUCKETS = [(30, "0-30"), (90, "31-90"), (180, "91-180"), (365, "181-365")]


def discrepancy_aging(fact: DataFrame, as_of: dt.date) -> DataFrame:
    """Open orphans and zombies by days outstanding at ``as_of``.

    An orphan is outstanding since its close date, a zombie since its churn
    (close) date.  Buckets: 0-30, 31-90, 91-180, 181-365 and over 365 days;
    deals dated after ``as_of`` or without a date fall in ``not yet due`` and
    ``unknown``.  Per (kind, bucket): deals and total annual impact.
    """
    kind = (
        F.when(F.col("reconciliation_status") == "Zombie Subscription", F.lit("zombie"))
        .when(F.col("reconciliation_status") == "Missing Subscription", F.lit("orphan"))
    )
    days = days_between(F.col("close_date"), F.lit(as_of))
    bucket = F.when(days.isNull(), F.lit("unknown")).when(days < 0, F.lit("not yet due"))
    for bound, label in AGING_BUCKETS:
        bucket = bucket.when(days <= bound, F.lit(label))
    bucket = bucket.otherwise(F.lit("over 365"))
    return (
        fact.select(kind.alias("kind"), bucket.alias("age_bucket"), "annual_financial_impact")
        .where(F.col("kind").isNotNull())
        .groupBy("kind", "age_bucket")
        .agg(F.count(F.lit(1)).alias("deals"), _sum("annual_financial_impact").alias("total_financial_impact"))
    )


def revenue_leakage_by_month(fact: DataFrame, as_of: dt.date, lookback_months: int = 24) -> DataFrame:
    """Revenue lost per window month to zombies and orphans.

    ``zombie_leaked``: for each zombie, its MRR times the days of the month
    that lie in [churn date, ``as_of``), prorated over 30-day months with the
    day ratio rounded to six places and the amount to cents (as in the zombie
    mart).  ``orphan_unbilled``: for each orphan, its expected MRR in every
    month of its contract term, from its close month through ``as_of``'s month.  Each deal expands
    to at most the window's months with ``sequence``; no spine join.
    """
    from revbridge.functions.dates import month_window
    from revbridge.functions.money import leaked_revenue

    first, last = month_window(as_of, lookback_months)
    step = F.expr("INTERVAL 1 MONTH")
    start_month = F.greatest(month_floor(F.col("close_date")), F.lit(first))
    months = F.when(start_month <= F.lit(last), F.sequence(start_month, F.lit(last), step))
    zombies = (
        fact.where(F.col("is_zombie_subscription") & F.col("close_date").isNotNull())
        .select("mrr_amount", "close_date", F.explode(months).alias("report_month"))
    )
    lo = F.greatest(F.col("report_month"), F.col("close_date"))
    hi = F.least(F.add_months(F.col("report_month"), 1), F.lit(as_of))
    z = zombies.select(
        "report_month",
        leaked_revenue(F.col("mrr_amount"), F.greatest(F.datediff(hi, lo), F.lit(0))).alias("leaked"),
        F.lit(None).cast("decimal(16,2)").alias("unbilled"),
    )
    term_end = F.add_months(month_floor(F.col("close_date")), F.col("contract_term_months"))
    orphans = fact.where(
        (F.col("reconciliation_status") == "Missing Subscription") & F.col("close_date").isNotNull()
    ).select(
        F.explode(F.filter(months, lambda m: m < term_end)).alias("report_month"),
        F.lit(None).cast("decimal(16,2)").alias("leaked"),
        F.col("crm_expected_mrr").alias("unbilled"),
    )
    return (
        z.unionByName(orphans)
        .groupBy("report_month")
        .agg(_sum("leaked").alias("zombie_leaked"), _sum("unbilled").alias("orphan_unbilled"))
    )
