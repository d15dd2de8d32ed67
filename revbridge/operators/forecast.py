"""MRR forecast per segment from the monthly snapshot history.

A least-squares linear trend is fitted to each segment's total MRR over the
most recent ``fit_months`` window months and extended ``horizon`` months past
the current one.  The fit uses Spark's regression aggregates
(``regr_slope``/``regr_intercept``), one partial aggregate per segment, so the
history never leaves the cluster.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revbridge.functions.dates import month_window


def segment_monthly_mrr(snapshot: DataFrame, accounts: DataFrame | None = None) -> DataFrame:
    """Total MRR per (segment, month); rows of unknown accounts drop out.

    Without ``accounts`` the snapshot's rows carry ``segment`` and ``copies``
    already; they are then summed up where they are made.
    """
    from revbridge.operators.reports import account_segments

    rows = snapshot
    if accounts is not None:
        summed = snapshot.groupBy("report_month", "crm_account_id").agg(F.sum("mrr_amount").alias("mrr_amount"))
        rows = summed.join(account_segments(accounts), "crm_account_id")
    total = F.sum(F.col("mrr_amount") * F.col("copies")).cast("decimal(38,2)")
    return rows.groupBy("segment", "report_month").agg(total.alias("total_mrr"))


def linear_trend_forecast(
    monthly: DataFrame, as_of: dt.date, fit_months: int = 25, horizon: int = 3
) -> DataFrame:
    """Forecast ``horizon`` months ahead per segment from a linear trend.

    ``x`` counts months from the first fitted month.  A month without rows had
    no revenue and enters the fit as 0, so a segment that ended is forecast to
    stay low.  Columns: ``segment, forecast_month,
    months_ahead, forecast_mrr, slope_per_month, fitted_months``.
    """
    first, current = month_window(as_of, fit_months - 1)
    x = F.months_between(F.col("report_month"), F.lit(first)).cast("double")
    y = F.col("total_mrr").cast("double")
    window = monthly.where((F.col("report_month") >= F.lit(first)) & (F.col("report_month") <= F.lit(current)))
    months = F.explode(F.sequence(F.lit(first), F.lit(current), F.expr("INTERVAL 1 MONTH")))
    blank = window.select("segment").distinct().select("segment", months.alias("report_month"), F.lit(0).alias("total_mrr"))
    filled = window.select("segment", "report_month", "total_mrr").unionByName(blank)
    fit = (
        filled.groupBy("segment", "report_month")
        .agg(F.sum("total_mrr").alias("total_mrr"))
        .groupBy("segment")
        .agg(
            F.regr_slope(y, x).alias("slope"),
            F.regr_intercept(y, x).alias("intercept"),
            F.count(F.lit(1)).alias("fitted_months"),
            F.avg(y).alias("mean_mrr"),
        )
    )
    last_x = float(fit_months - 1)
    ahead = F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("months_ahead")
    rows = fit.select("*", ahead)
    value = F.when(
        F.col("slope").isNotNull(), F.col("intercept") + F.col("slope") * (F.lit(last_x) + F.col("months_ahead"))
    ).otherwise(F.col("mean_mrr"))
    return rows.select(
        "segment",
        F.add_months(F.lit(current), F.col("months_ahead")).alias("forecast_month"),
        F.col("months_ahead").cast("int").alias("months_ahead"),
        F.round(value, 2).cast("decimal(38,2)").alias("forecast_mrr"),
        F.col("slope").alias("slope_per_month"),
        "fitted_months",
    )
