"""Predictive jobs: MRR forecast and billing-miss risk of open deals."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revbridge.operators import forecast, risk
from revbridge.operators.marts import monthly_snapshot
from revbridge.operators.reports import account_segments
from revbridge.plans import inputs
from revbridge.settings import DEFAULT_AS_OF, DEFAULT_RUN_TS
from revbridge.sources.tables import read_source

OPEN_STAGE = "Negotiation"


def mrr_forecast(
    spark: SparkSession, source_dir: str, as_of: dt.date = DEFAULT_AS_OF, fit_months: int = 25, horizon: int = 3
) -> DataFrame:
    """Total MRR per segment for the next ``horizon`` months (linear trend)."""
    # Segments join the fact, before its rows are repeated for every month.
    segments = account_segments(read_source(spark, "accounts", source_dir))
    billed = inputs.fact(spark, source_dir).join(segments, "crm_account_id")
    snapshot = monthly_snapshot(billed, as_of, DEFAULT_RUN_TS, carried=["segment", "copies"])
    monthly = forecast.segment_monthly_mrr(snapshot)
    return forecast.linear_trend_forecast(monthly, as_of, fit_months, horizon)


def mismatch_risk_model(spark: SparkSession, source_dir: str, open_stage: str = OPEN_STAGE) -> DataFrame:
    """Train on reconciled won deals and score the open ones, riskiest first."""
    opps = inputs.staged_opportunities(spark, source_dir)
    feats = risk.deal_features(opps, read_source(spark, "accounts", source_dir))
    model = risk.train(risk.labelled_deals(inputs.fact(spark, source_dir), feats))
    open_deals = feats.where(F.col("stage_name") == open_stage)
    return risk.score(model, open_deals).orderBy(F.desc("risk_score"), "opportunity_id")
