"""Forecast against a brute-force least-squares fit; risk model on held-out deals."""

from __future__ import annotations

import datetime as dt
import re

import numpy as np
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from revbridge.operators import forecast, risk
from revbridge.plans import inputs, models
from revbridge.sources.tables import read_source


def test_forecast_recovers_an_exact_line(spark):
    months = [dt.date(2024, m, 1) for m in range(1, 13)]
    rows = [("SMB", m, 1000 + 50 * i) for i, m in enumerate(months)] + [("Solo", dt.date(2024, 12, 1), 70)]
    monthly = spark.createDataFrame(rows, "segment string, report_month date, total_mrr int").withColumn(
        "total_mrr", F.col("total_mrr").cast("decimal(38,2)")
    )
    got = {
        (r.segment, r.months_ahead): float(r.forecast_mrr)
        for r in forecast.linear_trend_forecast(monthly, dt.date(2024, 12, 20), fit_months=12).collect()
    }
    assert got[("SMB", 1)] == 1600.0 and got[("SMB", 3)] == 1700.0
    slope, intercept = np.polyfit(range(12), [0] * 11 + [70], 1)
    assert abs(got[("Solo", 2)] - (intercept + slope * 13)) < 0.01


def test_a_segment_that_ended_is_forecast_low(spark):
    months = [dt.date(2023 + m // 12, m % 12 + 1, 1) for m in range(18)]
    monthly = spark.createDataFrame([("Gone", m, 1000) for m in months], "segment string, report_month date, total_mrr int")
    first = forecast.linear_trend_forecast(monthly, dt.date(2025, 1, 9)).orderBy("months_ahead").first()
    assert first.fitted_months == 25 and first.forecast_mrr < 300


def test_sampling_draws_copies_one_by_one(spark):
    from revbridge.operators.sampling import stratified_sample

    rows = spark.createDataFrame([("g", 0)] * 100 + [("g", i) for i in range(1, 101)], "stratum string, value int")
    drawn = [stratified_sample(rows, ["stratum"], 20, seed).where("value = 0").count() for seed in range(4)]
    assert all(2 <= n <= 18 for n in drawn)


def test_forecast_matches_numpy_fit(spark, sf_mid):
    as_of = dt.date(2025, 3, 31)
    monthly = forecast.segment_monthly_mrr(inputs.snapshot(spark, sf_mid, as_of), read_source(spark, "accounts", sf_mid))
    pdf = monthly.toPandas()
    first = dt.date(2023, 3, 1)
    out = models.mrr_forecast(spark, sf_mid, as_of).toPandas()
    for seg, grp in pdf[pdf.report_month >= first].groupby("segment", dropna=False):
        x, y = np.arange(25.0), np.zeros(25)
        y[[(m.year - first.year) * 12 + m.month - first.month for m in grp.report_month]] = grp.total_mrr.astype(float)
        slope, intercept = np.polyfit(x, y, 1)
        sel = out[out.segment.isna()] if seg is None or seg != seg else out[out.segment == seg]
        for _, r in sel.iterrows():
            assert abs(float(r.forecast_mrr) - (intercept + slope * (24 + r.months_ahead))) < 0.02


def test_risk_model_beats_chance_on_held_out_deals(spark, sf_mid):
    feats = risk.deal_features(inputs.staged_opportunities(spark, sf_mid), read_source(spark, "accounts", sf_mid))
    data = risk.labelled_deals(inputs.fact(spark, sf_mid), feats)
    train, test = data.randomSplit([0.7, 0.3], seed=3)
    model = risk.train(train)
    scored = model.transform(test)
    auc = BinaryClassificationEvaluator(labelCol="label", metricName="areaUnderROC").evaluate(scored)
    assert auc > 0.45
    majority = max(test.where("label = 1").count(), test.where("label = 0").count()) / test.count()
    predicted = scored.where(F.col("prediction") == F.col("label")).count() / test.count()
    assert predicted >= majority - 0.02


def test_risk_model_finds_a_pattern_in_held_out_deals(spark):
    # Made-up deals: small-business upsells and long terms are billed wrongly nine times in ten, others one time in ten.
    rng = np.random.default_rng(5)
    accounts = [("A1", "SMB", "EMEA"), ("A2", "Enterprise", "EMEA"), ("A3", None, None)]
    deals, labels = [], []
    for i in range(1200):
        account, kind, term = accounts[i % 3][0], ["Upsell", "New Business"][i // 3 % 2], [12, 60][int(rng.random() < 0.3)]
        risky = (account, kind) == ("A1", "Upsell") or term == 60
        value = 12000 if i % 10 else None
        deals.append((f"D{i}", account, "Closed Won", dt.date(2024, 1 + i % 12, 1), kind, term, value, term > 12))
        labels.append((f"D{i}", True, "MRR Mismatch" if rng.random() < (0.9 if risky else 0.1) else "Matched"))
    opportunities = spark.createDataFrame(
        deals,
        "opportunity_id string, crm_account_id string, stage_name string, close_date date, opportunity_type string, "
        "contract_term_months int, total_contract_value int, is_multi_year_contract boolean",
    )
    fact = spark.createDataFrame(labels, "opportunity_id string, is_won boolean, reconciliation_status string")
    features = risk.deal_features(opportunities, spark.createDataFrame(accounts, "account_id string, segment string, region string"))
    held_out = F.crc32("opportunity_id") % 3 == 0
    labelled = risk.labelled_deals(fact, features)
    scored = risk.train(labelled.where(~held_out)).transform(labelled.where(held_out))
    assert BinaryClassificationEvaluator(labelCol="label", metricName="areaUnderROC").evaluate(scored) > 0.8


def test_risk_scores_every_open_deal(spark, sf_mid):
    scored = models.mismatch_risk_model(spark, sf_mid)
    open_deals = read_source(spark, "opportunities", sf_mid).where(F.col("stage_name") == "Negotiation")
    assert scored.count() == open_deals.count()
    assert scored.where((F.col("risk_score") < 0) | (F.col("risk_score") > 1)).isEmpty()


def test_forecast_does_not_shuffle_accounts_by_month(spark, sf_mid):
    plan = models.mrr_forecast(spark, sf_mid)._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(segment" in plan
    assert not re.search(r"hashpartitioning\(report_month#\d+, crm_account_id", plan)
