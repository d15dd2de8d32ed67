"""Jobs without an exact SQL statement, tested against brute force and their laws."""

from __future__ import annotations

import math
import unicodedata
import re

import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from revbridge.functions.text import normalize_text
from revbridge.operators.entities import connected_components
from revbridge.plans import accounts, feed
from revbridge.schemas import ACCOUNTS
from revbridge.sources.tables import read_source
from tests.conftest import data_root


@pytest.fixture(params=["sf0.01", "odd"])
def tables(request):
    return os.path.join(data_root(), request.param)


def _rank_bounds(values, q):
    values = sorted(values)
    n = len(values)
    lo = values[max(0, math.ceil((q - 0.01) * n) - 1)]
    hi = values[min(n - 1, math.ceil((q + 0.01) * n) - 1)]
    return lo, hi


def test_feed_lag_percentiles_within_rank_error(spark, tables):
    raw = read_source(spark, "subscription_changes", tables)
    d = raw.select("change_id", "received_at", "changed_at").distinct().where(F.col("changed_at").isNotNull())
    pdf = d.select(
        F.date_from_unix_date(F.floor(F.unix_micros("changed_at") / 86400000000).cast("int")).alias("day"),
        ((F.unix_micros("received_at") - F.unix_micros("changed_at")) / 1e6).alias("lag"),
    ).toPandas()
    for r in feed.feed_lag_percentiles(spark, tables).collect():
        vals = pdf[pdf.day == r.change_day].lag.tolist()
        assert r.deliveries == len(vals)
        for q, got in ((0.5, r.p50), (0.95, r.p95), (0.99, r.p99)):
            lo, hi = _rank_bounds(vals, q)
            assert lo - 1e-6 <= got <= hi + 1e-6


def test_heavy_accounts_match_exact_shares(spark, odd_dir):
    subs = read_source(spark, "subscriptions", odd_dir).toPandas()
    share = subs.account_id.value_counts(dropna=True) / len(subs)
    got = dict(accounts.approx_heavy_accounts(spark, odd_dir).collect())
    assert set(share[share >= 0.01].index) <= set(got)
    assert all(share[k] >= 0.009 and abs(v - share[k]) <= 0.05 * share[k] for k, v in got.items())


def test_normalize_text_rules():
    # Made-up names for the test.
    assert normalize_text("  ACME  Corp\t ") == "acme corp"
    assert normalize_text("Straße") == "strasse"
    assert normalize_text("ＡＢＣ Ltd") == "abc ltd"
    assert normalize_text("   ") == ""


def test_duplicate_account_names_brute_force(spark, odd_dir):
    pdf = read_source(spark, "accounts", odd_dir).toPandas().dropna(subset=["account_name"])
    pdf["n"] = pdf.account_name.map(
        lambda s: re.sub(r"\s+", " ", unicodedata.normalize("NFKC", s).casefold()).strip()
    )
    pdf = pdf[pdf.n != ""]
    g = pdf.groupby("n").agg(accounts=("account_id", "nunique"), spellings=("account_name", "nunique"))
    expected = {(k, r.accounts, r.spellings) for k, r in g[g.accounts >= 2].iterrows()}
    got = {tuple(r) for r in accounts.duplicate_account_names(spark, odd_dir).collect()}
    assert got == expected


def test_duplicate_names_ignore_repeats_and_forms(spark):
    # Made-up accounts for the test.
    rows = [
        ("A1", "Acme  Corp", "SMB", "AMER"),
        ("A1", "Acme  Corp", "SMB", "AMER"),
        ("A2", " ACME CORP", "SMB", "EMEA"),
        ("A3", "Ａcme Corp", None, None),
        ("A4", "Other", "SMB", "AMER"),
        ("A5", "   ", "SMB", "AMER"),
        ("A6", None, "SMB", "AMER"),
    ]
    df = spark.createDataFrame(rows, ACCOUNTS)
    from revbridge.operators.entities import duplicate_account_names

    assert [tuple(r) for r in duplicate_account_names(df).collect()] == [("acme corp", 3, 3)]


def test_connected_components_on_chain_and_star(spark):
    edges = [(f"n{i:02d}", f"n{i + 1:02d}") for i in range(30)] + [("h", f"s{i}") for i in range(20)]
    df = spark.createDataFrame(edges, "a string, b string")
    labels = dict(connected_components(df).collect())
    assert all(labels[f"n{i:02d}"] == "n00" for i in range(31))
    assert all(labels[f"s{i}"] == "h" for i in range(20)) and labels["h"] == "h"
