"""Subscription history against a brute-force ordering, with a hot subscription."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from revbridge.operators.changes import subscription_history
from revbridge.schemas import SUBSCRIPTION_STATE_COLUMNS

UTC = dt.timezone.utc
STATE = "crm_opportunity_id string, account_id string, subscription_start_date date, " \
        "subscription_end_date date, mrr decimal(16,2), currency string, status string"


def _state(i):
    return (f"O{i % 3}", "A1", dt.date(2024, 1, 1), dt.date(2025, 1, 1), Decimal(i), "USD", "Active")


def test_history_matches_brute_force(spark):
    # Made-up billing changes for the test: S1 changes 200 times over 40 days,
    # with several changes sharing an instant and two deletes; S3 exists only in the feed.
    t0 = dt.datetime(2025, 1, 1, tzinfo=UTC)
    changes = []
    for i in range(200):
        at = t0 + dt.timedelta(hours=5 * (i // 3))
        kind = "delete" if i in (60, 150) else "update"
        changes.append((1000 + i, "S1", kind, at, *_state(i)))
    changes += [(5000, "S3", "insert", t0, *_state(1)), (5001, "S3", "update", t0 + dt.timedelta(days=3), *_state(2))]
    base = [("S1", *_state(0)), ("S2", *_state(7))]
    b = spark.createDataFrame(base, f"subscription_id string, {STATE}")
    c = spark.createDataFrame(
        changes, f"change_id bigint, subscription_id string, change_type string, changed_at timestamp, {STATE}"
    )
    got = [tuple(r) for r in subscription_history(b, c).collect()]

    rows = [(s, None, None, None, *st) for s, *st in base] + [
        (s, cid, kind, at, *st) for cid, s, kind, at, *st in changes
    ]
    expected = []
    for sub in {r[0] for r in rows}:
        seq = sorted((r for r in rows if r[0] == sub), key=lambda r: (r[3] is not None, r[3] or t0, r[1] or 0))
        for k, r in enumerate(seq):
            if r[2] == "delete":
                continue
            nxt = seq[k + 1][3] if k + 1 < len(seq) else None
            frm = None if r[3] is None else r[3].astimezone(UTC).replace(tzinfo=None)
            to = None if nxt is None else nxt.astimezone(UTC).replace(tzinfo=None)
            expected.append((sub, r[1], frm, to, to is None, *r[4:]))

    def norm(rows):
        out = []
        for r in rows:
            r = list(r)
            for i in (2, 3):
                if isinstance(r[i], dt.datetime) and r[i].tzinfo is not None:
                    r[i] = r[i].astimezone(UTC).replace(tzinfo=None)
            out.append(tuple(r))
        return sorted(out, key=repr)

    assert len(SUBSCRIPTION_STATE_COLUMNS) == 7
    assert norm(got) == norm(expected)
