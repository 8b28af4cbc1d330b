"""Approximate and learned jobs against exact or held-out answers."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from ledgerage.operators.quality import heavy_hitter_partners
from ledgerage.plans import analytics, forecasting
from ledgerage.plans.reports import ReportParams, detail_rows
from tests.conftest import data_root

AS_OF = dt.date(2025, 12, 31)


def test_partners_per_bucket_within_five_percent(odd_ledger):
    rows = detail_rows(odd_ledger, ReportParams("RB", AS_OF, 30)).collect()
    got = {r.bucket: r.partners for r in analytics.approx_partners_per_bucket(odd_ledger, AS_OF).collect()}
    for b in ("intv0", "intv1", "intv2", "intv3", "intv4", "intv5"):
        exact = len({r.partner_id for r in rows if r[b] != 0})
        assert abs(got[b] - exact) <= max(0.05 * exact, 0)


def test_days_quantiles_within_rank_error(odd_ledger):
    got = {(r.variant, r.q): r.days_q for r in analytics.approx_days_quantiles(odd_ledger, AS_OF).collect()}
    for v in ("RB", "PB"):
        days = sorted(r.days for r in detail_rows(odd_ledger, ReportParams(v, AS_OF, 30)).collect() if r.days is not None)
        n = len(days)
        for q in (0.5, 0.9, 0.99):
            ranks = [i + 1 for i, d in enumerate(days) if d == got[(v, q)]]
            assert any(abs(r - q * n) <= 0.01 * n for r in ranks)


def test_heavy_hitters_are_exact(odd_ledger):
    per_line = {r.id: r.partner_id for r in odd_ledger.lines.select("id", "partner_id").collect()}
    total = len(per_line)
    counts = {}
    for p in per_line.values():
        if p is not None:
            counts[p] = counts.get(p, 0) + 1
    want = {p: n for p, n in counts.items() if n >= 0.01 * total}
    got = {r.partner_id: r.lines_estimate for r in heavy_hitter_partners(odd_ledger).collect()}
    assert got == want


def test_late_payment_model_is_calibrated_on_held_out_invoices(spark):
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    from ledgerage import load_ledger

    ledger = load_ledger(spark, str(data_root() / "sf0.01"))
    history = forecasting.settled_history(ledger)
    train, test = history.randomSplit([0.7, 0.3], seed=7)
    model = forecasting.fit_late_payment_model(train, train)
    scored = forecasting.score(model, test, train)
    base = train.agg(F.avg("late")).first()[0]
    brier = scored.agg(F.avg((F.col("late_probability") - F.col("late")) ** 2)).first()[0]
    brier_base = test.agg(F.avg((F.lit(base) - F.col("late")) ** 2)).first()[0]
    # Held out, the model must do no worse than always predicting the base rate.
    assert brier <= brier_base + 0.01
    auc = BinaryClassificationEvaluator(labelCol="late", rawPredictionCol="rawPrediction").evaluate(scored)
    assert auc >= 0.45
    for r in forecasting.late_payment_risk(ledger, AS_OF).collect():
        assert 0.0 <= r.late_probability <= 1.0
        if (AS_OF - r.date_maturity).days > 30:
            assert r.late_probability == 1.0


def test_settlement_forecast_is_after_due_date_by_history(odd_ledger):
    rows = forecasting.settlement_date_forecast(odd_ledger, AS_OF).collect()
    assert rows
    for r in rows:
        assert (r.forecast_date - r.date_maturity).days == r.expected_delay_days
        assert r.forecast_date > AS_OF
        assert r.basis in ("partner", "company", "all")


def test_hll_partners_per_bucket_close(odd_ledger):
    exact = {r.bucket: r.partners for r in analytics.approx_partners_per_bucket(odd_ledger, AS_OF).collect()}
    hll = {r.bucket: r.partners for r in analytics.approx_partners_per_bucket(odd_ledger, AS_OF, method="hll").collect()}
    for b, n in exact.items():
        assert abs(hll[b] - n) <= max(0.1 * n, 2)
