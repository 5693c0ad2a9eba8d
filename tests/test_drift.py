"""Drifted days: found by content and copies, repaired alone."""

import datetime as dt
import os

from pacehouse.plans import drift
from pacehouse.plans.drift import repair_drift
from pacehouse.plans.warehouse import Models


def test_repair_joins_the_feed_to_its_campaigns_only_once(spark, small_dir, monkeypatch):
    def repair(store, feed, *args, **options):
        assert "media_campaigns" not in feed._jdf.queryExecution().executedPlan().toString()
        report = repair_drift(store, feed, *args, **options)
        fact = Models(spark, small_dir).fact
        assert store.read().exceptAll(fact).isEmpty() and fact.exceptAll(store.read()).isEmpty()
        return report

    monkeypatch.setattr(drift, "repair_drift", repair)
    assert not drift.fact_drift_repair(spark, small_dir).isEmpty()
