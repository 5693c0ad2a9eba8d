"""Physical plans: no Python in the warehouse path, filters and column pruning reach the scans."""

import datetime as dt

from pyspark.sql import functions as F

from pacehouse.operators import reports
from pacehouse.operators.feed_audit import restatement_impact
from pacehouse.plans import checks
from pacehouse.plans.checks import CheckedTables, warehouse_checks
from pacehouse.operators.quality import quality_report
from pacehouse.plans.warehouse import Models


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_core_models_run_without_python(spark, small_dir):
    m = Models(spark, small_dir)
    for df in (m.fact, m.mart, quality_report(warehouse_checks(CheckedTables.of(m))),
               reports.rolling_7day_spend(m.fact), reports.spend_anomalies(m.fact)):
        plan = _plan(df)
        assert "Python" not in plan and "ArrowEval" not in plan


def test_quality_report_reads_the_spend_feed_once_for_each_table_built_from_it(spark, small_dir):
    plan = _plan(quality_report(warehouse_checks(CheckedTables.of(Models(spark, small_dir)))))
    scans = [line for line in plan.split("\n") if "ad_spend_daily.parquet" in line]
    assert len(scans) == 3  # the staged feed, the fact and the mart


def test_spend_checks_take_more_tasks_for_more_rows(spark, small_dir, monkeypatch):
    monkeypatch.setattr(checks, "SPEND_ROWS_PER_TASK", 1000)
    m = Models(spark, small_dir)
    tasks = 1 + m.feeds.spend.count() // 1000
    plan = _plan(quality_report(warehouse_checks(CheckedTables.of(m))))
    dealt = [line for line in plan.split("\n") if f", {tasks}), REPARTITION_BY_NUM" in line]
    assert len(dealt) == 2 and all("campaign_id" in line or "campaign_key" in line for line in dealt)
    assert "hashpartitioning(ad_spend_key" not in plan


def test_spend_checks_join_campaigns_without_moving_spend_again(spark, small_dir, monkeypatch):
    m = Models(spark, small_dir)
    monkeypatch.setattr(checks, "SPEND_ROWS_PER_TASK", m.feeds.spend.count() - 1)  # two tasks
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        plans = [_plan(part) for part in warehouse_checks(CheckedTables.of(m))]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    [plan] = [plan for plan in plans if "unique:staged_ad_spend.ad_spend_key" in plan]
    moved = [line for line in plan.split("\n") if "hashpartitioning(campaign_id#" in line]
    assert len(moved) == 1 and "REPARTITION_BY_NUM" in moved[0]


def test_date_filter_is_pushed_to_the_spend_scan(spark, small_dir):
    m = Models(spark, small_dir)
    plan = _plan(m.fact.where(F.col("event_date") >= F.lit(dt.date(2026, 12, 1))))
    assert "PushedFilters: [IsNotNull(event_date), GreaterThanOrEqual(event_date" in plan


def test_campaign_scan_reads_only_needed_columns(spark, small_dir):
    m = Models(spark, small_dir)
    plan = _plan(reports.channel_monthly_performance(m.fact, m.channel_dim))
    scans = [line for line in plan.split("\n") if "media_campaigns.parquet" in line]
    assert scans and all("ReadSchema: struct<campaign_id:bigint,channel_id:bigint>" in s for s in scans)


def test_reports_do_not_sort_the_fact_to_join_campaigns(spark, small_dir, monkeypatch):
    m = Models(spark, small_dir)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        # The campaign to channel list is broadcast, the campaign dimension is not.
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "100k")
        for report in (reports.spend_outside_flight, reports.late_landing_by_platform):
            plan = _plan(report(m.fact, m.campaign_dim))
            assert "ShuffledHashJoin" in plan and "SortMergeJoin [campaign_key" not in plan
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_daily_spend_is_summed_in_pence(spark, small_dir):
    assert "decimal(28,2)" not in reports.daily_campaign_spend(
        Models(spark, small_dir).fact)._jdf.queryExecution().toString()
