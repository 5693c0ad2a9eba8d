"""Hand-sized feeds with gaps, zero divisors, an unknown channel, a bad status and orphan spend."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from pacehouse.operators import quality as q
from pacehouse.operators.dimensions import dim_campaign, dim_channel, dim_date
from pacehouse.operators.fact import fct_ad_performance
from pacehouse.operators.pacing import campaign_pacing_mart
from pacehouse.operators.staging import stg_ad_spend, stg_campaigns, stg_channels
from pacehouse.plans.checks import CheckedTables, warehouse_checks
from pacehouse.sources.feeds import CAMPAIGNS_SCHEMA, CHANNELS_SCHEMA, SPEND_SCHEMA

D = dt.date
T = dt.datetime


@pytest.fixture(scope="module")
def feeds(spark):
    channels = spark.createDataFrame(
        [(1, "Paid Search", "Search", "p1"), (2, "Paid Social", "Social", "p2")], CHANNELS_SCHEMA)
    campaigns = spark.createDataFrame([
        (1, "One", "Acme", 1, D(2026, 3, 1), D(2026, 3, 10), 100, " active "),
        (2, "Two", "Acme", 2, D(2026, 3, 1), D(2026, 3, 4), 0, "paused"),
        (3, "Three", "Bolt", 9, D(2026, 3, 1), D(2026, 3, 1), 10, "COMPLETED"),
        (4, "Four", "Bolt", 1, D(2026, 3, 1), D(2026, 3, 31), 500, "draft"),
    ], CAMPAIGNS_SCHEMA)
    spend = spark.createDataFrame([
        (D(2026, 3, 1), 1, 1000, 10, 1, 1234, T(2026, 3, 2, 4, 15)),
        (D(2026, 3, 5), 1, 3000, 30, 2, 2766, T(2026, 3, 8, 4, 15)),
        (D(2026, 3, 1), 2, 0, 2, 0, 29, T(2026, 3, 2, 4, 15)),
        (D(2026, 3, 1), 3, 500, 0, -1, 1200, T(2026, 3, 3, 4, 15)),
        (D(2026, 3, 1), 99, 100, 1, 0, 50, T(2026, 3, 2, 4, 15)),
    ], SPEND_SCHEMA)
    return channels, campaigns, spend


@pytest.fixture(scope="module")
def models(spark, feeds):
    channels, campaigns, spend = feeds
    sch, sca, ssp = stg_channels(channels), stg_campaigns(campaigns), stg_ad_spend(spend)
    cdim = dim_campaign(sca, sch)
    fact = fct_ad_performance(ssp, sca)
    mart = campaign_pacing_mart(fact, cdim)
    return {"sch": sch, "sca": sca, "ssp": ssp, "cdim": cdim, "fact": fact, "mart": mart,
            "chdim": dim_channel(sch), "ddim": dim_date(spark)}


def test_pacing_mart_expected_rows(models):
    rows = {r.campaign_key: r for r in models["mart"].collect()}
    assert sorted(rows) == [1, 2, 3]
    expected = {
        1: (2, Decimal("40.00"), 40.0, 20.0, 10.0, 1.0, 13.33, 1.0),
        2: (1, Decimal("0.29"), None, 25.0, None, 0.15, None, None),
        3: (1, Decimal("12.00"), 120.0, 100.0, 24.0, None, -12.0, 0.0),
    }
    for key, exp in expected.items():
        r = rows[key]
        assert (r.active_days, r.spend_gbp, r.budget_spent_pct, r.flight_elapsed_pct, r.cpm_gbp,
                r.cpc_gbp, r.cpa_gbp, r.ctr_pct) == exp, key
    assert rows[3].channel_name is None and rows[1].campaign_status == "ACTIVE"


def test_unknown_channel_is_null_in_dimension_but_kept_in_fact(models):
    dim = {r.campaign_key: r for r in models["cdim"].collect()}
    assert dim[3].channel_key is None and dim[3].channel_id is None
    fact = {r.campaign_key: r.channel_key for r in models["fact"].collect()}
    assert fact[3] == 9
    assert 99 not in fact and 4 not in fact


def test_fact_row_count_law(models, feeds):
    _, _, spend = feeds
    orphan = q.check_relationships(models["ssp"], "campaign_id", feeds[1], "campaign_id").count()
    null_campaign = spend.where(F.col("campaign_id").isNull()).count()
    assert models["fact"].count() + orphan + null_campaign == spend.count()


def test_quality_report_flags_exactly_six_checks(spark, feeds, models):
    channels, campaigns, spend = feeds
    tables = CheckedTables(channels, campaigns, spend, models["sch"], models["sca"], models["ssp"],
                           models["ddim"], models["chdim"], models["cdim"], models["fact"], models["mart"])
    report = {r.check_name: (r.failures, r.status)
              for r in q.quality_report(warehouse_checks(tables)).collect()}
    assert len(report) == 38
    failing = {k for k, (n, s) in report.items() if s == "fail"}
    assert failing == {
        "relationships:media_campaigns.channel_id",
        "accepted:staged_campaigns.campaign_status",
        "relationships:staged_ad_spend.campaign_id",
        "check_clicks_within_impressions",
        "check_non_negative_metrics",
        "check_spend_within_budget",
    }
    assert all(report[k][0] == 1 for k in failing)


def test_spend_within_budget_boundary(spark):
    mart = spark.createDataFrame(
        [(1, "a", 100, Decimal("110.04")), (2, "b", 100, Decimal("110.05")), (3, "c", 0, Decimal("5"))],
        "campaign_key long, campaign_name string, budget_gbp long, spend_gbp decimal(18,2)")
    from pacehouse.functions.columns import exact_round, pounds_to_pence
    mart = mart.withColumn("budget_spent_pct",
                           exact_round(pounds_to_pence(F.col("spend_gbp")), F.col("budget_gbp"), 1))
    assert [r.campaign_key for r in q.check_spend_within_budget(mart).collect()] == [2]


@pytest.mark.parametrize("as_of,status", [
    ("2026-05-04 04:15:00", "pass"), ("2026-05-08 04:15:00", "warn"), ("2026-05-08 04:15:01", "error"),
    ("2026-05-01 04:15:00", "pass")])
def test_source_freshness_grades(spark, as_of, status):
    df = spark.createDataFrame([(T(2026, 5, 1, 4, 15),), (None,)], "loaded_at timestamp_ntz")
    assert q.source_freshness(df, "loaded_at", as_of).first().status == status


def test_source_freshness_empty_feed_is_error(spark):
    df = spark.createDataFrame([], "loaded_at timestamp_ntz")
    row = q.source_freshness(df, "loaded_at", "2026-05-04 00:00:00").first()
    assert row.status == "error" and row.max_loaded_at is None and row.age_seconds is None


def test_client_name_variants(spark):
    # Invented advertiser names, made up for the test.
    df = spark.createDataFrame(
        [(1, "Acme Ltd"), (2, "acme ltd "), (3, "ACME LTD"), (4, "Bolt"), (5, "bolt"), (6, None),
         (7, "Crane\u00a0"), (8, "Crane"), (9, "Dove  Air"), (10, "dove air")],
        "campaign_id long, client_name string")
    got = {r.normalized_name: (r.variants, r.campaigns) for r in q.client_name_variants(df).collect()}
    assert got == {"acme ltd": (3, 3), "bolt": (2, 2), "crane": (2, 2)}


def test_top_campaigns_by_other_metrics(spark, models):
    from pacehouse.operators.pacing import top_campaigns
    by_ctr = top_campaigns(models["fact"], models["cdim"], "2026-04-01", "ctr_pct", 2).collect()
    assert [r.campaign_key for r in by_ctr] == [1, 3]
    by_cpa = top_campaigns(models["fact"], models["cdim"], "2026-04-01", "cpa_gbp", 5).collect()
    assert [r.campaign_key for r in by_cpa] == [3, 1]
