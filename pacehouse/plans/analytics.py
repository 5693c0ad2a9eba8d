"""Jobs for approximate summaries, audit samples and planning models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pacehouse.operators import approx, models
from pacehouse.plans.warehouse import Models


def approx_active_campaigns_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate distinct delivering campaigns per day (HyperLogLog++)."""
    return approx.approx_active_campaigns_daily(Models(spark, base_dir).fact)


def approx_cpc_quantiles_by_channel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of campaign CPC per channel."""
    m = Models(spark, base_dir)
    return approx.approx_cpc_quantiles(m.mart, m.campaign_dim)


def approx_top_spenders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top 100 campaigns by total spend."""
    return approx.top_spenders(Models(spark, base_dir).fact, 100)


def spend_audit_sample(spark: SparkSession, base_dir: str) -> DataFrame:
    """One percent of fact rows per channel, drawn uniformly without replacement."""
    return approx.stratified_sample(Models(spark, base_dir).fact, "channel_key", 1)


def daily_spend_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily spend forecast for December 2026 per live campaign, from history before December."""
    m = Models(spark, base_dir)
    return models.daily_spend_forecast(m.fact, m.campaign_dim)


def overspend_risk_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Probability of overspending budget per campaign ending from September 2026, from its first half."""
    m = Models(spark, base_dir)
    return models.overspend_risk(m.fact, m.campaign_dim)


def campaign_performance_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Segments of campaigns with similar CTR, CPM, CPA and pacing."""
    return models.performance_segments(Models(spark, base_dir).mart)


def channel_response_curves(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per channel, how daily conversions respond to daily spend (logarithmic response)."""
    m = Models(spark, base_dir)
    return models.channel_response_curves(m.fact, m.campaign_dim)
