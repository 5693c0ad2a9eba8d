"""Campaign totals, the budget-pacing mart and reports over it."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pacehouse.functions.columns import (
    MONEY,
    exact_round,
    pounds_to_pence,
    to_date_lit,
)
from pacehouse.functions import metrics
from pacehouse.operators.ordering import global_row_number

MART_COLUMNS = ["campaign_key", "campaign_name", "client_name", "channel_name", "campaign_status",
                "budget_gbp", "start_date", "end_date", "active_days", "impressions", "clicks",
                "conversions", "spend_gbp", "budget_spent_pct", "flight_elapsed_pct", "cpm_gbp",
                "cpc_gbp", "cpa_gbp", "ctr_pct"]


def delivery_sums() -> list:
    """Sums of the delivery measures; NULLs skipped, NULL when all are NULL."""
    return [
        F.sum("impressions").alias("impressions"),
        F.sum("clicks").alias("clicks"),
        F.sum("conversions").alias("conversions"),
        F.sum("spend_gbp").cast(MONEY).alias("spend_gbp"),
    ]


def campaign_totals(fact: DataFrame) -> DataFrame:
    """Per campaign: first and last delivery date, fact row count and summed measures.

    active_days counts fact rows, repeats included. The aggregate is partial on
    the map side, so a campaign holding many rows is combined before the shuffle.
    """
    return fact.groupBy("campaign_key").agg(
        F.min("event_date").alias("first_active_date"),
        F.max("event_date").alias("last_active_date"),
        F.count(F.lit(1)).alias("active_days"),
        *delivery_sums(),
    )


def cost_metrics(spend_gbp: str = "spend_gbp", impressions: str = "impressions",
                 clicks: str = "clicks", conversions: str = "conversions") -> dict:
    """CPM, CPC, CPA and CTR as exact rounded ratios of totals."""
    return {
        "cpm_gbp": metrics.cpm_gbp(spend_gbp, impressions),
        "cpc_gbp": metrics.cpc_gbp(spend_gbp, clicks),
        "cpa_gbp": metrics.cpa_gbp(spend_gbp, conversions),
        "ctr_pct": metrics.ctr_pct(clicks, impressions),
    }


def campaign_pacing_mart(fact: DataFrame, campaign_dim: DataFrame) -> DataFrame:
    """Budget pacing per campaign: lifetime totals joined to the campaign dimension.

    Campaigns without fact rows are absent. Percentages and costs are ratios of
    totals, rounded exactly, halves away from zero; NULL on a NULL or zero divisor.
    """
    totals = campaign_totals(fact).drop("first_active_date", "last_active_date")
    d = campaign_dim.select("campaign_key", "campaign_name", "client_name", "channel_name",
                            "campaign_status", "budget_gbp", "start_date", "end_date",
                            "flight_length_days")
    joined = d.join(totals, "campaign_key", "inner")
    cost = cost_metrics()
    return joined.select(
        "campaign_key", "campaign_name", "client_name", "channel_name", "campaign_status",
        "budget_gbp", "start_date", "end_date", "active_days", "impressions", "clicks",
        "conversions", "spend_gbp",
        metrics.budget_spent_pct().alias("budget_spent_pct"),
        metrics.flight_elapsed_pct().alias("flight_elapsed_pct"),
        cost["cpm_gbp"].alias("cpm_gbp"),
        cost["cpc_gbp"].alias("cpc_gbp"),
        cost["cpa_gbp"].alias("cpa_gbp"),
        cost["ctr_pct"].alias("ctr_pct"),
    )


def pacing_gap(mart: DataFrame) -> DataFrame:
    """Budget spent minus flight elapsed, in percentage points; positive means ahead."""
    gap = metrics.pacing_gap_pct()
    return mart.select("campaign_key", "campaign_name", "budget_spent_pct", "flight_elapsed_pct",
                       gap.alias("pacing_gap_pct"))


def rank_by_budget_spent(mart: DataFrame) -> DataFrame:
    """Campaigns by share of budget spent, highest first, NULLs last, ties by key.

    Positions are distinct and gapless; they are computed over range partitions
    (see ordering.global_row_number), never in a single task.
    """
    rows = mart.select("campaign_key", "campaign_name", "budget_spent_pct", "cpa_gbp")
    order = [F.col("budget_spent_pct").desc_nulls_last(), F.col("campaign_key").asc()]
    numbered = global_row_number(rows, order, "position")
    return numbered.select("position", "campaign_key", "campaign_name", "budget_spent_pct",
                           "cpa_gbp")


def top_campaigns_last_month(fact: DataFrame, campaign_dim: DataFrame, as_of: dt.date | str,
                             k: int = 5) -> DataFrame:
    """The k campaigns with the lowest CPA over the calendar month before `as_of`.

    Ties go to the lower campaign key. Only the month's rows are read (the date
    filter reaches the scan), and the top-k is taken by Spark's bounded
    TakeOrderedAndProject rather than a full sort.
    """
    return top_campaigns(fact, campaign_dim, as_of, "cpa_gbp", k)


# How each ranking metric orders campaigns: True when a lower value is better.
LOWER_IS_BETTER = {"cpa_gbp": True, "cpc_gbp": True, "cpm_gbp": True, "ctr_pct": False}


def top_campaigns(fact: DataFrame, campaign_dim: DataFrame, as_of: dt.date | str,
                  metric: str = "cpa_gbp", k: int = 5) -> DataFrame:
    """The k best campaigns by a cost or rate metric over the calendar month before `as_of`.

    Costs rank lowest first and CTR highest first; campaigns whose metric is
    NULL are left out, and ties go to the lower campaign key.
    """
    as_of_col = to_date_lit(as_of)
    month_end = F.date_sub(F.trunc(as_of_col, "month"), 1)
    month_begin = F.trunc(month_end, "month")
    rows = fact.where((F.col("event_date") >= month_begin) & (F.col("event_date") <= month_end))
    per_campaign = rows.groupBy("campaign_key").agg(
        F.sum("spend_gbp").cast(MONEY).alias("spend_gbp"),
        F.sum("conversions").alias("conversions"),
        F.sum("clicks").alias("clicks"),
        F.sum("impressions").alias("impressions"),
    )
    named = per_campaign.join(campaign_dim.select("campaign_key", "campaign_name"), "campaign_key")
    scored = named.withColumn(metric, cost_metrics()[metric])
    value = F.col(metric).asc() if LOWER_IS_BETTER[metric] else F.col(metric).desc()
    order = [value, F.asc("campaign_key")]
    best = scored.where(F.col(metric).isNotNull()).orderBy(*order).limit(k)
    return best.select(
        F.row_number().over(Window.orderBy(*order)).cast("long").alias("rank"),
        "campaign_key", "campaign_name", "spend_gbp", "conversions", metric,
    )


def projected_flight_spend(mart: DataFrame, campaign_dim: DataFrame) -> DataFrame:
    """Project each campaign's end-of-flight spend from its spend per active day."""
    d = campaign_dim.select("campaign_key", "flight_length_days")
    j = mart.select("campaign_key", "budget_gbp", "spend_gbp", "active_days").join(d, "campaign_key")
    pence = pounds_to_pence(F.col("spend_gbp"))
    flight = F.col("flight_length_days")
    days = F.col("active_days")
    return j.select(
        "campaign_key", "budget_gbp", "spend_gbp",
        exact_round(pence, days * F.lit(100), 2).alias("run_rate_gbp"),
        exact_round(pence * flight, days * F.lit(100), 2).alias("projected_spend_gbp"),
        exact_round(pence * flight, days * F.col("budget_gbp"), 1).alias("projected_spent_pct"),
    )


def overspend_alerts(projection: DataFrame, mart: DataFrame) -> DataFrame:
    """ACTIVE campaigns whose projected spend ends above budget."""
    m = mart.select("campaign_key", "campaign_name", "client_name", "campaign_status")
    j = projection.join(m, "campaign_key")
    return j.where((F.col("projected_spent_pct") > 100) & (F.col("campaign_status") == "ACTIVE")).select(
        "campaign_key", "campaign_name", "client_name", "budget_gbp", "spend_gbp",
        "projected_spent_pct")


def required_daily_spend(fact: DataFrame, campaign_dim: DataFrame, as_of: dt.date,
                         recent_days: int = 7) -> DataFrame:
    """What live campaigns must spend a day to use up their budget, next to what they do spend.

    `as_of` is the first day still to be delivered. Live campaigns are ACTIVE, have a budget and
    are in flight that day; those that never delivered count, too. The required rate is negative
    once a budget is overspent. The recent rate is taken over the last `recent_days` days,
    delivered or not.
    """
    today = F.lit(as_of)
    live = campaign_dim.where((F.col("campaign_status") == "ACTIVE") & F.col("budget_gbp").isNotNull()
                              & (F.col("start_date") <= today) & (F.col("end_date") >= today))
    recent = (F.col("event_date") < today) & (F.col("event_date") >= F.date_sub(today, recent_days))
    spent = fact.groupBy("campaign_key").agg(
        F.sum("spend_gbp").alias("spent"), F.sum(F.when(recent, F.col("spend_gbp"))).alias("recent"))
    rows = live.join(spent, "campaign_key", "left").select(
        "campaign_key", "budget_gbp",
        F.coalesce("spent", F.lit(0)).cast(MONEY).alias("spend_gbp"),
        F.coalesce("recent", F.lit(0)).cast(MONEY).alias("recent"),
        (F.datediff("end_date", today) + 1).cast("long").alias("days_left"))
    left = F.col("budget_gbp") * 100 - pounds_to_pence(F.col("spend_gbp"))
    return rows.select(
        "campaign_key", "budget_gbp", "spend_gbp", "days_left",
        exact_round(left, F.col("days_left") * 100, 2).alias("required_daily_gbp"),
        exact_round(pounds_to_pence(F.col("recent")), F.lit(100 * recent_days), 2).alias(
            "recent_daily_gbp"))
