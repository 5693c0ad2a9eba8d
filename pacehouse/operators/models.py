"""Planning models over the fact: spend forecasts, overspend risk, segments and response curves.

Features are built with DataFrame aggregates at the (campaign, day) grain, which
has at most one row per calendar day per campaign; model fitting uses Spark
MLlib or closed-form aggregates, so no step gathers the data in one place.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import Imputer, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pacehouse.functions.columns import is_weekend, to_date_lit
from pacehouse.operators.reports import daily_campaign_spend


# -- daily spend forecast ---------------------------------------------------

def daily_spend_forecast(fact: DataFrame, campaign_dim: DataFrame, start: str = "2026-12-01",
                         end: str = "2026-12-31", min_history_days: int = 14,
                         lookback_days: int = 28) -> DataFrame:
    """Forecast each live campaign's daily spend over [start, end] from history before start.

    The forecast for a day is the median daily spend of the campaign's last
    `lookback_days` calendar days of the same kind (weekday or weekend), where
    days inside the flight without delivery count as zero. Medians suit the
    absolute-error goal and ignore one-off spikes and restatements.
    """
    first = to_date_lit(start)
    history = fact.where(F.col("event_date") < first)
    daily = daily_campaign_spend(history).select(
        "campaign_key", "event_date", F.coalesce(F.col("day_spend"), F.lit(0)).alias("spend"))
    live = (campaign_dim.where((F.col("start_date") <= first) & (F.col("end_date") >= first))
            .select("campaign_key", "start_date", "end_date"))
    enough = daily.groupBy("campaign_key").agg(F.count(F.lit(1)).alias("_days")).where(
        F.col("_days") >= min_history_days)
    campaigns = live.join(enough, "campaign_key", "left_semi")
    # Calendar of the lookback window per campaign (bounded: lookback_days rows each).
    window_days = campaigns.select(
        "campaign_key",
        F.explode(F.sequence(F.greatest(F.col("start_date"), F.date_sub(first, lookback_days)),
                             F.date_sub(first, 1))).alias("event_date"))
    recent = (window_days.join(daily, ["campaign_key", "event_date"], "left")
              .select("campaign_key", is_weekend("event_date").alias("_weekend"),
                      F.coalesce(F.col("spend"), F.lit(0)).cast("double").alias("spend")))
    profile = recent.groupBy("campaign_key", "_weekend").agg(F.median("spend").alias("_level"))
    overall = recent.groupBy("campaign_key").agg(F.median("spend").alias("_overall"))
    horizon = campaigns.select(
        "campaign_key",
        F.explode(F.sequence(first, F.least(F.col("end_date"), to_date_lit(end)))).alias("forecast_date"))
    out = (horizon.withColumn("_weekend", is_weekend("forecast_date"))
           .join(profile, ["campaign_key", "_weekend"], "left")
           .join(overall, "campaign_key", "left"))
    level = F.coalesce(F.col("_level"), F.col("_overall"), F.lit(0.0))
    return out.select("campaign_key", "forecast_date",
                      F.greatest(level, F.lit(0.0)).cast("double").alias("forecast_spend_gbp"))


def last_days_mean_baseline(fact: DataFrame, forecast: DataFrame, start: str = "2026-12-01",
                            days: int = 7) -> DataFrame:
    """The naive benchmark: mean daily spend of each campaign's last `days` history days."""
    history = daily_campaign_spend(fact.where(F.col("event_date") < to_date_lit(start)))
    w = Window.partitionBy("campaign_key").orderBy(F.desc("event_date"))
    last = history.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= days)
    mean = last.groupBy("campaign_key").agg(
        F.avg(F.coalesce(F.col("day_spend"), F.lit(0)).cast("double")).alias("baseline"))
    return forecast.select("campaign_key", "forecast_date").join(mean, "campaign_key", "left")


def forecast_abs_error(fact: DataFrame, predictions: DataFrame, value: str) -> DataFrame:
    """Total absolute error of a forecast against the fact's actual daily spend (0 without rows)."""
    actual = daily_campaign_spend(fact).select(
        "campaign_key", F.col("event_date").alias("forecast_date"),
        F.coalesce(F.col("day_spend"), F.lit(0)).cast("double").alias("_actual"))
    j = predictions.join(actual, ["campaign_key", "forecast_date"], "left")
    return j.agg(F.sum(F.abs(F.col(value) - F.coalesce(F.col("_actual"), F.lit(0.0)))).alias("abs_error"))


# -- overspend risk -----------------------------------------------------------

def overspend_features(fact: DataFrame, campaign_dim: DataFrame, recent_days: int = 14) -> DataFrame:
    """Population, first-half features and labels for the overspend model.

    Features use the campaign's dimension columns and only its fact rows dated
    before the flight's midpoint: spend so far against budget, projections of
    the whole flight from the first half's rate and from the last `recent_days`
    days' rate, delivery regularity and the booked status. The label is
    whether the whole feed's spend exceeds the budget.
    """
    pop = campaign_dim.where(
        (F.col("budget_gbp") > 0) & (F.col("start_date") >= F.lit(dt.date(2026, 1, 1)))
        & (F.col("start_date") <= F.col("end_date")) & (F.col("end_date") <= F.lit(dt.date(2026, 12, 31)))
        & (F.col("flight_length_days") >= 14)
    ).select("campaign_key", "budget_gbp", "start_date", "end_date", "flight_length_days",
             "campaign_status",
             F.date_add("start_date", F.floor(F.col("flight_length_days") / 2).cast("int")).alias("midpoint"))
    rows = fact.select("campaign_key", "event_date", "spend_gbp")
    j = rows.join(pop.select("campaign_key", "midpoint"), "campaign_key")
    before = j.where(F.col("event_date") < F.col("midpoint"))
    recent = F.col("event_date") >= F.date_sub(F.col("midpoint"), recent_days)
    first_half = before.groupBy("campaign_key").agg(
        F.sum("spend_gbp").cast("double").alias("half_spend"),
        F.sum(F.when(recent, F.col("spend_gbp"))).cast("double").alias("recent_spend"),
        F.count_distinct("event_date").alias("half_days"))
    totals = rows.groupBy("campaign_key").agg(F.sum("spend_gbp").alias("_total"))
    half_len = F.greatest(F.floor(F.col("flight_length_days") / 2), F.lit(1))
    remaining = F.col("flight_length_days") - half_len
    spent = F.coalesce(F.col("half_spend"), F.lit(0.0))
    recent_rate = F.coalesce(F.col("recent_spend"), F.lit(0.0)) / F.least(half_len, F.lit(recent_days))
    budget = F.col("budget_gbp").cast("double")
    return (pop.join(first_half, "campaign_key", "left").join(totals, "campaign_key", "left")
            .select("campaign_key", "end_date",
                    (spent / budget).alias("half_spent_ratio"),
                    (spent * F.col("flight_length_days") / half_len / budget).alias("projected_ratio"),
                    ((spent + recent_rate * remaining) / budget).alias("recent_projected_ratio"),
                    (F.coalesce(F.col("half_days"), F.lit(0)) / half_len).alias("delivery_rate"),
                    F.log10(budget).alias("log_budget"),
                    (F.col("campaign_status") == "ACTIVE").cast("double").alias("status_active"),
                    (F.col("campaign_status") == "PAUSED").cast("double").alias("status_paused"),
                    (F.col("campaign_status") == "COMPLETED").cast("double").alias("status_completed"),
                    (F.coalesce(F.col("_total"), F.lit(0)) > F.col("budget_gbp")).cast("double")
                    .alias("label"))
            .na.fill(0.0, ["status_active", "status_paused", "status_completed"]))


OVERSPEND_FEATURES = ["half_spent_ratio", "projected_ratio", "recent_projected_ratio", "delivery_rate",
                      "log_budget", "status_active", "status_paused", "status_completed"]


def overspend_risk(fact: DataFrame, campaign_dim: DataFrame, train_end: str = "2026-09-01") -> DataFrame:
    """Probability that each campaign ending on or after `train_end` overspends its budget.

    Gradient-boosted trees are trained on campaigns that ended before
    `train_end` (their outcome is known) and score the rest.
    """
    feats = overspend_features(fact, campaign_dim)
    cutoff = to_date_lit(train_end)
    train = feats.where(F.col("end_date") < cutoff)
    score = feats.where(F.col("end_date") >= cutoff)
    model = Pipeline(stages=[
        VectorAssembler(inputCols=OVERSPEND_FEATURES, outputCol="features"),
        GBTClassifier(featuresCol="features", labelCol="label", maxIter=60, maxDepth=3, stepSize=0.1,
                      seed=11),
    ]).fit(train)
    scored = model.transform(score)
    return scored.select("campaign_key",
                         vector_to_array("probability")[1].alias("overspend_probability"))


# -- segments ---------------------------------------------------------------------

def _signed_log(c: str) -> F.Column:
    return F.signum(F.col(c)) * F.log1p(F.abs(F.col(c)))


SEGMENT_FEATURES = ["ctr_pct", "cpm_gbp", "cpa_gbp", "budget_spent_pct", "flight_elapsed_pct"]


def performance_segments(mart: DataFrame, k: int = 5, seed: int = 7) -> DataFrame:
    """Segment campaigns by delivery profile with k-means on scaled CTR, CPM, CPA and pacing.

    Costs and percentages are log-scaled (keeping their sign) so that a few
    extreme campaigns do not dominate; missing values are imputed with medians.
    """
    base = mart.select("campaign_key", "channel_name", *SEGMENT_FEATURES)
    logged = base.select("campaign_key", "channel_name", *SEGMENT_FEATURES,
                         *[_signed_log(c).alias(f"_l_{c}") for c in SEGMENT_FEATURES])
    inputs = [f"_l_{c}" for c in SEGMENT_FEATURES]
    imputed = [f"_i_{c}" for c in SEGMENT_FEATURES]
    model = Pipeline(stages=[
        Imputer(inputCols=inputs, outputCols=imputed, strategy="median"),
        VectorAssembler(inputCols=imputed, outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="features", withMean=True, withStd=True),
        KMeans(featuresCol="features", predictionCol="segment", k=k, seed=seed),
    ]).fit(logged)
    out = model.transform(logged)
    return out.select("campaign_key", "channel_name", F.col("segment").cast("int"), *SEGMENT_FEATURES)


# -- response curves --------------------------------------------------------------

def channel_response_curves(fact: DataFrame, campaign_dim: DataFrame) -> DataFrame:
    """Per channel, conversions per campaign-day as a + b * ln(spend): diminishing returns.

    Fitted by least squares from five sums per channel (merged across tasks).
    The marginal return at spend s is b / s conversions per pound; it is reported
    per 100 pounds at the channel's median daily spend.
    """
    daily = (fact.where(F.col("event_date").isNotNull())
             .groupBy("campaign_key", "event_date")
             .agg(F.sum("spend_gbp").cast("double").alias("spend"),
                  F.sum("conversions").cast("double").alias("conv"))
             .where((F.col("spend") > 0) & F.col("conv").isNotNull() & (F.col("conv") >= 0)))
    named = daily.join(campaign_dim.select("campaign_key", "channel_key", "channel_name"), "campaign_key")
    x = F.log(F.col("spend"))
    sums = named.groupBy("channel_key").agg(
        F.first("channel_name", ignorenulls=True).alias("channel_name"),
        F.count(F.lit(1)).alias("observations"),
        F.sum(x).alias("sx"), F.sum(F.col("conv")).alias("sy"), F.sum(x * x).alias("sxx"),
        F.sum(x * F.col("conv")).alias("sxy"), F.sum(F.col("conv") * F.col("conv")).alias("syy"),
        F.percentile_approx("spend", 0.5, 10000).alias("median_daily_spend_gbp"))
    n = F.col("observations")
    sxx_c = F.col("sxx") - F.col("sx") * F.col("sx") / n
    sxy_c = F.col("sxy") - F.col("sx") * F.col("sy") / n
    syy_c = F.col("syy") - F.col("sy") * F.col("sy") / n
    b = F.when(sxx_c > 0, sxy_c / sxx_c)
    a = (F.col("sy") - b * F.col("sx")) / n
    r2 = F.when((sxx_c > 0) & (syy_c > 0), sxy_c * sxy_c / (sxx_c * syy_c))
    return sums.select(
        "channel_key", "channel_name", "observations",
        a.alias("intercept"), b.alias("log_spend_slope"), r2.alias("r_squared"),
        "median_daily_spend_gbp",
        (F.lit(100.0) * b / F.col("median_daily_spend_gbp")).alias("marginal_conversions_per_100_gbp"))
