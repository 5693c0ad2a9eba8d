"""Reports over the fact and the pacing mart: channel, client, calendar and cohort views."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pacehouse.functions.columns import (
    MONEY,
    exact_round,
    month_start,
    pence_to_pounds,
    pounds_to_pence,
)
from pacehouse.operators.ordering import rank_within_group
from pacehouse.operators.pacing import cost_metrics


def null_safe_join(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Join on keys where NULL matches NULL; the right side's key columns are dropped."""
    r = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys],
                     *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(r[f"_r_{k}"])
        cond = c if cond is None else cond & c
    return left.join(r, cond, how).drop(*[f"_r_{k}" for k in keys])


def channel_monthly_performance(fact: DataFrame, channel_dim: DataFrame) -> DataFrame:
    """Monthly delivery and cost efficiency per channel (a NULL channel is its own group)."""
    monthly = (fact.where(F.col("event_date").isNotNull())
               .groupBy("channel_key", month_start("event_date").alias("month_start"))
               .agg(F.count_distinct("campaign_key").alias("campaigns"),
                    F.sum("impressions").alias("impressions"),
                    F.sum("clicks").alias("clicks"),
                    F.sum("conversions").alias("conversions"),
                    F.sum("spend_gbp").cast(MONEY).alias("spend_gbp")))
    names = channel_dim.select("channel_key", "channel_name")
    m = cost_metrics()
    return monthly.join(names, "channel_key", "left").select(
        "channel_key", "month_start", "channel_name", "campaigns", "impressions", "clicks",
        "conversions", "spend_gbp", m["cpm_gbp"].alias("cpm_gbp"), m["cpc_gbp"].alias("cpc_gbp"),
        m["cpa_gbp"].alias("cpa_gbp"), m["ctr_pct"].alias("ctr_pct"))


def client_performance(mart: DataFrame) -> DataFrame:
    """Per advertiser (names compared exactly): campaigns, budget, spend, budget spent, CPA, CTR."""
    per_client = mart.groupBy("client_name").agg(
        F.count(F.lit(1)).alias("campaigns"),
        F.sum("budget_gbp").alias("budget_gbp"),
        F.sum("impressions").alias("impressions"),
        F.sum("clicks").alias("clicks"),
        F.sum("conversions").alias("conversions"),
        F.sum("spend_gbp").cast(MONEY).alias("spend_gbp"))
    m = cost_metrics()
    pence = pounds_to_pence(F.col("spend_gbp"))
    return per_client.select(
        "client_name", "campaigns", "budget_gbp", "impressions", "clicks", "conversions", "spend_gbp",
        exact_round(pence, F.col("budget_gbp"), 1).alias("budget_spent_pct"),
        m["cpa_gbp"].alias("cpa_gbp"), m["ctr_pct"].alias("ctr_pct"))


def client_channel_mix(mart: DataFrame) -> DataFrame:
    """Each advertiser's spend per channel, as amounts and as shares of its total."""
    pairs = mart.groupBy("client_name", "channel_name").agg(
        F.sum("spend_gbp").cast(MONEY).alias("spend_gbp"))
    totals = pairs.groupBy("client_name").agg(F.sum("spend_gbp").alias("_client_total"))
    j = null_safe_join(pairs, totals, ["client_name"])
    share = exact_round(pounds_to_pence(F.col("spend_gbp")) * F.lit(100),
                        pounds_to_pence(F.col("_client_total")), 1)
    return j.select("client_name", "channel_name", "spend_gbp", share.alias("share_pct"))


def weekday_weekend_performance(fact: DataFrame, date_dim: DataFrame) -> DataFrame:
    """Weekday against weekend delivery per channel over the calendar's dates."""
    days = date_dim.select("date_key", "is_weekend")
    j = fact.join(days, "date_key", "inner")
    agg = j.groupBy("channel_key", "is_weekend").agg(
        F.count(F.lit(1)).alias("fact_rows"),
        F.sum("impressions").alias("impressions"),
        F.sum("clicks").alias("clicks"),
        F.sum("spend_gbp").cast(MONEY).alias("spend_gbp"))
    m = cost_metrics()
    return agg.select("channel_key", "is_weekend", "fact_rows", "impressions", "clicks", "spend_gbp",
                      m["ctr_pct"].alias("ctr_pct"), m["cpm_gbp"].alias("cpm_gbp"))


def spend_rollup(fact: DataFrame, campaign_dim: DataFrame) -> DataFrame:
    """Spend and impressions from campaign up to channel, channel group and grand total.

    The fact is first reduced to one row per campaign, then rolled up, so the
    rollup's row expansion runs over campaigns rather than fact rows.
    """
    per_campaign = fact.groupBy("campaign_key").agg(
        F.sum("spend_gbp").alias("spend_gbp"), F.sum("impressions").alias("impressions"))
    named = per_campaign.join(
        campaign_dim.select("campaign_key", "channel_group", "channel_name"), "campaign_key", "left")
    rolled = named.rollup("channel_group", "channel_name", "campaign_key").agg(
        F.grouping_id().alias("_gid"),
        F.sum("spend_gbp").cast(MONEY).alias("spend_gbp"),
        F.sum("impressions").alias("impressions"))
    level = (F.when(F.col("_gid") == 0, 0).when(F.col("_gid") == 1, 1)
             .when(F.col("_gid") == 3, 2).otherwise(3))
    return rolled.select(level.cast("int").alias("grouping_level"), "channel_group", "channel_name",
                         "campaign_key", "spend_gbp", "impressions")


def flight_week_cohorts(fact: DataFrame, campaign_dim: DataFrame) -> DataFrame:
    """Spend and conversions by start-month cohort and week of flight (week 1 = days 0-6)."""
    starts = campaign_dim.where(F.col("start_date").isNotNull()).select("campaign_key", "start_date")
    j = fact.where(F.col("event_date").isNotNull()).join(starts, "campaign_key")
    week = (F.floor(F.datediff("event_date", "start_date") / F.lit(7)) + 1).cast("int")
    return (j.groupBy(month_start("start_date").alias("cohort_month"), week.alias("flight_week"))
            .agg(F.count_distinct("campaign_key").alias("campaigns"),
                 F.sum("spend_gbp").cast(MONEY).alias("spend_gbp"),
                 F.sum("conversions").alias("conversions")))


def channel_cpc_percentiles(mart: DataFrame, campaign_dim: DataFrame,
                            percentiles: tuple[int, ...] = (50, 90)) -> DataFrame:
    """Exact nearest-rank percentiles of campaign CPC per channel.

    Values are ranked inside each channel over range partitions (a channel's
    campaigns may span many tasks); the p-th percentile is the value at position
    ceil(p/100 * n), found by integer arithmetic.
    """
    vals = (mart.where(F.col("cpc_gbp").isNotNull()).select("campaign_key", "cpc_gbp")
            .join(campaign_dim.select("campaign_key", "channel_key"), "campaign_key"))
    ranked = rank_within_group(vals, ["channel_key"], [F.col("cpc_gbp").asc(), F.col("campaign_key").asc()],
                               "_pos")
    counts = vals.groupBy("channel_key").agg(F.count(F.lit(1)).alias("n_campaigns"))
    j = null_safe_join(ranked, counts, ["channel_key"])
    aggs = []
    for p in percentiles:
        target = F.call_function("div", F.col("n_campaigns") * F.lit(p) + F.lit(99), F.lit(100))
        aggs.append(F.max(F.when(F.col("_pos") == target, F.col("cpc_gbp"))).alias(f"p{p}_cpc_gbp"))
    return j.groupBy("channel_key").agg(F.first("n_campaigns").alias("n_campaigns"), *aggs)


def daily_campaign_spend(fact: DataFrame) -> DataFrame:
    """Fact reduced to one row per (campaign_key, event_date): spend (NULLs skipped) and row count.

    Per-campaign windows run over this daily grain, which has at most one row
    per calendar day, so a campaign with many rows per day stays small.
    """
    # Sums of whole pence take half the memory of decimal ones.
    return (fact.where(F.col("event_date").isNotNull())
            .groupBy("campaign_key", "event_date")
            .agg(F.sum(pounds_to_pence("spend_gbp")).alias("_pence"), F.count(F.lit(1)).alias("day_rows"))
            .select("campaign_key", "event_date", pence_to_pounds("_pence").alias("day_spend"), "day_rows"))


def cumulative_pacing_curve(fact: DataFrame, campaign_dim: DataFrame) -> DataFrame:
    """Cumulative spend against budget per campaign and delivery day, beside flight elapsed."""
    daily = daily_campaign_spend(fact)
    w = Window.partitionBy("campaign_key").orderBy("event_date").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    cum = daily.select(
        "campaign_key", "event_date",
        F.coalesce(F.col("day_spend"), F.lit(0)).cast(MONEY).alias("daily_spend_gbp"),
        F.coalesce(F.sum("day_spend").over(w), F.lit(0)).cast(MONEY).alias("cumulative_spend_gbp"))
    d = campaign_dim.select("campaign_key", "budget_gbp", "start_date", "flight_length_days")
    j = cum.join(d, "campaign_key", "left")
    elapsed_days = F.datediff("event_date", "start_date") + 1
    return j.select(
        "campaign_key", "event_date", "daily_spend_gbp", "cumulative_spend_gbp",
        exact_round(pounds_to_pence(F.col("cumulative_spend_gbp")), F.col("budget_gbp"), 1)
        .alias("cumulative_spent_pct"),
        exact_round(elapsed_days * F.lit(100), F.col("flight_length_days"), 1).alias("ideal_elapsed_pct"))


def campaign_delivery_calendar(fact: DataFrame, campaign_dim: DataFrame) -> DataFrame:
    """Per campaign and flight day: whether it delivered, its spend and its share of budget so far.

    Spend dated before the flight counts into the share. Campaigns without a start or end, or
    that end before they start, have no days.
    """
    flights = campaign_dim.where(F.col("start_date") <= F.col("end_date"))
    days = flights.select("campaign_key", F.explode(F.sequence("start_date", "end_date")).alias("event_date"),
                          F.lit(True).alias("in_flight"))
    # Both sides have a row per campaign and day, so a campaign's window holds its days only.
    both = days.join(daily_campaign_spend(fact).withColumn("delivered", F.lit(True)),
                     ["campaign_key", "event_date"], "full")
    so_far = F.coalesce(F.sum("day_spend").over(
        Window.partitionBy("campaign_key").orderBy("event_date")), F.lit(0)).cast(MONEY)
    summed = both.select("campaign_key", "event_date", "in_flight", "delivered", "day_spend",
                         so_far.alias("so_far")).where("in_flight")
    return summed.join(flights.select("campaign_key", "budget_gbp"), "campaign_key").select(
        "campaign_key", F.col("event_date").alias("flight_date"),
        F.coalesce("delivered", F.lit(False)).alias("delivered"),
        F.coalesce("day_spend", F.lit(0)).cast(MONEY).alias("spend_gbp"),
        exact_round(pounds_to_pence(F.col("so_far")), F.col("budget_gbp"), 1)
        .alias("cumulative_spent_pct"))


def rolling_7day_spend(fact: DataFrame) -> DataFrame:
    """Spend, delivery days and rows over the seven calendar days ending each delivery day."""
    daily = daily_campaign_spend(fact).withColumn("_day", F.unix_date("event_date"))
    w = Window.partitionBy("campaign_key").orderBy("_day").rangeBetween(-6, 0)
    return daily.select(
        "campaign_key", "event_date",
        F.coalesce(F.sum("day_spend").over(w), F.lit(0)).cast(MONEY).alias("spend_7d_gbp"),
        F.count(F.lit(1)).over(w).alias("days_7d"),
        F.sum("day_rows").over(w).cast("long").alias("rows_7d"))


def delivery_gaps(fact: DataFrame, campaign_dim: DataFrame, start: str = "2026-01-01",
                  end: str = "2026-12-31") -> DataFrame:
    """Maximal runs of undelivered flight days, the flight clipped to [start, end].

    Only delivered days are materialised: two sentinel days just outside the
    clipped flight are added, and each gap lies between consecutive days.
    """
    lo, hi = F.to_date(F.lit(start)), F.to_date(F.lit(end))
    flights = (campaign_dim.where(F.col("start_date").isNotNull() & F.col("end_date").isNotNull()
                                  & (F.col("start_date") <= F.col("end_date")))
               .select("campaign_key", F.greatest("start_date", lo).alias("clip_start"),
                       F.least("end_date", hi).alias("clip_end"))
               .where(F.col("clip_start") <= F.col("clip_end")))
    delivered = (fact.where(F.col("event_date").isNotNull())
                 .select("campaign_key", "event_date").distinct()
                 .join(flights, "campaign_key")
                 .where(F.col("event_date").between(F.col("clip_start"), F.col("clip_end")))
                 .select("campaign_key", F.col("event_date").alias("day")))
    sentinels = flights.select("campaign_key", F.date_sub("clip_start", 1).alias("day")).unionByName(
        flights.select("campaign_key", F.date_add("clip_end", 1).alias("day")))
    days = delivered.unionByName(sentinels)
    w = Window.partitionBy("campaign_key").orderBy("day")
    with_prev = days.select("campaign_key", "day", F.lag("day").over(w).alias("prev"))
    gaps = with_prev.where(F.col("prev").isNotNull() & (F.datediff("day", "prev") > 1))
    return gaps.select(
        "campaign_key",
        F.date_add("prev", 1).alias("gap_start"),
        F.date_sub("day", 1).alias("gap_end"),
        (F.datediff("day", "prev") - 1).cast("long").alias("gap_days"))


def spend_outside_flight(fact: DataFrame, campaign_dim: DataFrame) -> DataFrame:
    """Fact rows dated before the flight starts or after it ends, with the distance in days.

    Campaigns are few beside fact rows: a task holds its share of them and lets the rows pass,
    instead of sorting these.
    """
    d = campaign_dim.select("campaign_key", "start_date", "end_date").where(
        F.col("start_date").isNotNull() & F.col("end_date").isNotNull())
    j = fact.where(F.col("event_date").isNotNull()).join(d.hint("shuffle_hash"), "campaign_key")
    outside = j.where((F.col("event_date") < F.col("start_date")) | (F.col("event_date") > F.col("end_date")))
    days = F.when(F.col("event_date") < F.col("start_date"), F.datediff("start_date", "event_date")) \
        .otherwise(F.datediff("event_date", "end_date"))
    return outside.select("ad_spend_key", "campaign_key", "event_date", "start_date", "end_date",
                          days.cast("int").alias("days_outside"), "spend_gbp")


def spend_anomalies(fact: DataFrame, min_days: int = 14, window_days: int = 28,
                    sigmas: int = 3) -> DataFrame:
    """Campaign days whose spend exceeds the previous four weeks' mean by over three deviations.

    The comparison is exact: with n baseline days, total S and sum of squares Q
    (in pence), s - mean > k*std  <=>  n*s - S > 0 and (n*s - S)^2 > k^2 (n*Q - S^2).
    """
    daily = daily_campaign_spend(fact).where(F.col("day_spend").isNotNull())
    p = pounds_to_pence(F.col("day_spend")).cast("decimal(38,0)")
    series = daily.select("campaign_key", "event_date", "day_spend", p.alias("_p"),
                          F.unix_date("event_date").alias("_day"))
    w = Window.partitionBy("campaign_key").orderBy("_day").rangeBetween(-window_days, -1)
    stats = series.select(
        "campaign_key", "event_date", "day_spend", "_p",
        F.count(F.lit(1)).over(w).alias("_n"),
        F.sum("_p").over(w).alias("_s"),
        F.sum(F.col("_p") * F.col("_p")).over(w).alias("_q"))
    n = F.col("_n").cast("decimal(38,0)")
    diff = n * F.col("_p") - F.col("_s")
    spread = n * F.col("_q") - F.col("_s") * F.col("_s")
    flagged = stats.where((F.col("_n") >= min_days) & (diff > 0)
                          & (diff * diff > F.lit(sigmas * sigmas) * spread))
    mean = F.col("_s").cast("double") / F.col("_n") / 100.0
    std = F.sqrt(spread.cast("double")) / F.col("_n") / 100.0
    return flagged.select(
        "campaign_key", "event_date", F.col("day_spend").cast(MONEY).alias("spend_gbp"),
        mean.alias("baseline_mean_gbp"), std.alias("baseline_std_gbp"),
        F.when(spread > 0, (F.col("day_spend").cast("double") - mean) / std).alias("z_score"))


def smoothed_campaign_ctr(mart: DataFrame, campaign_dim: DataFrame) -> DataFrame:
    """Shrink each campaign's CTR toward its channel's typical rate (beta-binomial prior).

    Channel mean and variance come from a grouped aggregate joined back, not a
    window, so a channel with many campaigns is combined map-side.
    """
    rows = (mart.where((F.col("impressions") > 0) & F.col("clicks").isNotNull())
            .select("campaign_key", "impressions", "clicks")
            .join(campaign_dim.select("campaign_key", "channel_key"), "campaign_key")
            .withColumn("raw_ctr", F.col("clicks") / F.col("impressions")))
    prior = rows.groupBy("channel_key").agg(F.avg("raw_ctr").alias("_m"),
                                            F.var_pop("raw_ctr").alias("_v"))
    j = null_safe_join(rows, prior, ["channel_key"])
    m, v = F.col("_m"), F.col("_v")
    k = m * (1 - m) / v - 1
    smoothed = F.when((v > 0) & (m * (1 - m) > v),
                      (F.col("clicks") + m * k) / (F.col("impressions") + m * k + (1 - m) * k)) \
        .otherwise(F.col("raw_ctr"))
    return j.select("campaign_key", "channel_key", "impressions", "clicks", "raw_ctr",
                    smoothed.alias("smoothed_ctr"))


def channel_weekly_pacing(fact: DataFrame, staged_campaigns: DataFrame) -> DataFrame:
    """Per booked channel and week (Monday start): spend against the pro-rata budget in flight.

    A campaign's budget is spread evenly over its flight days, so a week holds
    budget * (flight days in the week) / (flight length). Campaigns with a
    reversed flight, no dates or no positive budget contribute no budget. Spend
    and budget are combined with a union and one grouped aggregate.
    """
    week = F.date_trunc("week", F.col("event_date")).cast("date")
    spend = (fact.where(F.col("event_date").isNotNull())
             .groupBy("channel_key", week.alias("week_start"))
             .agg(F.sum("spend_gbp").alias("spend_gbp"),
                  F.count_distinct("campaign_key").alias("delivering_campaigns"))
             .select("channel_key", "week_start", "spend_gbp", "delivering_campaigns",
                     F.lit(None).cast("double").alias("budget"), F.lit(0).cast("long").alias("in_flight")))
    flights = staged_campaigns.where(
        F.col("start_date").isNotNull() & F.col("end_date").isNotNull()
        & (F.col("start_date") <= F.col("end_date")) & (F.col("budget_gbp") > 0))
    # One row per campaign and week of its flight: bounded by the flight's length.
    weeks = flights.select(
        F.col("channel_id").alias("channel_key"), "start_date", "end_date", "budget_gbp",
        "flight_length_days",
        F.explode(F.sequence(F.date_trunc("week", "start_date").cast("date"),
                             F.date_trunc("week", "end_date").cast("date"),
                             F.expr("INTERVAL 7 DAYS"))).alias("week_start"))
    overlap = (F.datediff(F.least(F.col("end_date"), F.date_add("week_start", 6)),
                          F.greatest(F.col("start_date"), F.col("week_start"))) + 1)
    budget = weeks.select(
        "channel_key", "week_start", F.lit(None).cast("decimal(18,2)").alias("spend_gbp"),
        F.lit(0).cast("long").alias("delivering_campaigns"),
        (F.col("budget_gbp") * overlap / F.col("flight_length_days")).cast("double").alias("budget"),
        F.lit(1).cast("long").alias("in_flight"))
    both = spend.unionByName(budget).groupBy("channel_key", "week_start").agg(
        F.sum("in_flight").alias("campaigns_in_flight"),
        F.sum("delivering_campaigns").alias("delivering_campaigns"),
        F.sum("budget").alias("pro_rata_budget_gbp"),
        F.sum("spend_gbp").cast("decimal(18,2)").alias("spend_gbp"))
    pacing = F.when(F.col("pro_rata_budget_gbp") > 0,
                    F.col("spend_gbp").cast("double") * 100 / F.col("pro_rata_budget_gbp"))
    return both.select("channel_key", "week_start", "campaigns_in_flight", "delivering_campaigns",
                       "pro_rata_budget_gbp", "spend_gbp", pacing.alias("pacing_pct"))


def late_landing_by_platform(fact: DataFrame, campaign_dim: DataFrame, late_after_days: int = 3,
                             very_late_after_days: int = 7) -> DataFrame:
    """Per ad platform and event month: fact rows, rows landing late and very late, and the late share.

    The platform is the campaign's channel's (NULL when the channel is unknown,
    a group of its own). late_share_pct = 100 * late rows / rows, two decimals,
    rounded exactly. Rows without an event date or a landing time are left out. Tasks hold their
    share of the campaigns and don't sort the fact rows.
    """
    rows = fact.where(F.col("event_date").isNotNull() & F.col("load_lag_days").isNotNull()).join(
        campaign_dim.select("campaign_key", "platform").hint("shuffle_hash"), "campaign_key", "left")
    per_month = rows.groupBy("platform", month_start("event_date").alias("month_start")).agg(
        F.count(F.lit(1)).alias("fact_rows"),
        F.count_if(F.col("load_lag_days") > late_after_days).alias("late_rows"),
        F.count_if(F.col("load_lag_days") > very_late_after_days).alias("very_late_rows"),
        F.max("load_lag_days").alias("max_lag_days"))
    return per_month.select(
        "platform", "month_start", "fact_rows", "late_rows", "very_late_rows", "max_lag_days",
        exact_round(F.col("late_rows") * 100, F.col("fact_rows"), 2).alias("late_share_pct"))


def client_monthly_budget_utilisation(fact: DataFrame, staged_campaigns: DataFrame) -> DataFrame:
    """Per advertiser and month: spend against the pro-rata budget of its campaigns in flight.

    Budgets are spread evenly over flight days as in channel_weekly_pacing;
    advertiser names are compared exactly and NULL is a group of its own.
    """
    clients = staged_campaigns.select("campaign_id", "client_name")
    spend = (fact.where(F.col("event_date").isNotNull())
             .join(clients, fact["campaign_key"] == clients["campaign_id"])
             .groupBy("client_name", month_start("event_date").alias("month_start"))
             .agg(F.sum("spend_gbp").alias("spend_gbp"))
             .select("client_name", "month_start", "spend_gbp", F.lit(None).cast("double").alias("budget"),
                     F.lit(0).cast("long").alias("in_flight")))
    flights = staged_campaigns.where(
        F.col("start_date").isNotNull() & F.col("end_date").isNotNull()
        & (F.col("start_date") <= F.col("end_date")) & (F.col("budget_gbp") > 0))
    # One row per campaign and month of its flight: bounded by the flight's length.
    months = flights.select(
        "client_name", "start_date", "end_date", "budget_gbp", "flight_length_days",
        F.explode(F.sequence(month_start("start_date"), month_start("end_date"),
                             F.expr("INTERVAL 1 MONTH"))).alias("month_start"))
    overlap = (F.datediff(F.least(F.col("end_date"), F.last_day("month_start")),
                          F.greatest(F.col("start_date"), F.col("month_start"))) + 1)
    budget = months.select(
        "client_name", "month_start", F.lit(None).cast("decimal(18,2)").alias("spend_gbp"),
        (F.col("budget_gbp") * overlap / F.col("flight_length_days")).cast("double").alias("budget"),
        F.lit(1).cast("long").alias("in_flight"))
    both = spend.unionByName(budget).groupBy("client_name", "month_start").agg(
        F.sum("in_flight").alias("campaigns_in_flight"),
        F.sum("budget").alias("pro_rata_budget_gbp"),
        F.sum("spend_gbp").cast(MONEY).alias("spend_gbp"))
    utilisation = F.when(F.col("pro_rata_budget_gbp") > 0,
                         F.col("spend_gbp").cast("double") * 100 / F.col("pro_rata_budget_gbp"))
    return both.select("client_name", "month_start", "campaigns_in_flight", "pro_rata_budget_gbp",
                       "spend_gbp", utilisation.alias("utilisation_pct"))
