"""Audits of the raw spend feed: landing lags, repeats, restatements and landing volume."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pacehouse.functions.columns import exact_round, pence_to_pounds, pounds_to_pence
from pacehouse.sources.feeds import SPEND_COLUMNS

MEASURES = ["impressions", "clicks", "conversions", "spend_pence"]


def load_lag_distribution(fact: DataFrame) -> DataFrame:
    """Fact rows per load lag in days, with exact shares and cumulative shares.

    The running total runs over the aggregated lags (one row per distinct lag, a
    few hundred at most), not over fact rows.
    """
    per_lag = (fact.where(F.col("load_lag_days").isNotNull())
               .groupBy("load_lag_days").agg(F.count(F.lit(1)).alias("fact_rows")))
    everything = Window.partitionBy(F.lit(0))
    running = everything.orderBy("load_lag_days").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total = F.sum("fact_rows").over(everything)
    cumulative = F.sum("fact_rows").over(running)
    return per_lag.select(
        "load_lag_days", "fact_rows",
        exact_round(F.col("fact_rows") * F.lit(100), total, 2).alias("share_pct"),
        exact_round(cumulative * F.lit(100), total, 2).alias("cumulative_share_pct"))


def duplicate_deliveries(raw_spend: DataFrame) -> DataFrame:
    """Spend rows delivered more than once with every value identical (NULL equals NULL)."""
    return (raw_spend.groupBy(*SPEND_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1))


def restated_spend_rows(raw_spend: DataFrame) -> DataFrame:
    """Campaign-days delivered with differing figures: versions, deliveries and landing times.

    Two grouped aggregates: first per distinct figures (a version), then per
    campaign-day; both combine map-side, so a busy campaign-day is reduced
    before it is shuffled.
    """
    keyed = raw_spend.where(F.col("event_date").isNotNull() & F.col("campaign_id").isNotNull())
    versions = keyed.groupBy("event_date", "campaign_id", *MEASURES).agg(
        F.count(F.lit(1)).alias("_rows"),
        F.min("loaded_at").alias("_first"),
        F.max("loaded_at").alias("_last"))
    per_day = versions.groupBy("event_date", "campaign_id").agg(
        F.count(F.lit(1)).alias("versions"),
        F.sum("_rows").cast("long").alias("deliveries"),
        F.min("_first").alias("first_loaded_at"),
        F.max("_last").alias("last_loaded_at"),
        F.min("spend_pence").alias("min_spend_pence"),
        F.max("spend_pence").alias("max_spend_pence"))
    return per_day.where(F.col("versions") >= 2)


def landing_volume_by_day(raw_spend: DataFrame, late_after_days: int = 3) -> DataFrame:
    """Per landing day: rows, campaigns, event-date range and rows landing late."""
    landed = raw_spend.where(F.col("loaded_at").isNotNull()).withColumn(
        "landing_date", F.to_date("loaded_at"))
    late = F.col("event_date").isNotNull() & (F.datediff("landing_date", "event_date") > late_after_days)
    return landed.groupBy("landing_date").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_distinct("campaign_id").alias("campaigns"),
        F.min("event_date").alias("min_event_date"),
        F.max("event_date").alias("max_event_date"),
        F.count_if(late).alias("late_rows"))


def restatement_impact(fact: DataFrame) -> DataFrame:
    """Per campaign and month: spend as first delivered against spend as last delivered.

    For each campaign-day the first delivery is the row with its earliest
    loaded_at and the last delivery the row with its latest; exact repeats count once.
    Where several different rows landed at one instant, the day is made of separate rows
    and not of restatements. Such days are left out of the comparison and totalled in
    `separate_days` and `separate_spend_gbp`, so no spend disappears.
    """
    rows = (fact.where(F.col("event_date").isNotNull() & F.col("loaded_at").isNotNull())
            .select("campaign_key", "event_date", "impressions", "clicks", "conversions",
                    pounds_to_pence("spend_gbp").alias("_pence"), "loaded_at").distinct())
    # Once repeats are gone, a campaign's month is small. The groupings below all lie within one,
    # so the rows move once for the three of them.
    month = ["campaign_key", "month_start"]
    landings = rows.repartition("campaign_key", F.trunc("event_date", "month")).withColumn(
        "month_start", F.trunc("event_date", "month")).groupBy(*month, "event_date", "loaded_at").agg(
        F.count(F.lit(1)).alias("_rows"), F.sum("_pence").alias("_spend"))
    per_key = landings.groupBy(*month, "event_date").agg(
        (F.max("_rows") > 1).alias("_separate"), F.sum("_spend").alias("_all"),
        F.min_by("_spend", "loaded_at").alias("_first"), F.max_by("_spend", "loaded_at").alias("_last"))
    compared = ~F.col("_separate")
    changed = compared & ~F.col("_first").eqNullSafe(F.col("_last"))
    return (per_key.groupBy(*month)
            .agg(F.count(F.lit(1)).alias("campaign_days"),
                 F.count_if(changed).alias("restated_days"),
                 pence_to_pounds(F.sum(F.when(compared, F.col("_first")))).alias("first_spend_gbp"),
                 pence_to_pounds(F.sum(F.when(compared, F.col("_last")))).alias("last_spend_gbp"),
                 F.count_if("_separate").alias("separate_days"),
                 pence_to_pounds(F.sum(F.when(F.col("_separate"), F.col("_all"))))
                 .alias("separate_spend_gbp"))
            .withColumn("change_gbp", (F.col("last_spend_gbp") - F.col("first_spend_gbp"))
                        .cast("decimal(18,2)")))


def overspend_causes(fact: DataFrame, failures: DataFrame, limit_pct: float = 110) -> DataFrame:
    """For each campaign over budget, the spend that repeated and outdated rows account for.

    Repeated rows are all but one of rows equal in every column. Of the rest, a row is
    superseded if its spend key has a row that landed later; one without a landing time is
    the earliest. The cause is `pacing` if the budget is exceeded without them as well.
    """
    keys = failures.select("campaign_key")
    rows = fact.join(keys, "campaign_key", "left_semi")
    distinct = rows.groupBy(*fact.columns).agg((F.count(F.lit(1)) - 1).alias("_copies"))
    # A missing landing time sorts before every other one.
    landed = F.struct(F.col("loaded_at").isNotNull(), F.col("loaded_at"))
    latest = distinct.groupBy("ad_spend_key").agg(F.max(landed).alias("_latest"))
    outdated = F.when(~landed.eqNullSafe(F.col("_latest")), F.col("spend_gbp"))
    sums = distinct.join(latest, "ad_spend_key").groupBy("campaign_key").agg(
        F.sum(F.col("spend_gbp") * F.col("_copies")).alias("_repeated"),
        F.sum(outdated).alias("_superseded"))
    found = failures.join(sums, "campaign_key").select(
        *failures.columns, *[F.coalesce(f"_{c}", F.lit(0)).cast("decimal(18,2)")
                             .alias(f"{c}_spend_gbp") for c in ("repeated", "superseded")])
    net = (F.col("spend_gbp") - F.col("repeated_spend_gbp") - F.col("superseded_spend_gbp"))
    return found.withColumn("net_spent_pct", exact_round(
        pounds_to_pence(net.cast("decimal(18,2)")), F.col("budget_gbp"), 1)).withColumn(
        "cause", F.when(F.col("net_spent_pct") > limit_pct, "pacing").otherwise("duplicated rows"))


def extract_budget_drift(extracts: DataFrame) -> DataFrame:
    """Per campaign across the monthly booking extracts: first and last budget and changes.

    Repeated extract rows count once; a change is a pair of consecutive extracts
    of the campaign whose budgets differ (NULL and a value differ). Each
    campaign has one row per monthly extract, so its window stays small.
    """
    rows = extracts.where(F.col("campaign_id").isNotNull()).select(
        "campaign_id", "extract_date", "budget_gbp").distinct()
    w = Window.partitionBy("campaign_id").orderBy("extract_date")
    seq = rows.select("campaign_id", "extract_date", "budget_gbp",
                      F.lag("budget_gbp").over(w).alias("_prev"),
                      F.lag("extract_date").over(w).alias("_prev_date"),
                      F.row_number().over(w).alias("_n"),
                      F.row_number().over(Window.partitionBy("campaign_id").orderBy(F.desc("extract_date")))
                      .alias("_m"))
    return seq.groupBy("campaign_id").agg(
        F.count(F.lit(1)).alias("extracts"),
        F.min("extract_date").alias("first_extract_date"),
        F.max("extract_date").alias("last_extract_date"),
        F.max(F.when(F.col("_n") == 1, F.col("budget_gbp"))).alias("first_budget_gbp"),
        F.max(F.when(F.col("_m") == 1, F.col("budget_gbp"))).alias("last_budget_gbp"),
        F.count_if(F.col("_prev_date").isNotNull() & ~F.col("_prev").eqNullSafe(F.col("budget_gbp")))
        .alias("budget_changes"))
