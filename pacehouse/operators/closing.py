"""Spend as it was known at a point in time: month-end closes and the spend still to land."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pacehouse.functions.columns import MONEY, exact_round, pounds_to_pence, to_date_lit

# Days back from now on which spend may still be missing.
OPEN_DAYS = 7
# Days before those that show what a campaign usually delivers.
USUAL_DAYS = 28


def month_end_pacing(fact: DataFrame, history: DataFrame, closes: list[dt.date]) -> DataFrame:
    """Each close's pacing from the rows landed before it, and the spend that landed afterwards.

    A close at date t covers deliveries before t and reports what had landed by 00:00 on t,
    against the budget and status then in effect. Rows are first summed per campaign, first
    close that covers them and first close they had landed by, so only these few sums are
    repeated for the later closes. A campaign without a row landed by a close is left out of it.
    """
    dates = F.array(*map(F.lit, sorted(closes))).cast("array<date>")
    sums = fact.groupBy(
        "campaign_key",
        F.get(F.filter(dates, lambda t: t > F.col("event_date")), F.lit(0)).alias("covered"),
        F.get(F.filter(dates, lambda t: t.cast("timestamp_ntz") > F.col("loaded_at")),
              F.lit(0)).alias("landed")).agg(F.sum("spend_gbp").alias("spend_gbp"))
    on_time = F.coalesce(F.col("landed") <= F.col("close_date"), F.lit(False))
    closed = sums.select("*", F.explode(F.filter(dates, lambda t: t >= F.col("covered")))
                         .alias("close_date")).groupBy("close_date", "campaign_key").agg(
        F.bool_or(on_time).alias("reported"),
        *[F.coalesce(F.sum(F.when(rows, F.col("spend_gbp"))), F.lit(0)).cast(MONEY).alias(name)
          for rows, name in ((on_time, "reported_spend_gbp"), (~on_time, "landed_later_gbp"))])
    in_effect = history.select(
        F.col("campaign_id").alias("campaign_key"), "budget_gbp", "campaign_status",
        F.explode(F.filter(dates, lambda t: (t.cast("timestamp_ntz") >= F.col("valid_from")) & (
            F.col("valid_to").isNull() | (t.cast("timestamp_ntz") < F.col("valid_to")))))
        .alias("close_date"))
    return closed.where("reported").join(in_effect, ["close_date", "campaign_key"], "left").select(
        "close_date", "campaign_key", "budget_gbp", "campaign_status", "reported_spend_gbp",
        exact_round(pounds_to_pence("reported_spend_gbp"), F.col("budget_gbp"), 1)
        .alias("reported_spent_pct"), "landed_later_gbp")


def landed_shares(known: DataFrame, today: dt.date) -> list[float]:
    """Share of a day's rows that have landed 1, 2, ... OPEN_DAYS days later.

    Judged by days old enough for all but the latest stragglers to have landed.
    """
    old = known.where(F.col("event_date").between(
        today - dt.timedelta(OPEN_DAYS + USUAL_DAYS), today - dt.timedelta(OPEN_DAYS + 1)))
    row = old.agg(F.count(F.lit(1)), *[F.count_if(F.col("load_lag_days") < age)
                                       for age in range(1, OPEN_DAYS + 1)]).first()
    return [n / max(1, row[0]) for n in row[1:]]


def spend_to_date_estimate(fact: DataFrame, campaigns: DataFrame, today: dt.date) -> DataFrame:
    """Landed spend of each campaign live yesterday, and an estimate with the rows still to land.

    Uses only rows landed before `today`. For each of the last OPEN_DAYS days of the flight, the
    estimate adds the campaign's usual spend on a delivering day, for the part of its usual rows
    that is missing, times the chance that a missing day still lands. That chance follows from
    how often the campaign delivers and from how fast rows land in general.
    """
    now = to_date_lit(today)
    yesterday = F.date_sub(now, 1)
    known = fact.where((F.col("event_date") < now) & (F.col("loaded_at") < now.cast("timestamp_ntz")))
    live = campaigns.where((F.col("start_date") <= yesterday) & (F.col("end_date") >= yesterday)).select(
        F.col("campaign_id").alias("campaign_key"), "start_date")
    age = F.datediff(now, "event_date")
    usual = age.between(OPEN_DAYS + 1, OPEN_DAYS + USUAL_DAYS)
    daily = known.groupBy("campaign_key", "event_date").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("spend_gbp").alias("spend"))

    def total(rows: Column, value: Column) -> Column:
        return F.coalesce(F.sum(F.when(rows, value)), F.lit(0))

    totals = daily.groupBy("campaign_key").agg(
        F.coalesce(F.sum("spend"), F.lit(0)).cast(MONEY).alias("landed_spend_gbp"),
        *[total(when, value).cast("double").alias(f"{span}_{name}")
          for span, when in (("usual", usual), ("all", F.lit(True)))
          for name, value in (("days", F.lit(1)), ("rows", F.col("rows")), ("spend", F.col("spend")))],
        *[total(age == n, F.col("rows")).alias(f"rows_{n}") for n in range(1, OPEN_DAYS + 1)])

    # A campaign too young to have usual days is judged by all its days.
    young = F.col("usual_days") == 0
    days, rows, spend = (F.when(young, F.col(f"all_{c}")).otherwise(F.col(f"usual_{c}"))
                         for c in ("days", "rows", "spend"))
    flight = F.least(F.lit(USUAL_DAYS), F.datediff(now, "start_date") - OPEN_DAYS)
    delivers = F.when(young | (flight < 1), 1.0).otherwise(F.least(F.lit(1.0), days / flight))
    missing = F.lit(0.0)
    for n, landed in enumerate(landed_shares(known, today), 1):
        lands = F.try_divide(delivers * (1 - landed), 1 - delivers * landed)
        part = F.greatest(F.lit(0.0), 1 - F.col(f"rows_{n}") * days / rows)
        in_flight = F.col("start_date") <= F.date_sub(now, n)
        missing = missing + F.when(in_flight, F.coalesce(lands, F.lit(0.0)) * part).otherwise(0.0)
    return totals.join(live, "campaign_key").select(
        "campaign_key", "landed_spend_gbp",
        (F.col("landed_spend_gbp").cast("double") + missing * spend / days).alias("estimated_spend_gbp"))
