"""The daily spend fact."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pacehouse.functions.columns import date_key, load_lag_days, surrogate_key, to_date_lit

FACT_COLUMNS = ["ad_spend_key", "date_key", "campaign_key", "channel_key", "event_date",
                "impressions", "clicks", "conversions", "spend_gbp", "loaded_at", "load_lag_days"]

FACT_SCHEMA = T.StructType([
    T.StructField("ad_spend_key", T.StringType()),
    T.StructField("date_key", T.IntegerType()),
    T.StructField("campaign_key", T.LongType()),
    T.StructField("channel_key", T.LongType()),
    T.StructField("event_date", T.DateType()),
    T.StructField("impressions", T.LongType()),
    T.StructField("clicks", T.LongType()),
    T.StructField("conversions", T.LongType()),
    T.StructField("spend_gbp", T.DecimalType(18, 2)),
    T.StructField("loaded_at", T.TimestampNTZType()),
    T.StructField("load_lag_days", T.IntegerType()),
])

# The columns of a fact row from which `with_derived` computes the others.
BASE_COLUMNS = [c for c in FACT_COLUMNS if c not in ("ad_spend_key", "date_key", "load_lag_days")]
BASE_SCHEMA = T.StructType([f for f in FACT_SCHEMA.fields if f.name in BASE_COLUMNS])
# What `ad_spend_key` is a hash of.
KEY_COLUMNS = ["event_date", "campaign_key"]


def with_derived(rows: DataFrame) -> DataFrame:
    """Whole fact rows from their base columns.

    The hashed key is most of a row's size and can't be compressed much. It is computed last,
    after joins and shuffles, which then move less than half as much.
    """
    return rows.select(
        surrogate_key(*KEY_COLUMNS).alias("ad_spend_key"), date_key("event_date").alias("date_key"),
        *[c for c in FACT_COLUMNS if c in BASE_COLUMNS],
        load_lag_days("event_date", "loaded_at").alias("load_lag_days")).select(*FACT_COLUMNS)


def fct_ad_performance(staged_spend: DataFrame, staged_campaigns: DataFrame) -> DataFrame:
    """Daily spend fact: staged spend joined to its booked campaign.

    The inner equi-join drops spend of unknown or NULL campaigns; repeats and
    spend outside the flight stay. channel_key is the campaign's booked channel.
    The join shuffles both sides on campaign_id unless the campaign side is under
    the broadcast threshold; a campaign holding a large share of rows is split
    by AQE's skew-join handling.
    """
    s = staged_spend.alias("s")
    c = staged_campaigns.select("campaign_id", "channel_id").alias("c")
    return with_derived(s.join(c, F.col("s.campaign_id") == F.col("c.campaign_id"), "inner").select(
        F.col("s.campaign_id").alias("campaign_key"),
        F.col("c.channel_id").alias("channel_key"),
        F.col("s.event_date"),
        F.col("s.impressions"),
        F.col("s.clicks"),
        F.col("s.conversions"),
        F.col("s.spend_gbp"),
        F.col("s.loaded_at"),
    ))


def limit_recent_days(df: DataFrame, days: int = 30, *, target: str = "dev", enabled: bool = False,
                      as_of: dt.date | str | None = None) -> DataFrame:
    """Development build limit: keep rows dated on or after as_of minus `days`.

    Applies only when the target is 'dev' and the limit is enabled; there is no
    upper bound, and the filter reaches the Parquet scan as a pushed predicate.
    """
    if target != "dev" or not enabled:
        return df
    start = F.current_date() if as_of is None else to_date_lit(as_of)
    return df.where(F.col("event_date") >= F.date_sub(start, days))
