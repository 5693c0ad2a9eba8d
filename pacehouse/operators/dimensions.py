"""Dimensions: channel, campaign and calendar."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pacehouse.functions.columns import calendar_names, calendar_parts, date_key, is_weekend

CALENDAR_START = dt.date(2026, 1, 1)
CALENDAR_END = dt.date(2027, 1, 1)

CHANNEL_DIM_COLUMNS = ["channel_key", "channel_id", "channel_name", "channel_group", "platform"]

CAMPAIGN_DIM_COLUMNS = ["campaign_key", "campaign_id", "campaign_name", "client_name",
                        "campaign_status", "budget_gbp", "start_date", "end_date",
                        "flight_length_days", "channel_key", "channel_id", "channel_name",
                        "channel_group", "platform"]

DATE_DIM_COLUMNS = ["date_key", "date_day", "calendar_year", "calendar_month", "month_name",
                    "calendar_quarter", "iso_week", "day_name", "is_weekend"]


def dim_channel(channels: DataFrame) -> DataFrame:
    """Channel dimension: the natural id repeated as the channel key."""
    return channels.select(F.col("channel_id").alias("channel_key"), "channel_id", "channel_name",
                           "channel_group", "platform")


def dim_campaign(campaigns: DataFrame, channels: DataFrame) -> DataFrame:
    """Campaign dimension: staged campaigns with their channel's attributes.

    A left join keeps every campaign. The channel key and id come from the
    channel side, so an unknown (or NULL) channel id leaves all five channel
    columns NULL. The channel list is a small reference table, so the planner
    broadcasts it once its measured size is under the broadcast threshold.
    """
    c = campaigns.alias("c")
    ch = channels.alias("ch")
    return c.join(ch, F.col("c.channel_id") == F.col("ch.channel_id"), "left").select(
        F.col("c.campaign_id").alias("campaign_key"),
        F.col("c.campaign_id"),
        F.col("c.campaign_name"),
        F.col("c.client_name"),
        F.col("c.campaign_status"),
        F.col("c.budget_gbp"),
        F.col("c.start_date"),
        F.col("c.end_date"),
        F.col("c.flight_length_days"),
        F.col("ch.channel_id").alias("channel_key"),
        F.col("ch.channel_id").alias("channel_id"),
        F.col("ch.channel_name"),
        F.col("ch.channel_group"),
        F.col("ch.platform"),
    )


def date_spine(spark: SparkSession, start: dt.date = CALENDAR_START,
               end: dt.date = CALENDAR_END) -> DataFrame:
    """One row per day of [start, end); no rows when end <= start."""
    days = max((end - start).days, 0)
    return spark.range(0, days, 1, 1).select(
        F.date_add(F.lit(start), F.col("id").cast("int")).alias("date_day"))


def dim_date(spark: SparkSession, start: dt.date = CALENDAR_START,
             end: dt.date = CALENDAR_END) -> DataFrame:
    """Calendar dimension over [start, end), by default the year 2026."""
    d = F.col("date_day")
    parts, names = calendar_parts(d), calendar_names(d)
    return date_spine(spark, start, end).select(
        date_key(d).alias("date_key"),
        d,
        parts["calendar_year"].alias("calendar_year"),
        parts["calendar_month"].alias("calendar_month"),
        names["month_name"].alias("month_name"),
        parts["calendar_quarter"].alias("calendar_quarter"),
        parts["iso_week"].alias("iso_week"),
        names["day_name"].alias("day_name"),
        is_weekend(d).alias("is_weekend"),
    )
