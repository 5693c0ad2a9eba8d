"""Staging models: one lazy projection per raw feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pacehouse.functions.columns import (
    clean_status,
    flight_length_days,
    pence_to_pounds,
    surrogate_key,
)

STAGED_CAMPAIGN_COLUMNS = ["campaign_id", "campaign_name", "client_name", "channel_id", "start_date",
                           "end_date", "budget_gbp", "campaign_status", "flight_length_days"]

STAGED_SPEND_COLUMNS = ["ad_spend_key", "event_date", "campaign_id", "impressions", "clicks",
                        "conversions", "spend_gbp", "loaded_at"]


def stg_channels(raw: DataFrame) -> DataFrame:
    """Staged channels: the four reference columns, unchanged."""
    return raw.select("channel_id", "channel_name", "channel_group", "platform")


def stg_campaigns(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Staged campaigns: status trimmed of blanks and upper-cased, inclusive flight length added.

    `keep` names further input columns to carry along (an extract's date, say).
    """
    return raw.select(
        "campaign_id", "campaign_name", "client_name", "channel_id", "start_date", "end_date",
        "budget_gbp",
        clean_status("status").alias("campaign_status"),
        flight_length_days("start_date", "end_date").alias("flight_length_days"),
        *keep,
    )


def stg_ad_spend(raw: DataFrame) -> DataFrame:
    """Staged spend: a hashed key over (event_date, campaign_id) and spend in pounds.

    Every row is kept; repeats and restatements are left for the data checks.
    """
    return raw.select(
        surrogate_key("event_date", "campaign_id").alias("ad_spend_key"),
        "event_date", "campaign_id", "impressions", "clicks", "conversions",
        pence_to_pounds("spend_pence").alias("spend_gbp"),
        F.col("loaded_at"),
    )
