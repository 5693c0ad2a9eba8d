"""The warehouse's models wired together, and its stored build.

`Models` composes the lazy DataFrames of one landing area (staging, dimensions,
fact, mart). `build_warehouse` writes the dimensions, the partitioned fact, the
pacing mart and a budget snapshot to a storage folder and runs the data checks.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from pacehouse.operators.dimensions import (
    CALENDAR_END,
    CALENDAR_START,
    dim_campaign,
    dim_channel,
    dim_date,
)
from pacehouse.operators.fact import FACT_COLUMNS, FACT_SCHEMA, fct_ad_performance
from pacehouse.operators.pacing import campaign_pacing_mart
from pacehouse.operators.staging import stg_ad_spend, stg_campaigns, stg_channels
from pacehouse.sources.feeds import Feeds, publish_table, read_table


class Models:
    """Lazy models over the raw feeds in `base_dir`."""

    def __init__(self, spark: SparkSession, base_dir: str,
                 calendar: tuple[dt.date, dt.date] = (CALENDAR_START, CALENDAR_END)):
        self.spark = spark
        self.feeds = Feeds(spark, base_dir)
        self.calendar = calendar

    @cached_property
    def staged_channels(self) -> DataFrame:
        return stg_channels(self.feeds.channels)

    @cached_property
    def staged_campaigns(self) -> DataFrame:
        return stg_campaigns(self.feeds.campaigns)

    @cached_property
    def staged_spend(self) -> DataFrame:
        return stg_ad_spend(self.feeds.spend)

    @cached_property
    def channel_dim(self) -> DataFrame:
        return dim_channel(self.staged_channels)

    @cached_property
    def campaign_dim(self) -> DataFrame:
        return dim_campaign(self.staged_campaigns, self.staged_channels)

    @cached_property
    def date_dim(self) -> DataFrame:
        return dim_date(self.spark, *self.calendar)

    @cached_property
    def fact(self) -> DataFrame:
        return fct_ad_performance(self.staged_spend, self.staged_campaigns)

    def fact_of(self, raw_spend: DataFrame) -> DataFrame:
        """The fact built from another slice of the spend feed."""
        return fct_ad_performance(stg_ad_spend(raw_spend), self.staged_campaigns)

    @cached_property
    def mart(self) -> DataFrame:
        return campaign_pacing_mart(self.fact, self.campaign_dim)


@dataclass(frozen=True)
class WarehousePaths:
    """Where a stored warehouse keeps its tables."""

    root: str

    def table(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    @property
    def channel_dim(self) -> str:
        return self.table("dim_channel")

    @property
    def campaign_dim(self) -> str:
        return self.table("dim_campaign")

    @property
    def date_dim(self) -> str:
        return self.table("dim_date")

    @property
    def fact(self) -> str:
        return self.table("fct_ad_performance")

    @property
    def mart(self) -> str:
        return self.table("mart_campaign_pacing")

    @property
    def snapshot(self) -> str:
        return self.table("snap_campaign_budget")

    @property
    def checks(self) -> str:
        return self.table("data_checks")


def write_fact(fact: DataFrame, path: str) -> None:
    """Replace the stored fact whole, partitioned by event date."""
    publish_table(fact.select(*FACT_COLUMNS), path, partition_by=["event_date"])


def read_fact(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, FACT_SCHEMA, FACT_COLUMNS)


def store_and_read(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write a table in full and return a DataFrame over the stored copy."""
    columns = df.columns
    publish_table(df, path)
    return read_table(spark, path, df.schema, columns)
