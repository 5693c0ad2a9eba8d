"""The full warehouse build: dimensions, fact, mart, budget snapshot and data checks.

`build_warehouse` writes every table under one storage folder. Each table is
replaced whole from the raw feeds (the fact through a new version, so readers
never see it half-written), the mart is computed from the stored fact, and the
snapshot run is recorded by its time, so running the build again on the same
inputs and time leaves every stored table as it was.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pacehouse.functions.columns import to_ts_lit
from pacehouse.operators import history as h
from pacehouse.operators.dimensions import CAMPAIGN_DIM_COLUMNS, CHANNEL_DIM_COLUMNS, DATE_DIM_COLUMNS
from pacehouse.operators.pacing import MART_COLUMNS, campaign_pacing_mart
from pacehouse.operators.quality import quality_report
from pacehouse.plans.checks import CheckedTables, warehouse_checks
from pacehouse.operators.incremental import loaded_before
from pacehouse.plans.fact_store import FactStore
from pacehouse.plans.history import SnapshotStore
from pacehouse.plans.marts import CAMPAIGN_PACING_MART_SQL
from pacehouse.plans.warehouse import Models, WarehousePaths, store_and_read
from pacehouse.session import new_run_dir
from pacehouse.sources import storage

BUILD_AS_OF = "2027-01-05 00:00:00"


def build_warehouse(spark: SparkSession, base_dir: str, root: str, as_of: str = BUILD_AS_OF,
                    incremental: bool = False) -> dict:
    """Build every table of the warehouse under `root`; returns DataFrames over the stored tables.

    An `incremental` build refreshes the stored fact from its cutoff on instead of rebuilding it.
    The names of failed checks are returned as `failed` and stored with the run time; a build with
    any has failed, though its tables stay for inspection.
    """
    m = Models(spark, base_dir)
    paths = WarehousePaths(root)
    channel_dim = store_and_read(spark, m.channel_dim.select(*CHANNEL_DIM_COLUMNS), paths.channel_dim)
    campaign_dim = store_and_read(spark, m.campaign_dim.select(*CAMPAIGN_DIM_COLUMNS), paths.campaign_dim)
    date_dim = store_and_read(spark, m.date_dim.select(*DATE_DIM_COLUMNS), paths.date_dim)
    facts = FactStore(spark, root)
    if incremental:
        facts.incremental(m.fact)
    else:
        facts.full_refresh(m.fact)
    fact = facts.read()
    mart = store_and_read(spark, campaign_pacing_mart(fact, campaign_dim).select(*MART_COLUMNS), paths.mart)
    snapshots = SnapshotStore(spark, root)
    snapshots.apply(h.observations(m.feeds.campaigns, to_ts_lit(as_of)))
    tables = CheckedTables(m.feeds.channels, m.feeds.campaigns, m.feeds.spend, m.staged_channels,
                           m.staged_campaigns, m.staged_spend, date_dim, channel_dim, campaign_dim,
                           fact, mart)
    checks = store_and_read(spark, quality_report(warehouse_checks(tables)), paths.checks)
    failed = sorted(r["check_name"] for r in checks.where("status = 'fail'").collect())
    storage.write_text(spark, f"{root}/build_status.json", json.dumps(
        {"as_of": as_of, "status": "failed" if failed else "passed", "failed_checks": failed}))
    return {"channel_dim": channel_dim, "campaign_dim": campaign_dim, "date_dim": date_dim,
            "fact": fact, "mart": mart, "snapshot": snapshots.read(), "checks": checks,
            "failed": failed}


def warehouse_full_build(spark: SparkSession, base_dir: str) -> DataFrame:
    """Build the whole warehouse from the raw feeds and return the pacing mart."""
    built = build_warehouse(spark, base_dir, new_run_dir(spark, "warehouse_full_build"))
    return built["mart"]


WAREHOUSE_FULL_BUILD_SQL = CAMPAIGN_PACING_MART_SQL

MID_YEAR = "2026-07-01 00:00:00"


def warehouse_incremental_build(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run the everyday build on a warehouse as it stood in mid-2026 and return the pacing mart."""
    root = new_run_dir(spark, "warehouse_incremental_build")
    m = Models(spark, base_dir)
    FactStore(spark, root).full_refresh(m.fact_of(loaded_before(m.feeds.spend, MID_YEAR)))
    SnapshotStore(spark, root).apply(
        h.extract_observations(m.feeds.extracts).where(F.col("as_of") <= to_ts_lit(MID_YEAR)))
    return build_warehouse(spark, base_dir, root, incremental=True)["mart"]
