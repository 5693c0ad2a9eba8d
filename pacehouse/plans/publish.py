"""Publishing the pacing mart only when its budget check passes."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pacehouse.operators.pacing import MART_COLUMNS, campaign_pacing_mart
from pacehouse.operators.quality import check_spend_within_budget
from pacehouse.plans.warehouse import Models
from pacehouse.session import new_run_dir
from pacehouse.sources import storage
from pacehouse.sources.feeds import publish_table

PREVIOUS_BUILD_BEFORE = "2026-07-01 00:00:00"


class PublishedMart:
    """A mart whose readers follow a pointer to the last build that passed its check.

    Each build is written to a folder of its own. The pointer moves only after the check has
    passed, so readers see the old mart or the new one whole.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def read(self) -> DataFrame:
        return self.spark.read.parquet(storage.read_text(self.spark, f"{self.root}/_CURRENT"))

    def publish(self, mart: DataFrame, checked: bool = True) -> DataFrame:
        """Build `mart` and publish it if it passes; returns the campaigns that failed it.

        A failed build and its failures stay in their folders for inspection.
        """
        path = f"{self.root}/build-{uuid.uuid4().hex[:12]}"
        publish_table(mart, f"{path}/mart")
        failures = check_spend_within_budget(self.spark.read.parquet(f"{path}/mart"))
        publish_table(failures, f"{path}/failures")
        failures = self.spark.read.schema(failures.schema).parquet(f"{path}/failures")
        if not checked or failures.isEmpty():
            storage.write_text(self.spark, f"{self.root}/_CURRENT", f"{path}/mart")
        return failures


def guarded_mart_publish(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rebuild the mart over a published one from mid-2026 and return what readers then see."""
    m = Models(spark, base_dir)
    earlier = m.fact.where(F.col("loaded_at") < F.lit(PREVIOUS_BUILD_BEFORE).cast("timestamp_ntz"))
    published = PublishedMart(spark, new_run_dir(spark, "guarded_mart"))
    published.publish(campaign_pacing_mart(earlier, m.campaign_dim).select(*MART_COLUMNS),
                      checked=False)
    published.publish(m.mart.select(*MART_COLUMNS))
    return published.read()
