"""Days on which the stored fact no longer matches the feed, and their repair."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pacehouse.functions.columns import MONEY
from pacehouse.operators.fact import FACT_COLUMNS
from pacehouse.operators.incremental import daily_replay_rows
from pacehouse.plans.fact_store import FactStore, stage_by_day
from pacehouse.plans.sql_text import FACT_COLUMNS_SQL, with_models
from pacehouse.plans.loads import KEPT_BY_DAILY_LOADS_SQL, REPLAY_SQL
from pacehouse.plans.warehouse import Models, store_and_read
from pacehouse.session import new_run_dir


def _by_day(fact: DataFrame, side: str) -> DataFrame:
    """Rows, spend and a checksum of each day. Copies count, the order of rows doesn't."""
    # A hash skips NULLs, so it also takes which columns are NULL.
    content = F.xxhash64(*FACT_COLUMNS, *(F.col(c).isNull() for c in FACT_COLUMNS))
    return fact.groupBy("event_date").agg(
        F.count(F.lit(1)).alias(f"{side}_rows"), F.sum("spend_gbp").alias(f"{side}_spend"),
        F.sum(content.cast("decimal(38,0)")).alias(f"{side}_content")).withColumnRenamed(
        "event_date", f"{side}_date")


def drifted_days(stored: DataFrame, feed: DataFrame) -> DataFrame:
    """Days whose stored rows differ from the feed's, with row counts and the missing spend.

    Rows without a date are a day of their own. Only one row per day is compared.
    """
    def spend(side: str) -> Column:
        return F.coalesce(f"{side}_spend", F.lit(0))

    both = _by_day(stored, "stored").join(
        _by_day(feed, "feed"), F.col("stored_date").eqNullSafe(F.col("feed_date")), "full")
    same = F.col("stored_rows").eqNullSafe(F.col("feed_rows")) & F.col(
        "stored_content").eqNullSafe(F.col("feed_content"))
    return both.where(~same).select(
        F.coalesce("feed_date", "stored_date").alias("event_date"),
        *(F.coalesce(f"{side}_rows", F.lit(0)).alias(f"{side}_rows") for side in ("stored", "feed")),
        (spend("feed") - spend("stored")).cast(MONEY).alias("missing_spend_gbp"))


def repair_drift(store: FactStore, feed: DataFrame, report_path: str,
                 by_day: bool = False) -> DataFrame:
    """Replace the stored rows of drifted days by the feed's; returns the days found.

    `by_day` tells that the feed was staged by day, so its rows needn't be dealt again.
    """
    report = store_and_read(store.spark, drifted_days(store.read(), feed), report_path)
    days = [(row["event_date"], row["feed_rows"]) for row in report.collect()]  # one per day
    if days:
        store.replace_days(feed, [day for day, _ in days], [day for day, rows in days if not rows],
                           by_day)
    return report


def fact_drift_repair(spark: SparkSession, base_dir: str) -> DataFrame:
    """Days that daily loads with a 3-day lookback left incomplete, repaired in the stored fact."""
    m = Models(spark, base_dir)
    root = new_run_dir(spark, "fact_drift_repair")
    store = FactStore(spark, root)
    feed = stage_by_day(spark, m.fact, f"{root}/feed")
    store.full_refresh(daily_replay_rows(feed, 3), by_day=True)
    return repair_drift(store, feed, f"{root}/drifted_days", by_day=True)


FACT_DRIFT_REPAIR_SQL = with_models(f"""
SELECT event_date, CAST(sum(stored) AS BIGINT) AS stored_rows, count(*) AS feed_rows,
       CAST(coalesce(sum(spend_gbp) FILTER (WHERE stored = 0), 0) AS DECIMAL(18,2))
           AS missing_spend_gbp
FROM (SELECT {FACT_COLUMNS_SQL}, 0 AS stored FROM fct WHERE loaded_at IS NULL
      UNION ALL
      SELECT {FACT_COLUMNS_SQL}, CAST({KEPT_BY_DAILY_LOADS_SQL} AS INTEGER) FROM flagged)
GROUP BY event_date HAVING sum(stored) < count(*)""", REPLAY_SQL)
