"""Jobs for spend as it was known at a point in time."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from pacehouse.operators import closing
from pacehouse.plans.history import HISTORY_CTES_SQL, snapshot_history
from pacehouse.plans.sql_text import exact_round_sql, with_models
from pacehouse.plans.warehouse import Models

NOWCAST_DAY = dt.date(2026, 10, 1)


def month_end_pacing_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each month-end's pacing as it was known then, and what landed afterwards."""
    m = Models(spark, base_dir)
    closes = [r[0] for r in m.feeds.extracts.select("extract_date").distinct().collect()]
    return closing.month_end_pacing(m.fact, snapshot_history(m), closes)


MONTH_END_PACING_HISTORY_SQL = with_models(f"""
SELECT close_date, campaign_key, budget_gbp, campaign_status,
       CAST(reported_p / 100.0 AS DECIMAL(18,2)) AS reported_spend_gbp,
       {exact_round_sql('reported_p', 'budget_gbp', 1)} AS reported_spent_pct,
       CAST(later_p / 100.0 AS DECIMAL(18,2)) AS landed_later_gbp
FROM (SELECT t.close_date, f.campaign_key,
             CAST(coalesce(sum(f.spend_p) FILTER (WHERE f.loaded_at < t.close_date), 0) AS BIGINT) AS reported_p,
             CAST(coalesce(sum(f.spend_p) FILTER (WHERE f.loaded_at IS NULL OR f.loaded_at >= t.close_date), 0)
                  AS BIGINT) AS later_p
      FROM (SELECT DISTINCT extract_date AS close_date FROM booking_extracts) t
      JOIN fct f ON f.event_date < t.close_date
      GROUP BY 1, 2 HAVING count(*) FILTER (WHERE f.loaded_at < t.close_date) > 0) r
LEFT JOIN snap s ON s.campaign_id = r.campaign_key AND s.valid_from <= r.close_date
     AND (s.valid_to IS NULL OR s.valid_to > r.close_date)""", HISTORY_CTES_SQL)


def spend_to_date_nowcast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Spend to date of the campaigns live on 30 September 2026, with what had yet to land."""
    m = Models(spark, base_dir)
    return closing.spend_to_date_estimate(m.fact, m.staged_campaigns, NOWCAST_DAY)
