"""Month-end closes, the estimate of spend still to land, and files loaded up to the mart."""

import datetime as dt
import os
from decimal import Decimal

import duckdb

from pacehouse.operators.closing import month_end_pacing, spend_to_date_estimate
from pacehouse.operators.history import HISTORY_SCHEMA
from pacehouse.plans import closing

D, T = dt.date, dt.datetime
FACT = ("campaign_key long, event_date date, spend_gbp decimal(18,2), loaded_at timestamp_ntz, "
        "load_lag_days int")


def _fact(spark, rows):
    return spark.createDataFrame(
        [(key, day, None if spend is None else Decimal(spend), at, (at.date() - day).days if at and day else None)
         for key, day, spend, at in rows], FACT)


def test_rows_landing_after_a_close_count_as_later(spark):
    fact = _fact(spark, [
        (1, D(2026, 1, 30), 10, T(2026, 1, 31, 4)),
        (1, D(2026, 1, 31), 5, T(2026, 2, 1)),      # lands at the close itself
        (1, D(2026, 1, 31), 3, None),               # never known to have landed
        (1, D(2026, 2, 1), 100, T(2026, 1, 15)),    # delivered after the first close
        (1, None, 7, T(2026, 1, 15)),
        (2, D(2026, 1, 10), None, T(2026, 1, 11)),
        (3, D(2026, 1, 10), 4, T(2026, 2, 11)),     # not yet known at the first close
    ])
    version = (1, "c", "a", 40, "ACTIVE", D(2026, 1, 1), D(2026, 3, 1), "k", T(2026, 1, 1), T(2026, 1, 1))
    history = spark.createDataFrame([(*version, T(2026, 3, 1))], HISTORY_SCHEMA)
    got = month_end_pacing(fact, history, [D(2026, 3, 1), D(2026, 2, 1)]).collect()
    assert {(r.close_date.month, r.campaign_key): tuple(r)[2:] for r in got} == {
        (2, 1): (40, "ACTIVE", 10, 25.0, 8),
        (2, 2): (None, None, 0, None, 0),
        (3, 1): (None, None, 115, None, 3),
        (3, 2): (None, None, 0, None, 0),
        (3, 3): (None, None, 4, None, 0),
    }


def test_missing_days_are_estimated_and_later_rows_not_used(spark):
    today = D(2026, 10, 1)
    days = [today - dt.timedelta(n) for n in range(1, 41)]
    rows = [(key, day, 10, T.combine(day, dt.time(4)) + dt.timedelta(2)) for key in (1, 2) for day in days]
    campaigns = spark.createDataFrame(
        [(1, D(2026, 8, 1), D(2026, 12, 1)), (2, D(2026, 8, 1), D(2026, 9, 29))],
        "campaign_id long, start_date date, end_date date")
    unseen = [(1, days[5], 999, T(2026, 10, 1)), (1, days[5], 999, None)]
    got = spend_to_date_estimate(_fact(spark, rows + unseen), campaigns, today).collect()
    # Rows land two days late, so the last two of the 40 days are missing.
    assert [(r.campaign_key, r.landed_spend_gbp, round(r.estimated_spend_gbp, 6)) for r in got] == [
        (1, 380, 400.0)]


def test_estimate_is_nearer_to_the_final_spend_than_landed_spend(spark, small_dir):
    got = closing.spend_to_date_nowcast(spark, small_dir).toPandas().set_index("campaign_key")
    feed = os.path.join(small_dir, "ad_spend_daily.parquet")
    final = duckdb.sql(f"SELECT campaign_id, coalesce(sum(spend_pence), 0) / 100 AS spend FROM '{feed}' "
                       "WHERE event_date < '2026-10-01' GROUP BY 1").df().set_index("campaign_id")["spend"]
    final = final[got.index]
    landed = (got["landed_spend_gbp"].astype(float) - final).abs().sum()
    assert (got["estimated_spend_gbp"] - final).abs().sum() <= 0.7 * landed
