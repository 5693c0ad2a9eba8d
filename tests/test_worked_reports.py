"""Reports over a few rows whose answers are worked out by hand."""

import datetime as dt
from decimal import Decimal

from pacehouse.operators import reports
from pacehouse.operators.pacing import campaign_pacing_mart, pacing_gap

FACT = "campaign_key long, event_date date, spend_gbp decimal(18,2), impressions long"


def _fact(spark, rows):
    return spark.createDataFrame([(key, day, Decimal(spend), seen) for key, day, spend, seen in rows], FACT)


def _got(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_rolling_spend_spans_seven_calendar_days(spark):
    first, seventh, eighth = dt.date(2026, 5, 1), dt.date(2026, 5, 7), dt.date(2026, 5, 8)
    fact = _fact(spark, [(1, first, "10.00", 1), (1, first, "2.50", 1), (1, seventh, "5.00", 1),
                         (1, eighth, "1.00", 1)])
    assert _got(reports.rolling_7day_spend(fact)) == [
        (1, first, Decimal("12.50"), 1, 2), (1, seventh, Decimal("17.50"), 2, 3),
        (1, eighth, Decimal("6.00"), 2, 2)]


def test_delivery_gaps_cover_the_flight_days_of_the_year_without_delivery(spark):
    flights = spark.createDataFrame(
        [(1, dt.date(2025, 12, 30), dt.date(2026, 1, 6)),
         (2, dt.date(2026, 3, 1), dt.date(2026, 3, 3)),  # never delivers
         (3, dt.date(2026, 3, 9), dt.date(2026, 3, 8))],  # ends before it starts
        "campaign_key long, start_date date, end_date date")
    days = [dt.date(2026, 1, 2), dt.date(2026, 1, 3), dt.date(2026, 1, 3), dt.date(2026, 1, 9)]
    fact = _fact(spark, [(1, day, "1.00", 1) for day in days])
    assert _got(reports.delivery_gaps(fact, flights)) == [
        (1, dt.date(2026, 1, 1), dt.date(2026, 1, 1), 1),
        (1, dt.date(2026, 1, 4), dt.date(2026, 1, 6), 3),
        (2, dt.date(2026, 3, 1), dt.date(2026, 3, 3), 3)]


def test_anomalies_lie_beyond_three_deviations_of_at_least_fourteen_days(spark):
    start = dt.date(2026, 6, 1)

    def series(key, days, last):
        # 9 and 11 in turn: a mean of 10 and a deviation of 1 over an even number of days.
        rows = [(key, start + dt.timedelta(days=n), "9.00" if n % 2 else "11.00", 1) for n in range(days)]
        return [*rows, (key, start + dt.timedelta(days=days), last, 1)]

    fact = _fact(spark, series(1, 14, "13.00") + series(2, 14, "13.01") + series(3, 12, "99.00"))
    (row,) = reports.spend_anomalies(fact).collect()
    assert (row.campaign_key, row.event_date) == (2, start + dt.timedelta(days=14))
    assert (round(row.baseline_mean_gbp, 9), round(row.baseline_std_gbp, 9)) == (10, 1)
    assert round(row.z_score, 9) == 3.01


def test_rollup_adds_campaigns_up_to_channels_groups_and_everything(spark):
    day = dt.date(2026, 5, 1)
    fact = _fact(spark, [(1, day, "10.00", 100), (1, day, "5.00", 50), (2, day, "1.00", 10),
                         (3, day, "4.00", 40)])
    campaigns = spark.createDataFrame(
        [(1, "Search", "Web"), (2, "Search", "Shops"), (3, "Video", "Clips")],
        "campaign_key long, channel_group string, channel_name string")
    expected = [
        (0, "Search", "Web", 1, "15.00", 150), (0, "Search", "Shops", 2, "1.00", 10),
        (0, "Video", "Clips", 3, "4.00", 40), (1, "Search", "Web", None, "15.00", 150),
        (1, "Search", "Shops", None, "1.00", 10), (1, "Video", "Clips", None, "4.00", 40),
        (2, "Search", None, None, "16.00", 160), (2, "Video", None, None, "4.00", 40),
        (3, None, None, None, "20.00", 200)]
    assert _got(reports.spend_rollup(fact, campaigns)) == sorted(
        ((*row[:4], Decimal(row[4]), row[5]) for row in expected), key=str)


def test_pacing_gap_is_budget_spent_minus_flight_elapsed(spark):
    start = dt.date(2026, 5, 1)
    fact = spark.createDataFrame(
        [(1, start + dt.timedelta(days=n), Decimal("9.00"), 10, 1, 0) for n in range(10)],
        FACT + ", clicks long, conversions long")
    campaigns = spark.createDataFrame(
        [(1, "Tide tables", "Tern", "Web", "ACTIVE", 200, start, start + dt.timedelta(days=39), 40)],
        "campaign_key long, campaign_name string, client_name string, channel_name string, "
        "campaign_status string, budget_gbp long, start_date date, end_date date, flight_length_days int")
    (row,) = pacing_gap(campaign_pacing_mart(fact, campaigns)).collect()
    # 90 of 200 pounds are spent on 10 of 40 days.
    assert (row.budget_spent_pct, row.flight_elapsed_pct, row.pacing_gap_pct) == (45, 25, 20)
