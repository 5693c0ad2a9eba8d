import datetime as dt
import random
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from pacehouse.functions.columns import (
    clean_status,
    date_key,
    exact_round,
    flight_length_days,
    load_lag_days,
    money_ratio,
    pence_to_pounds,
    surrogate_key,
)
from pacehouse.operators.dimensions import dim_date
from pacehouse.operators.staging import stg_campaigns


def _expected_round(num: int, den: int, decimals: int):
    if den == 0:
        return None
    q = (Decimal(num) / Decimal(den)).quantize(Decimal(1).scaleb(-decimals), rounding=ROUND_HALF_UP)
    return float(q)


def test_exact_round_matches_decimal_half_away_from_zero(spark):
    rng = random.Random(5)
    pairs = [(rng.randint(-10**9, 10**9), rng.randint(-5000, 5000)) for _ in range(3000)]
    # Exact ties and boundary cases, including a zero divisor.
    pairs += [(29, 200), (-29, 200), (1, 8), (-1, 8), (5, 1000), (0, 7), (7, 0), (110045, 1000)]
    df = spark.createDataFrame(pairs, "n long, d long")
    for decimals in (0, 1, 2, 3):
        got = df.select("n", "d", exact_round(F.col("n"), F.col("d"), decimals).alias("r")).collect()
        for row in got:
            assert row["r"] == _expected_round(row["n"], row["d"], decimals), (row, decimals)


def test_exact_round_null_operands(spark):
    df = spark.createDataFrame([(None, 3), (3, None)], "n long, d long")
    assert [r[0] for r in df.select(exact_round(F.col("n"), F.col("d"), 1)).collect()] == [None, None]


def test_money_ratio_cpc_tie_rounds_away_from_zero(spark):
    # 29 pence over 2 clicks is 0.145 pounds, which rounds to 0.15.
    df = spark.createDataFrame([(29, 2)], "p long, c long")
    assert df.select(money_ratio(F.col("p"), F.col("c"), 1, 2)).first()[0] == 0.15


def test_surrogate_key_examples(spark):
    df = spark.createDataFrame([(dt.date(2026, 2, 1), 1001), (None, 1001)], "d date, c long")
    keys = [r[0] for r in df.select(surrogate_key("d", "c")).collect()]
    assert keys == ["31d96dca3e1b041e2d69bf01f190774b", "67659f6ffead17e9dc303a683ddec9c6"]


def test_pence_to_pounds_is_exact(spark):
    df = spark.createDataFrame([(1234,), (-5,), (None,), (99999999999,)], "p long")
    got = [r[0] for r in df.select(pence_to_pounds("p")).collect()]
    assert got == [Decimal("12.34"), Decimal("-0.05"), None, Decimal("999999999.99")]


def test_clean_status_trims_blanks_but_keeps_tabs(spark):
    values = [" active ", "\u00a0paused\u3000", "\tACTIVE", None, "Completed\u2009", "on hold"]
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = [r[0] for r in df.select(clean_status("s")).collect()]
    assert got == ["ACTIVE", "PAUSED", "\tACTIVE", None, "COMPLETED", "ON HOLD"]


def test_staged_campaign_unit_case(spark):
    raw = spark.createDataFrame(
        [(71, "Harbour lights", "Tern", 9, dt.date(2027, 12, 30), dt.date(2028, 3, 1), 640, "draft\u2003"),
         (72, "Leap day", "Tern", None, dt.date(2028, 2, 29), dt.date(2028, 2, 29), 0, "\u00a0On Hold"),
         (73, None, "Wren", 9, dt.date(2027, 6, 8), dt.date(2027, 6, 4), None, None),
         (74, "Open start", None, 3, None, dt.date(2027, 6, 4), 55, "Archived")],
        "campaign_id long, campaign_name string, client_name string, channel_id long, start_date date, "
        "end_date date, budget_gbp long, status string")
    got = {r.campaign_id: (r.campaign_status, r.flight_length_days)
           for r in stg_campaigns(raw).collect()}
    assert got == {71: ("DRAFT", 63), 72: ("ON HOLD", 1), 73: (None, -3), 74: ("ARCHIVED", None)}


def test_flight_length_and_date_key_and_lag(spark):
    df = spark.createDataFrame(
        [(dt.date(2026, 3, 1), dt.date(2026, 3, 31), dt.datetime(2026, 3, 3, 4, 15))],
        "s date, e date, l timestamp_ntz")
    row = df.select(flight_length_days("s", "e").alias("f"), date_key("s").alias("k"),
                    load_lag_days("s", "l").alias("lag")).first()
    assert (row.f, row.k, row.lag) == (31, 20260301, 2)


def test_date_dimension_2026(spark):
    d = dim_date(spark).toPandas()
    assert len(d) == 365
    assert int(d.is_weekend.sum()) == 104
    last = d[d.date_key == 20261231].iloc[0]
    assert last.iso_week == 53 and last.day_name == "Thursday" and last.month_name == "December"
    first = d[d.date_key == 20260103].iloc[0]
    assert bool(first.is_weekend) and first.day_name == "Saturday"
    assert d.date_key.is_unique


def test_exact_round_property_over_generated_pairs(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st

    pairs = []

    @settings(max_examples=400, deadline=None)
    @given(st.integers(min_value=-10**12, max_value=10**12), st.integers(min_value=-10**6, max_value=10**6))
    def collect(n, d):
        pairs.append((n, d))

    collect()
    df = spark.createDataFrame(pairs, "n long, d long")
    got = df.select("n", "d", exact_round(F.col("n"), F.col("d"), 2).alias("r")).collect()
    assert all(row["r"] == _expected_round(row["n"], row["d"], 2) for row in got)
