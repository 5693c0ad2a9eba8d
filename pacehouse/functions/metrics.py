"""Pacing and cost metrics as Column expressions: ratios of totals, rounded exactly.

Each takes total columns (spend in pounds as decimal(18,2), counts as longs) and
returns a double rounded halves away from zero; NULL when an operand is NULL
or the divisor is 0. Negative values (credits) are kept.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pacehouse.functions.columns import col, exact_round, money_ratio, pounds_to_pence


def safe_ratio(num: str | Column, den: str | Column, factor: int = 1, decimals: int = 2) -> Column:
    """factor * num / den over integral columns, rounded exactly to `decimals` places."""
    return exact_round(col(num) * F.lit(factor), col(den), decimals)


def budget_spent_pct(spend_gbp: str | Column = "spend_gbp", budget_gbp: str | Column = "budget_gbp") -> Column:
    """100 * spend / budget, one decimal."""
    return exact_round(pounds_to_pence(col(spend_gbp)), col(budget_gbp), 1)


def flight_elapsed_pct(active_days: str | Column = "active_days",
                       flight_length_days: str | Column = "flight_length_days") -> Column:
    """100 * active days / flight length, one decimal, uncapped."""
    return safe_ratio(active_days, flight_length_days, 100, 1)


def cpm_gbp(spend_gbp: str | Column = "spend_gbp", impressions: str | Column = "impressions") -> Column:
    """Cost per thousand impressions, two decimals."""
    return money_ratio(pounds_to_pence(col(spend_gbp)), col(impressions), 1000, 2)


def cpc_gbp(spend_gbp: str | Column = "spend_gbp", clicks: str | Column = "clicks") -> Column:
    """Cost per click, two decimals."""
    return money_ratio(pounds_to_pence(col(spend_gbp)), col(clicks), 1, 2)


def cpa_gbp(spend_gbp: str | Column = "spend_gbp", conversions: str | Column = "conversions") -> Column:
    """Cost per acquisition (conversion), two decimals."""
    return money_ratio(pounds_to_pence(col(spend_gbp)), col(conversions), 1, 2)


def ctr_pct(clicks: str | Column = "clicks", impressions: str | Column = "impressions") -> Column:
    """Click-through rate in percent, three decimals."""
    return safe_ratio(clicks, impressions, 100, 3)


def pacing_gap_pct(spent_pct: str | Column = "budget_spent_pct",
                   elapsed_pct: str | Column = "flight_elapsed_pct") -> Column:
    """Budget spent minus flight elapsed, both already rounded to one decimal; positive is ahead."""
    return F.round(col(spent_pct).cast("decimal(12,1)") - col(elapsed_pct).cast("decimal(12,1)"), 1).cast(
        "double")
