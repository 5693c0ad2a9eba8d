"""Scalar column expressions: keys, money, status cleaning, calendar parts, exact ratios."""

from pacehouse.functions.columns import (
    MONEY,
    NULL_KEY_MARKER,
    STATUS_TRIM_CHARS,
    clean_status,
    date_key,
    exact_round,
    flight_length_days,
    is_weekend,
    load_lag_days,
    money_ratio,
    pence_to_pounds,
    pounds_to_pence,
    surrogate_key,
    to_date_lit,
    to_ts_lit,
)
