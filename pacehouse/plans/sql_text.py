"""Reference SQL (DuckDB dialect) for the warehouse's models.

Each job module states the answer of its queries as SQL over the raw feeds
registered as views under their table names; tests run that SQL in DuckDB and
compare it with the Spark result. This module holds the shared pieces: the
staged, dimension, fact and mart models as common table expressions, and the
exact rounding rule written over integers.
"""

from __future__ import annotations


def exact_round_sql(num: str, den: str, decimals: int) -> str:
    """num / den rounded to `decimals` places, halves away from zero, over integers."""
    scale = 10 ** decimals
    n = f"(CAST({num} AS HUGEINT) * {scale})"
    d = f"CAST({den} AS HUGEINT)"
    return (f"(CASE WHEN {d} <> 0 THEN (CASE WHEN ({n} < 0) <> ({d} < 0) THEN -1 ELSE 1 END)"
            f" * ((2 * abs({n}) + abs({d})) // (2 * abs({d}))) / CAST({scale} AS DOUBLE) END)")


def pence_to_gbp_sql(pence: str) -> str:
    return f"CAST(CAST({pence} AS HUGEINT) * 0.01 AS DECIMAL(18,2))"


STATUS_TRIM_SQL = ("chr(32) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || "
                   "chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || "
                   "chr(8201) || chr(8202) || chr(8239) || chr(8287) || chr(12288)")

# Staging, dimensions, fact and mart as common table expressions. The fact and
# the mart carry spend in whole pence (spend_p) next to spend_gbp for exact ratios.
WAREHOUSE_CTES_SQL = f"""
stg_channels AS (
    SELECT channel_id, channel_name, channel_group, platform FROM media_channels
),
stg_campaigns AS (
    SELECT campaign_id, campaign_name, client_name, channel_id, start_date, end_date, budget_gbp,
           upper(trim(status, {STATUS_TRIM_SQL})) AS campaign_status,
           CAST(date_diff('day', start_date, end_date) + 1 AS BIGINT) AS flight_length_days
    FROM media_campaigns
),
stg_ad_spend AS (
    SELECT md5(coalesce(CAST(event_date AS VARCHAR), '_dbt_null_') || '-' ||
               coalesce(CAST(campaign_id AS VARCHAR), '_dbt_null_')) AS ad_spend_key,
           event_date, campaign_id, impressions, clicks, conversions,
           {pence_to_gbp_sql('spend_pence')} AS spend_gbp, spend_pence AS spend_p, loaded_at
    FROM ad_spend_daily
),
dim_channel AS (
    SELECT channel_id AS channel_key, channel_id, channel_name, channel_group, platform
    FROM stg_channels
),
dim_campaign AS (
    SELECT c.campaign_id AS campaign_key, c.campaign_id, c.campaign_name, c.client_name,
           c.campaign_status, c.budget_gbp, c.start_date, c.end_date, c.flight_length_days,
           ch.channel_id AS channel_key, ch.channel_id AS channel_id, ch.channel_name,
           ch.channel_group, ch.platform
    FROM stg_campaigns c LEFT JOIN stg_channels ch ON c.channel_id = ch.channel_id
),
dim_date AS (
    SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_key, CAST(d AS DATE) AS date_day,
           dayofweek(d) IN (0, 6) AS is_weekend
    FROM (SELECT CAST(range AS DATE) AS d
          FROM range(DATE '2026-01-01', DATE '2027-01-01', INTERVAL 1 DAY))
),
fct AS (
    SELECT s.ad_spend_key, CAST(strftime(s.event_date, '%Y%m%d') AS INTEGER) AS date_key,
           s.campaign_id AS campaign_key, c.channel_id AS channel_key, s.event_date,
           s.impressions, s.clicks, s.conversions, s.spend_gbp, s.spend_p, s.loaded_at,
           CAST(date_diff('day', s.event_date, CAST(s.loaded_at AS DATE)) AS INTEGER) AS load_lag_days
    FROM stg_ad_spend s JOIN stg_campaigns c ON s.campaign_id = c.campaign_id
),
totals AS (
    SELECT campaign_key, min(event_date) AS first_active_date, max(event_date) AS last_active_date,
           count(*) AS active_days, CAST(sum(impressions) AS BIGINT) AS impressions,
           CAST(sum(clicks) AS BIGINT) AS clicks, CAST(sum(conversions) AS BIGINT) AS conversions,
           CAST(sum(spend_gbp) AS DECIMAL(18,2)) AS spend_gbp, CAST(sum(spend_p) AS BIGINT) AS spend_p
    FROM fct GROUP BY campaign_key
),
mart AS (
    SELECT c.campaign_key, c.campaign_name, c.client_name, c.channel_name, c.campaign_status,
           c.budget_gbp, c.start_date, c.end_date, p.active_days, p.impressions, p.clicks,
           p.conversions, p.spend_gbp, p.spend_p, c.flight_length_days, c.channel_key,
           {exact_round_sql('p.spend_p', 'c.budget_gbp', 1)} AS budget_spent_pct,
           {exact_round_sql('100 * p.active_days', 'c.flight_length_days', 1)} AS flight_elapsed_pct,
           {exact_round_sql('10 * p.spend_p', 'p.impressions', 2)} AS cpm_gbp,
           {exact_round_sql('p.spend_p', '100 * p.clicks', 2)} AS cpc_gbp,
           {exact_round_sql('p.spend_p', '100 * p.conversions', 2)} AS cpa_gbp,
           {exact_round_sql('100 * p.clicks', 'p.impressions', 3)} AS ctr_pct
    FROM dim_campaign c JOIN totals p ON c.campaign_key = p.campaign_key
)"""

FACT_COLUMNS_SQL = ("ad_spend_key, date_key, campaign_key, channel_key, event_date, impressions, "
                    "clicks, conversions, spend_gbp, loaded_at, load_lag_days")

MART_COLUMNS_SQL = ("campaign_key, campaign_name, client_name, channel_name, campaign_status, "
                    "budget_gbp, start_date, end_date, active_days, impressions, clicks, conversions, "
                    "spend_gbp, budget_spent_pct, flight_elapsed_pct, cpm_gbp, cpc_gbp, cpa_gbp, ctr_pct")


def with_models(select_sql: str, extra_ctes: str = "") -> str:
    """A full query: the shared models, optional further CTEs, then the final SELECT."""
    extra = f",\n{extra_ctes}" if extra_ctes else ""
    return f"WITH {WAREHOUSE_CTES_SQL}{extra}\n{select_sql}"
