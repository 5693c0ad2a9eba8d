"""Jobs for reports over the fact and the mart, and for audits of the spend feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pacehouse.operators import feed_audit, reports
from pacehouse.operators.quality import check_spend_within_budget
from pacehouse.plans.sql_text import exact_round_sql, with_models
from pacehouse.plans.warehouse import Models


def _cost_metrics_sql(spend_p: str, impressions: str, clicks: str, conversions: str) -> str:
    return (f"{exact_round_sql(f'10 * {spend_p}', impressions, 2)} AS cpm_gbp, "
            f"{exact_round_sql(spend_p, f'100 * {clicks}', 2)} AS cpc_gbp, "
            f"{exact_round_sql(spend_p, f'100 * {conversions}', 2)} AS cpa_gbp, "
            f"{exact_round_sql(f'100 * {clicks}', impressions, 3)} AS ctr_pct")


def channel_monthly_performance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly delivery and cost efficiency per channel."""
    m = Models(spark, base_dir)
    return reports.channel_monthly_performance(m.fact, m.channel_dim)


CHANNEL_MONTHLY_PERFORMANCE_SQL = with_models(f"""
SELECT f.channel_key, f.month_start, ch.channel_name, f.campaigns, f.impressions, f.clicks,
       f.conversions, f.spend_gbp,
       {_cost_metrics_sql('f.spend_p', 'f.impressions', 'f.clicks', 'f.conversions')}
FROM (SELECT channel_key, CAST(date_trunc('month', event_date) AS DATE) AS month_start,
             count(DISTINCT campaign_key) AS campaigns, CAST(sum(impressions) AS BIGINT) AS impressions,
             CAST(sum(clicks) AS BIGINT) AS clicks, CAST(sum(conversions) AS BIGINT) AS conversions,
             CAST(sum(spend_gbp) AS DECIMAL(18,2)) AS spend_gbp, CAST(sum(spend_p) AS BIGINT) AS spend_p
      FROM fct WHERE event_date IS NOT NULL GROUP BY 1, 2) f
LEFT JOIN dim_channel ch ON f.channel_key = ch.channel_key""")


def client_performance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per advertiser: campaigns delivered, booked budget, spend, budget spent and CPA."""
    return reports.client_performance(Models(spark, base_dir).mart)


CLIENT_PERFORMANCE_SQL = with_models(f"""
SELECT client_name, campaigns, budget_gbp, impressions, clicks, conversions, spend_gbp,
       {exact_round_sql('spend_p', 'budget_gbp', 1)} AS budget_spent_pct,
       {exact_round_sql('spend_p', '100 * conversions', 2)} AS cpa_gbp,
       {exact_round_sql('100 * clicks', 'impressions', 3)} AS ctr_pct
FROM (SELECT client_name, count(*) AS campaigns, CAST(sum(budget_gbp) AS BIGINT) AS budget_gbp,
             CAST(sum(impressions) AS BIGINT) AS impressions, CAST(sum(clicks) AS BIGINT) AS clicks,
             CAST(sum(conversions) AS BIGINT) AS conversions,
             CAST(sum(spend_gbp) AS DECIMAL(18,2)) AS spend_gbp, CAST(sum(spend_p) AS BIGINT) AS spend_p
      FROM mart GROUP BY client_name)""")


def client_channel_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each advertiser's spend split across channels, as amounts and shares."""
    return reports.client_channel_mix(Models(spark, base_dir).mart)


CLIENT_CHANNEL_MIX_SQL = with_models(f"""
SELECT client_name, channel_name, spend_gbp,
       {exact_round_sql('100 * spend_p', 'sum(spend_p) OVER (PARTITION BY client_name)', 1)} AS share_pct
FROM (SELECT client_name, channel_name, CAST(sum(spend_gbp) AS DECIMAL(18,2)) AS spend_gbp,
             CAST(sum(spend_p) AS BIGINT) AS spend_p
      FROM mart GROUP BY client_name, channel_name)""")


def weekday_weekend_performance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weekday against weekend delivery per channel over 2026."""
    m = Models(spark, base_dir)
    return reports.weekday_weekend_performance(m.fact, m.date_dim)


WEEKDAY_WEEKEND_PERFORMANCE_SQL = with_models(f"""
SELECT channel_key, is_weekend, fact_rows, impressions, clicks, spend_gbp,
       {exact_round_sql('100 * clicks', 'impressions', 3)} AS ctr_pct,
       {exact_round_sql('10 * spend_p', 'impressions', 2)} AS cpm_gbp
FROM (SELECT f.channel_key, d.is_weekend, count(*) AS fact_rows,
             CAST(sum(f.impressions) AS BIGINT) AS impressions, CAST(sum(f.clicks) AS BIGINT) AS clicks,
             CAST(sum(f.spend_gbp) AS DECIMAL(18,2)) AS spend_gbp, CAST(sum(f.spend_p) AS BIGINT) AS spend_p
      FROM fct f JOIN dim_date d ON f.date_key = d.date_key GROUP BY 1, 2)""")


def spend_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Spend and impressions rolled up from campaign to channel, channel group and total."""
    m = Models(spark, base_dir)
    return reports.spend_rollup(m.fact, m.campaign_dim)


SPEND_ROLLUP_SQL = with_models("""
SELECT CAST(CASE grouping(channel_group, channel_name, f.campaign_key) WHEN 0 THEN 0 WHEN 1 THEN 1
            WHEN 3 THEN 2 ELSE 3 END AS INTEGER) AS grouping_level,
       channel_group, channel_name, f.campaign_key,
       CAST(sum(spend_gbp) AS DECIMAL(18,2)) AS spend_gbp, CAST(sum(impressions) AS BIGINT) AS impressions
FROM fct f LEFT JOIN dim_campaign d ON f.campaign_key = d.campaign_key
GROUP BY ROLLUP (channel_group, channel_name, f.campaign_key)""")


def flight_week_cohorts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Spend and conversions by start-month cohort and week of flight."""
    m = Models(spark, base_dir)
    return reports.flight_week_cohorts(m.fact, m.campaign_dim)


FLIGHT_WEEK_COHORTS_SQL = with_models("""
SELECT CAST(date_trunc('month', d.start_date) AS DATE) AS cohort_month,
       CAST(floor(date_diff('day', d.start_date, f.event_date) / 7) + 1 AS INTEGER) AS flight_week,
       count(DISTINCT f.campaign_key) AS campaigns, CAST(sum(f.spend_gbp) AS DECIMAL(18,2)) AS spend_gbp,
       CAST(sum(f.conversions) AS BIGINT) AS conversions
FROM fct f JOIN dim_campaign d ON f.campaign_key = d.campaign_key
WHERE f.event_date IS NOT NULL AND d.start_date IS NOT NULL
GROUP BY 1, 2""")


def channel_cpc_percentiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact nearest-rank median and 90th percentile of campaign CPC per channel."""
    m = Models(spark, base_dir)
    return reports.channel_cpc_percentiles(m.mart, m.campaign_dim)


CHANNEL_CPC_PERCENTILES_SQL = with_models("""
SELECT channel_key, max(n) AS n_campaigns,
       max(CASE WHEN pos = (50 * n + 99) // 100 THEN cpc_gbp END) AS p50_cpc_gbp,
       max(CASE WHEN pos = (90 * n + 99) // 100 THEN cpc_gbp END) AS p90_cpc_gbp
FROM (SELECT channel_key, cpc_gbp,
             row_number() OVER (PARTITION BY channel_key ORDER BY cpc_gbp, campaign_key) AS pos,
             count(*) OVER (PARTITION BY channel_key) AS n
      FROM mart WHERE cpc_gbp IS NOT NULL)
GROUP BY channel_key""")


def cumulative_pacing_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cumulative spend against budget per campaign and delivery day."""
    m = Models(spark, base_dir)
    return reports.cumulative_pacing_curve(m.fact, m.campaign_dim)


_DAILY_SQL = """daily AS (
    SELECT campaign_key, event_date, CAST(sum(spend_p) AS BIGINT) AS day_p, count(*) AS day_rows
    FROM fct WHERE event_date IS NOT NULL GROUP BY 1, 2
)"""

CUMULATIVE_PACING_CURVE_SQL = with_models(f"""
SELECT c.campaign_key, c.event_date, CAST(coalesce(c.day_p, 0) * 0.01 AS DECIMAL(18,2)) AS daily_spend_gbp,
       CAST(c.cum_p * 0.01 AS DECIMAL(18,2)) AS cumulative_spend_gbp,
       {exact_round_sql('c.cum_p', 'd.budget_gbp', 1)} AS cumulative_spent_pct,
       {exact_round_sql("100 * (date_diff('day', d.start_date, c.event_date) + 1)", 'd.flight_length_days', 1)}
           AS ideal_elapsed_pct
FROM (SELECT campaign_key, event_date, day_p,
             coalesce(sum(day_p) OVER (PARTITION BY campaign_key ORDER BY event_date
                                       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0) AS cum_p
      FROM daily) c
LEFT JOIN dim_campaign d ON c.campaign_key = d.campaign_key""", _DAILY_SQL)


def rolling_7day_spend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Spend over the seven calendar days ending each delivery day, per campaign."""
    return reports.rolling_7day_spend(Models(spark, base_dir).fact)


ROLLING_7DAY_SPEND_SQL = with_models("""
SELECT campaign_key, event_date,
       CAST(coalesce(sum(day_p) OVER w, 0) * 0.01 AS DECIMAL(18,2)) AS spend_7d_gbp,
       count(*) OVER w AS days_7d, CAST(sum(day_rows) OVER w AS BIGINT) AS rows_7d
FROM daily
WINDOW w AS (PARTITION BY campaign_key ORDER BY event_date
             RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW)""", _DAILY_SQL)


def delivery_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Runs of consecutive undelivered flight days in 2026, per campaign."""
    m = Models(spark, base_dir)
    return reports.delivery_gaps(m.fact, m.campaign_dim)


DELIVERY_GAPS_SQL = with_models("""
SELECT campaign_key, gap_start, gap_end, count(*) AS gap_days FROM (
    SELECT campaign_key, day,
           min(day) OVER (PARTITION BY campaign_key, grp) AS gap_start,
           max(day) OVER (PARTITION BY campaign_key, grp) AS gap_end
    FROM (SELECT fl.campaign_key, CAST(s.day AS DATE) AS day,
                 date_diff('day', DATE '2000-01-01', CAST(s.day AS DATE))
                 - row_number() OVER (PARTITION BY fl.campaign_key ORDER BY s.day) AS grp
          FROM (SELECT campaign_key, greatest(start_date, DATE '2026-01-01') AS cs,
                       least(end_date, DATE '2026-12-31') AS ce
                FROM dim_campaign
                WHERE start_date IS NOT NULL AND end_date IS NOT NULL AND start_date <= end_date) fl,
               LATERAL (SELECT unnest(generate_series(fl.cs, fl.ce, INTERVAL 1 DAY)) AS day) s
          WHERE fl.cs <= fl.ce AND NOT EXISTS (
              SELECT 1 FROM fct f WHERE f.campaign_key = fl.campaign_key AND f.event_date = CAST(s.day AS DATE)))
) GROUP BY campaign_key, gap_start, gap_end""")


def spend_outside_flight(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fact rows dated outside their campaign's flight, with the distance in days."""
    m = Models(spark, base_dir)
    return reports.spend_outside_flight(m.fact, m.campaign_dim)


SPEND_OUTSIDE_FLIGHT_SQL = with_models("""
SELECT f.ad_spend_key, f.campaign_key, f.event_date, d.start_date, d.end_date,
       CAST(CASE WHEN f.event_date < d.start_date THEN date_diff('day', f.event_date, d.start_date)
                 ELSE date_diff('day', d.end_date, f.event_date) END AS INTEGER) AS days_outside,
       f.spend_gbp
FROM fct f JOIN dim_campaign d ON f.campaign_key = d.campaign_key
WHERE f.event_date IS NOT NULL AND d.start_date IS NOT NULL AND d.end_date IS NOT NULL
  AND (f.event_date < d.start_date OR f.event_date > d.end_date)""")


def spend_anomalies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Campaign days whose spend jumps over three deviations above the previous four weeks."""
    return reports.spend_anomalies(Models(spark, base_dir).fact)


SPEND_ANOMALIES_SQL = with_models("""
SELECT campaign_key, event_date, CAST(day_p * 0.01 AS DECIMAL(18,2)) AS spend_gbp,
       s / n / 100.0 AS baseline_mean_gbp, sqrt(CAST(n * q - s * s AS DOUBLE)) / n / 100.0 AS baseline_std_gbp,
       CASE WHEN n * q - s * s > 0
            THEN (day_p / 100.0 - s / n / 100.0) / (sqrt(CAST(n * q - s * s AS DOUBLE)) / n / 100.0) END AS z_score
FROM (SELECT campaign_key, event_date, day_p,
             count(*) OVER w AS n, CAST(sum(day_p) OVER w AS HUGEINT) AS s,
             CAST(sum(CAST(day_p AS HUGEINT) * day_p) OVER w AS HUGEINT) AS q
      FROM daily WHERE day_p IS NOT NULL
      WINDOW w AS (PARTITION BY campaign_key ORDER BY event_date
                   RANGE BETWEEN INTERVAL 28 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING))
WHERE n >= 14 AND n * day_p - s > 0 AND (n * day_p - s) * (n * day_p - s) > 9 * (n * q - s * s)""",
                                  _DAILY_SQL)


def smoothed_campaign_ctr(spark: SparkSession, base_dir: str) -> DataFrame:
    """Campaign CTR shrunk toward its channel's typical rate."""
    m = Models(spark, base_dir)
    return reports.smoothed_campaign_ctr(m.mart, m.campaign_dim)


SMOOTHED_CAMPAIGN_CTR_SQL = with_models("""
SELECT campaign_key, channel_key, impressions, clicks, raw_ctr,
       CASE WHEN v > 0 AND m * (1 - m) > v
            THEN (clicks + m * (m * (1 - m) / v - 1)) / (impressions + (m * (1 - m) / v - 1))
            ELSE raw_ctr END AS smoothed_ctr
FROM (SELECT campaign_key, channel_key, impressions, clicks, clicks / impressions AS raw_ctr,
             avg(clicks / impressions) OVER (PARTITION BY channel_key) AS m,
             var_pop(clicks / impressions) OVER (PARTITION BY channel_key) AS v
      FROM mart WHERE impressions > 0 AND clicks IS NOT NULL)""")


def load_lag_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fact rows per load lag in days, with shares, to size the incremental lookback."""
    return feed_audit.load_lag_distribution(Models(spark, base_dir).fact)


LOAD_LAG_DISTRIBUTION_SQL = with_models(f"""
SELECT load_lag_days, fact_rows,
       {exact_round_sql('100 * fact_rows', 'sum(fact_rows) OVER ()', 2)} AS share_pct,
       {exact_round_sql('100 * sum(fact_rows) OVER (ORDER BY load_lag_days)', 'sum(fact_rows) OVER ()', 2)}
           AS cumulative_share_pct
FROM (SELECT load_lag_days, count(*) AS fact_rows FROM fct WHERE load_lag_days IS NOT NULL GROUP BY 1)""")


def restated_spend_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Campaign-days delivered with differing figures."""
    return feed_audit.restated_spend_rows(Models(spark, base_dir).feeds.spend)


RESTATED_SPEND_ROWS_SQL = """
SELECT event_date, campaign_id, count(*) AS versions, CAST(sum(n) AS BIGINT) AS deliveries,
       min(f) AS first_loaded_at, max(l) AS last_loaded_at,
       min(spend_pence) AS min_spend_pence, max(spend_pence) AS max_spend_pence
FROM (SELECT event_date, campaign_id, impressions, clicks, conversions, spend_pence, count(*) AS n,
             min(loaded_at) AS f, max(loaded_at) AS l
      FROM ad_spend_daily WHERE event_date IS NOT NULL AND campaign_id IS NOT NULL
      GROUP BY ALL)
GROUP BY event_date, campaign_id HAVING count(*) >= 2"""


def duplicate_deliveries(spark: SparkSession, base_dir: str) -> DataFrame:
    """Spend rows delivered more than once with every value identical."""
    return feed_audit.duplicate_deliveries(Models(spark, base_dir).feeds.spend)


DUPLICATE_DELIVERIES_SQL = """
SELECT event_date, campaign_id, impressions, clicks, conversions, spend_pence, loaded_at, count(*) AS copies
FROM ad_spend_daily GROUP BY ALL HAVING count(*) > 1"""


def landing_volume_by_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per landing day: rows, campaigns, event-date range and late rows."""
    return feed_audit.landing_volume_by_day(Models(spark, base_dir).feeds.spend)


LANDING_VOLUME_BY_DAY_SQL = """
SELECT CAST(loaded_at AS DATE) AS landing_date, count(*) AS row_count, count(DISTINCT campaign_id) AS campaigns,
       min(event_date) AS min_event_date, max(event_date) AS max_event_date,
       count(*) FILTER (WHERE event_date IS NOT NULL
                        AND date_diff('day', event_date, CAST(loaded_at AS DATE)) > 3) AS late_rows
FROM ad_spend_daily WHERE loaded_at IS NOT NULL GROUP BY 1"""


def restatement_impact(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per campaign and month, spend as first delivered against spend as last delivered."""
    return feed_audit.restatement_impact(Models(spark, base_dir).fact)


RESTATEMENT_IMPACT_SQL = with_models("""
SELECT campaign_key, CAST(date_trunc('month', event_date) AS DATE) AS month_start, count(*) AS campaign_days,
       count(*) FILTER (WHERE NOT separate AND first_spend IS DISTINCT FROM last_spend) AS restated_days,
       CAST(sum(first_spend) FILTER (WHERE NOT separate) AS DECIMAL(18,2)) AS first_spend_gbp,
       CAST(sum(last_spend) FILTER (WHERE NOT separate) AS DECIMAL(18,2)) AS last_spend_gbp,
       count(*) FILTER (WHERE separate) AS separate_days,
       CAST(sum(all_spend) FILTER (WHERE separate) AS DECIMAL(18,2)) AS separate_spend_gbp,
       CAST(CAST(sum(last_spend) FILTER (WHERE NOT separate) AS DECIMAL(18,2))
            - CAST(sum(first_spend) FILTER (WHERE NOT separate) AS DECIMAL(18,2)) AS DECIMAL(18,2)) AS change_gbp
FROM (SELECT campaign_key, event_date, max(at_once) > 1 AS separate, sum(spend_gbp) AS all_spend,
             sum(spend_gbp) FILTER (WHERE loaded_at = f) AS first_spend,
             sum(spend_gbp) FILTER (WHERE loaded_at = l) AS last_spend
      FROM (SELECT *, min(loaded_at) OVER (PARTITION BY ad_spend_key) AS f,
                   max(loaded_at) OVER (PARTITION BY ad_spend_key) AS l,
                   count(*) OVER (PARTITION BY ad_spend_key, loaded_at) AS at_once
            FROM (SELECT DISTINCT ad_spend_key, campaign_key, event_date, impressions, clicks, conversions,
                                  spend_gbp, loaded_at
                  FROM fct WHERE event_date IS NOT NULL AND loaded_at IS NOT NULL))
      GROUP BY ad_spend_key, campaign_key, event_date)
GROUP BY 1, 2""")


def campaign_delivery_calendar(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per campaign and flight day: delivery, spend and cumulative share of budget."""
    m = Models(spark, base_dir)
    return reports.campaign_delivery_calendar(m.fact, m.campaign_dim)


def overspend_causes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Campaigns above 110 percent of budget, explained by pacing or by duplicated rows."""
    m = Models(spark, base_dir)
    return feed_audit.overspend_causes(m.fact, check_spend_within_budget(m.mart))


def extract_budget_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per campaign across the monthly extracts: first and last booked budget and budget changes."""
    return feed_audit.extract_budget_drift(Models(spark, base_dir).feeds.extracts)


EXTRACT_BUDGET_DRIFT_SQL = """
SELECT campaign_id, count(*) AS extracts, min(extract_date) AS first_extract_date,
       max(extract_date) AS last_extract_date, arg_min_null(budget_gbp, extract_date) AS first_budget_gbp,
       arg_max_null(budget_gbp, extract_date) AS last_budget_gbp,
       count(*) FILTER (WHERE prev_date IS NOT NULL AND prev IS DISTINCT FROM budget_gbp) AS budget_changes
FROM (SELECT campaign_id, extract_date, budget_gbp,
             lag(budget_gbp) OVER w AS prev, lag(extract_date) OVER w AS prev_date
      FROM (SELECT DISTINCT campaign_id, extract_date, budget_gbp FROM booking_extracts
            WHERE campaign_id IS NOT NULL)
      WINDOW w AS (PARTITION BY campaign_id ORDER BY extract_date))
GROUP BY campaign_id"""


def channel_weekly_pacing(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per booked channel and week, spend against the pro-rata budget of campaigns in flight."""
    m = Models(spark, base_dir)
    return reports.channel_weekly_pacing(m.fact, m.staged_campaigns)


CHANNEL_WEEKLY_PACING_SQL = with_models("""
SELECT channel_key, week_start, CAST(sum(in_flight) AS BIGINT) AS campaigns_in_flight,
       CAST(sum(delivering) AS BIGINT) AS delivering_campaigns, sum(budget) AS pro_rata_budget_gbp,
       CAST(sum(spend) AS DECIMAL(18,2)) AS spend_gbp,
       CASE WHEN sum(budget) > 0 THEN CAST(sum(spend) AS DOUBLE) * 100 / sum(budget) END AS pacing_pct
FROM (
    SELECT channel_key, CAST(date_trunc('week', event_date) AS DATE) AS week_start, sum(spend_gbp) AS spend,
           count(DISTINCT campaign_key) AS delivering, CAST(NULL AS DOUBLE) AS budget, 0 AS in_flight
    FROM fct WHERE event_date IS NOT NULL GROUP BY 1, 2
    UNION ALL
    SELECT channel_id, CAST(w AS DATE), NULL, 0,
           CAST(budget_gbp * (date_diff('day', greatest(start_date, CAST(w AS DATE)),
                                        least(end_date, CAST(w AS DATE) + 6)) + 1) AS DOUBLE)
               / flight_length_days,
           1
    FROM (SELECT *, unnest(generate_series(CAST(date_trunc('week', start_date) AS DATE),
                                           CAST(date_trunc('week', end_date) AS DATE), INTERVAL 7 DAY)) AS w
          FROM stg_campaigns
          WHERE start_date IS NOT NULL AND end_date IS NOT NULL AND start_date <= end_date AND budget_gbp > 0)
)
GROUP BY 1, 2""")


def late_landing_by_platform(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per ad platform and month, how many fact rows landed more than three and seven days late."""
    m = Models(spark, base_dir)
    return reports.late_landing_by_platform(m.fact, m.campaign_dim)


LATE_LANDING_BY_PLATFORM_SQL = with_models(f"""
SELECT platform, month_start, fact_rows, late_rows, very_late_rows, max_lag_days,
       {exact_round_sql('100 * late_rows', 'fact_rows', 2)} AS late_share_pct
FROM (SELECT d.platform, CAST(date_trunc('month', f.event_date) AS DATE) AS month_start, count(*) AS fact_rows,
             count(*) FILTER (WHERE f.load_lag_days > 3) AS late_rows,
             count(*) FILTER (WHERE f.load_lag_days > 7) AS very_late_rows,
             max(f.load_lag_days) AS max_lag_days
      FROM fct f LEFT JOIN dim_campaign d ON f.campaign_key = d.campaign_key
      WHERE f.event_date IS NOT NULL AND f.load_lag_days IS NOT NULL
      GROUP BY 1, 2)""")


def client_monthly_budget_utilisation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per advertiser and month, spend against the pro-rata budget of its campaigns in flight."""
    m = Models(spark, base_dir)
    return reports.client_monthly_budget_utilisation(m.fact, m.staged_campaigns)


CLIENT_MONTHLY_BUDGET_UTILISATION_SQL = with_models("""
SELECT client_name, month_start, CAST(sum(in_flight) AS BIGINT) AS campaigns_in_flight,
       sum(budget) AS pro_rata_budget_gbp, CAST(sum(spend) AS DECIMAL(18,2)) AS spend_gbp,
       CASE WHEN sum(budget) > 0 THEN CAST(sum(spend) AS DOUBLE) * 100 / sum(budget) END AS utilisation_pct
FROM (
    SELECT c.client_name, CAST(date_trunc('month', f.event_date) AS DATE) AS month_start,
           sum(f.spend_gbp) AS spend, CAST(NULL AS DOUBLE) AS budget, 0 AS in_flight
    FROM fct f JOIN stg_campaigns c ON f.campaign_key = c.campaign_id
    WHERE f.event_date IS NOT NULL GROUP BY 1, 2
    UNION ALL
    SELECT client_name, CAST(m AS DATE), NULL,
           CAST(budget_gbp * (date_diff('day', greatest(start_date, CAST(m AS DATE)),
                                        least(end_date, last_day(CAST(m AS DATE)))) + 1) AS DOUBLE)
               / flight_length_days,
           1
    FROM (SELECT *, unnest(generate_series(CAST(date_trunc('month', start_date) AS DATE),
                                           CAST(date_trunc('month', end_date) AS DATE), INTERVAL 1 MONTH)) AS m
          FROM stg_campaigns
          WHERE start_date IS NOT NULL AND end_date IS NOT NULL AND start_date <= end_date AND budget_gbp > 0)
)
GROUP BY 1, 2""")
