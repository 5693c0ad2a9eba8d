"""Jobs for the data checks, the quality report and feed freshness."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pacehouse.functions.columns import pence_to_pounds
from pacehouse.operators import quality as q
from pacehouse.plans.sql_text import pence_to_gbp_sql, with_models
from pacehouse.plans.warehouse import Models

FRESHNESS_AS_OF = "2027-01-05 00:00:00"
SPEND_ROWS_PER_TASK = 500_000


@dataclass
class CheckedTables:
    """Every table the warehouse's data checks read."""

    raw_channels: DataFrame
    raw_campaigns: DataFrame
    raw_spend: DataFrame
    staged_channels: DataFrame
    staged_campaigns: DataFrame
    staged_spend: DataFrame
    date_dim: DataFrame
    channel_dim: DataFrame
    campaign_dim: DataFrame
    fact: DataFrame
    mart: DataFrame

    @classmethod
    def of(cls, m: Models, fact: DataFrame | None = None, mart: DataFrame | None = None
           ) -> "CheckedTables":
        return cls(m.feeds.channels, m.feeds.campaigns, m.feeds.spend, m.staged_channels,
                   m.staged_campaigns, m.staged_spend, m.date_dim, m.channel_dim, m.campaign_dim,
                   m.fact if fact is None else fact, m.mart if mart is None else mart)


def _not_null(table: str, column: str) -> tuple[str, F.Column]:
    return f"not_null:{table}.{column}", F.col(column).isNull()


def _spend_tasks(raw_spend: DataFrame) -> int:
    """Number of tasks that count the spend rows.

    A join moves the side with fewer tasks. With as many as a join takes, the grouped spend stays
    in place and only the campaigns move.
    """
    tasks = 1 + raw_spend.count() // SPEND_ROWS_PER_TASK
    joined = int(raw_spend.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return tasks if tasks == 1 else max(tasks, joined)


def warehouse_checks(t: CheckedTables) -> list[DataFrame]:
    """The 38 data checks of the warehouse, as (check_name, failures) parts of one report.

    Row-level checks of a table (not-null, relationships, business rules,
    accepted values) share one pass over it: parents are attached with
    left joins on de-duplicated keys and every condition is counted in the
    same aggregate. The spend feed, the fact and the mart, which all stem from
    the largest table, are read once each, their unique check included.
    """
    parts = []
    for df, table, column in [
        (t.raw_channels, "media_channels", "channel_id"),
        (t.raw_campaigns, "media_campaigns", "campaign_id"),
        (t.staged_channels, "staged_channels", "channel_id"),
        (t.staged_campaigns, "staged_campaigns", "campaign_id"),
        (t.date_dim, "date_dimension", "date_key"),
        (t.channel_dim, "channel_dimension", "channel_key"),
        (t.campaign_dim, "campaign_dimension", "campaign_key"),
    ]:
        parts.append(q.unique_count(df, f"unique:{table}.{column}", column))

    # Channels: the raw list, its staged copy and the dimension hold the same rows.
    parts.append(q.aggregate_checks(t.raw_channels, {
        "not_null:media_channels.channel_id": F.count_if(F.col("channel_id").isNull()),
        "not_null:staged_channels.channel_id": F.count_if(F.col("channel_id").isNull()),
        "accepted:staged_channels.channel_group": q.distinct_outside("channel_group", q.CHANNEL_GROUPS),
    }))
    parts.append(q.counted_checks(t.channel_dim, dict([_not_null("channel_dimension", "channel_key")])))

    # Campaigns: the raw feed with its channel relationship, and the staged rows.
    raw = q.with_parent_flag(t.raw_campaigns, "channel_id", t.raw_channels, "channel_id", "_no_channel")
    parts.append(q.counted_checks(raw, dict([
        _not_null("media_campaigns", "campaign_id"),
        ("relationships:media_campaigns.channel_id", F.col("_no_channel"))])))
    parts.append(q.aggregate_checks(t.staged_campaigns, {
        "not_null:staged_campaigns.campaign_id": F.count_if(F.col("campaign_id").isNull()),
        "not_null:staged_campaigns.flight_length_days": F.count_if(F.col("flight_length_days").isNull()),
        "accepted:staged_campaigns.campaign_status": q.distinct_outside("campaign_status",
                                                                        q.CAMPAIGN_STATUSES),
    }))
    dim = q.with_parent_flag(t.campaign_dim, "channel_key", t.channel_dim, "channel_key", "_no_channel")
    parts.append(q.counted_checks(dim, dict([
        _not_null("campaign_dimension", "campaign_key"), _not_null("campaign_dimension", "budget_gbp"),
        ("relationships:campaign_dimension.channel_key", F.col("_no_channel"))])))
    parts.append(q.counted_checks(t.date_dim, dict([_not_null("date_dimension", "date_key")])))

    # Spend: the raw feed and its staged rows are one to one, so one pass counts both.
    tasks = _spend_tasks(t.raw_spend)
    parts.append(q.hashed_key_checks(
        t.staged_spend, "ad_spend_key", ("event_date", "campaign_id"),
        "unique:staged_ad_spend.ad_spend_key",
        dict([_not_null("staged_ad_spend", "ad_spend_key"), _not_null("staged_ad_spend", "spend_gbp")]),
        parents=(("campaign_id", t.staged_campaigns, "campaign_id", "_no_campaign"),),
        group_conditions=dict([
            _not_null("ad_spend_daily", "event_date"), _not_null("ad_spend_daily", "campaign_id"),
            _not_null("staged_ad_spend", "campaign_id"),
            ("relationships:staged_ad_spend.campaign_id", F.col("_no_campaign"))]), tasks=tasks))

    # The fact: keys, relationships and the business rules in one pass. date_key stands for the date.
    negative = None
    for m in ("impressions", "clicks", "conversions", "spend_gbp"):
        c = F.coalesce(F.col(m) < 0, F.lit(False))
        negative = c if negative is None else negative | c
    parts.append(q.hashed_key_checks(
        t.fact, "ad_spend_key", ("date_key", "campaign_key"),
        "unique:ad_performance_fact.ad_spend_key",
        dict([_not_null("ad_performance_fact", "ad_spend_key"),
              _not_null("ad_performance_fact", "spend_gbp"),
              ("check_clicks_within_impressions", F.col("clicks") > F.col("impressions")),
              ("check_non_negative_metrics", negative)]),
        parents=(("campaign_key", t.campaign_dim, "campaign_key", "_no_campaign"),
                 ("date_key", t.date_dim, "date_key", "_no_date")),
        group_conditions=dict([
            _not_null("ad_performance_fact", "campaign_key"),
            ("relationships:ad_performance_fact.campaign_key", F.col("_no_campaign")),
            ("relationships:ad_performance_fact.date_key", F.col("_no_date"))]), tasks=tasks))

    parts.append(q.keyed_checks(t.mart, "campaign_key", "unique:campaign_pacing_mart.campaign_key", dict([
        _not_null("campaign_pacing_mart", "campaign_key"),
        ("check_spend_within_budget", F.col("budget_spent_pct") > 110)])))
    return parts


def data_quality_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Failure count and pass/fail status of all 38 data checks."""
    return q.quality_report(warehouse_checks(CheckedTables.of(Models(spark, base_dir))))


def _unique_sql(table: str, column: str) -> str:
    return (f"SELECT 'unique:{table}.{column}' AS check_name, count(*) AS failures FROM "
            f"(SELECT {column} FROM {table} WHERE {column} IS NOT NULL GROUP BY {column} "
            f"HAVING count(*) > 1)")


def _not_null_sql(table: str, column: str) -> str:
    return (f"SELECT 'not_null:{table}.{column}' AS check_name, count(*) AS failures FROM {table} "
            f"WHERE {column} IS NULL")


def _accepted_sql(table: str, column: str, values: list[str]) -> str:
    listed = ", ".join(f"'{v}'" for v in values)
    return (f"SELECT 'accepted:{table}.{column}' AS check_name, count(DISTINCT {column}) AS failures "
            f"FROM {table} WHERE {column} IS NOT NULL AND {column} NOT IN ({listed})")


def _relationship_sql(table: str, column: str, parent: str) -> str:
    return (f"SELECT 'relationships:{table}.{column}' AS check_name, count(*) AS failures FROM {table} "
            f"WHERE {column} IS NOT NULL AND {column} NOT IN "
            f"(SELECT {column} FROM {parent} WHERE {column} IS NOT NULL)")


_SQL_TABLES = ("staged_channels AS (SELECT * FROM stg_channels),\n"
               "staged_campaigns AS (SELECT * FROM stg_campaigns),\n"
               "staged_ad_spend AS (SELECT * FROM stg_ad_spend),\n"
               "date_dimension AS (SELECT * FROM dim_date),\n"
               "channel_dimension AS (SELECT * FROM dim_channel),\n"
               "campaign_dimension AS (SELECT * FROM dim_campaign),\n"
               "ad_performance_fact AS (SELECT * FROM fct),\n"
               "campaign_pacing_mart AS (SELECT * FROM mart)")

_UNIQUE_NOT_NULL = [("media_channels", "channel_id"), ("media_campaigns", "campaign_id"),
                    ("staged_channels", "channel_id"), ("staged_campaigns", "campaign_id"),
                    ("staged_ad_spend", "ad_spend_key"), ("date_dimension", "date_key"),
                    ("channel_dimension", "channel_key"), ("campaign_dimension", "campaign_key"),
                    ("ad_performance_fact", "ad_spend_key"), ("campaign_pacing_mart", "campaign_key")]
_NOT_NULL_ONLY = [("ad_spend_daily", "event_date"), ("ad_spend_daily", "campaign_id"),
                  ("staged_campaigns", "flight_length_days"), ("staged_ad_spend", "campaign_id"),
                  ("staged_ad_spend", "spend_gbp"), ("campaign_dimension", "budget_gbp"),
                  ("ad_performance_fact", "campaign_key"), ("ad_performance_fact", "spend_gbp")]

DATA_QUALITY_REPORT_SQL = with_models(
    "SELECT check_name, CAST(failures AS BIGINT) AS failures, "
    "CASE WHEN failures = 0 THEN 'pass' ELSE 'fail' END AS status FROM (\n"
    + "\nUNION ALL ".join(
        [_unique_sql(t, c) for t, c in _UNIQUE_NOT_NULL]
        + [_not_null_sql(t, c) for t, c in _UNIQUE_NOT_NULL + _NOT_NULL_ONLY]
        + [_accepted_sql("staged_channels", "channel_group", q.CHANNEL_GROUPS),
           _accepted_sql("staged_campaigns", "campaign_status", q.CAMPAIGN_STATUSES),
           _relationship_sql("media_campaigns", "channel_id", "media_channels"),
           _relationship_sql("staged_ad_spend", "campaign_id", "staged_campaigns"),
           _relationship_sql("campaign_dimension", "channel_key", "channel_dimension"),
           _relationship_sql("ad_performance_fact", "campaign_key", "campaign_dimension"),
           _relationship_sql("ad_performance_fact", "date_key", "date_dimension"),
           "SELECT 'check_clicks_within_impressions', count(*) FROM fct WHERE clicks > impressions",
           "SELECT 'check_non_negative_metrics', count(*) FROM fct WHERE impressions < 0 OR "
           "clicks < 0 OR conversions < 0 OR spend_gbp < 0",
           "SELECT 'check_spend_within_budget', count(*) FROM mart WHERE budget_spent_pct > 110"])
    + ")", _SQL_TABLES)


def check_spend_key_unique(spark: SparkSession, base_dir: str) -> DataFrame:
    """Staged spend keys occurring more than once, with their counts."""
    return q.check_unique(Models(spark, base_dir).staged_spend, "ad_spend_key")


CHECK_SPEND_KEY_UNIQUE_SQL = with_models(
    "SELECT ad_spend_key, count(*) AS n_records FROM stg_ad_spend WHERE ad_spend_key IS NOT NULL "
    "GROUP BY ad_spend_key HAVING count(*) > 1")


def check_spend_not_null(spark: SparkSession, base_dir: str) -> DataFrame:
    """Spend rows lacking an event date, a campaign id or a spend amount, per missing column."""
    return q.check_spend_not_null(Models(spark, base_dir).feeds.spend)


CHECK_SPEND_NOT_NULL_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, event_date, campaign_id, impressions, clicks, conversions, "
    f"spend_pence, loaded_at FROM ad_spend_daily WHERE {c} IS NULL"
    for c in ("event_date", "campaign_id", "spend_pence"))


def check_campaign_status_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cleaned campaign statuses outside ACTIVE, PAUSED and COMPLETED, with counts."""
    return q.check_accepted_values(Models(spark, base_dir).staged_campaigns, "campaign_status",
                                   q.CAMPAIGN_STATUSES)


CHECK_CAMPAIGN_STATUS_VALUES_SQL = with_models(
    "SELECT campaign_status, count(*) AS n_records FROM stg_campaigns WHERE campaign_status IS NOT NULL "
    "AND campaign_status NOT IN ('ACTIVE', 'PAUSED', 'COMPLETED') GROUP BY campaign_status")


def check_channel_group_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """Channel groups outside Search, Social, Display, Video and Commerce, with counts."""
    return q.check_accepted_values(Models(spark, base_dir).staged_channels, "channel_group",
                                   q.CHANNEL_GROUPS)


CHECK_CHANNEL_GROUP_VALUES_SQL = (
    "SELECT channel_group, count(*) AS n_records FROM media_channels WHERE channel_group IS NOT NULL "
    "AND channel_group NOT IN ('Search', 'Social', 'Display', 'Video', 'Commerce') GROUP BY channel_group")


def check_campaign_channel_exists(spark: SparkSession, base_dir: str) -> DataFrame:
    """Booked campaigns whose channel id is missing from the channel list."""
    f = Models(spark, base_dir).feeds
    return q.check_relationships(f.campaigns, "channel_id", f.channels, "channel_id").select(
        "campaign_id", "channel_id")


CHECK_CAMPAIGN_CHANNEL_EXISTS_SQL = (
    "SELECT campaign_id, channel_id FROM media_campaigns WHERE channel_id IS NOT NULL AND channel_id "
    "NOT IN (SELECT channel_id FROM media_channels)")


def check_spend_campaign_exists(spark: SparkSession, base_dir: str) -> DataFrame:
    """Staged spend rows whose campaign id matches no booked campaign (dropped from the fact)."""
    m = Models(spark, base_dir)
    return q.check_relationships(m.staged_spend, "campaign_id", m.feeds.campaigns, "campaign_id").select(
        "ad_spend_key", "event_date", "campaign_id", "spend_gbp", "loaded_at")


CHECK_SPEND_CAMPAIGN_EXISTS_SQL = with_models(
    "SELECT ad_spend_key, event_date, campaign_id, spend_gbp, loaded_at FROM stg_ad_spend "
    "WHERE campaign_id IS NOT NULL AND campaign_id NOT IN (SELECT campaign_id FROM media_campaigns)")


def check_fact_date_in_calendar(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fact rows whose date key is missing from the 2026 date dimension."""
    m = Models(spark, base_dir)
    return q.check_relationships(m.fact, "date_key", m.date_dim, "date_key").select(
        "ad_spend_key", "date_key", "campaign_key", "event_date")


CHECK_FACT_DATE_IN_CALENDAR_SQL = with_models(
    "SELECT ad_spend_key, date_key, campaign_key, event_date FROM fct WHERE date_key IS NOT NULL "
    "AND date_key NOT IN (SELECT date_key FROM dim_date)")


def check_clicks_within_impressions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fact rows reporting more clicks than impressions."""
    return q.check_clicks_within_impressions(Models(spark, base_dir).fact)


CHECK_CLICKS_WITHIN_IMPRESSIONS_SQL = with_models(
    "SELECT ad_spend_key, event_date, campaign_key, impressions, clicks FROM fct WHERE clicks > impressions")


def check_non_negative_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fact rows with a negative impressions, clicks, conversions or spend."""
    return q.check_non_negative_metrics(Models(spark, base_dir).fact)


CHECK_NON_NEGATIVE_METRICS_SQL = with_models(
    "SELECT ad_spend_key, event_date, campaign_key, impressions, clicks, conversions, spend_gbp FROM fct "
    "WHERE impressions < 0 OR clicks < 0 OR conversions < 0 OR spend_gbp < 0")


def check_spend_within_budget(spark: SparkSession, base_dir: str) -> DataFrame:
    """Campaigns whose rounded budget spent percentage exceeds 110."""
    return q.check_spend_within_budget(Models(spark, base_dir).mart)


CHECK_SPEND_WITHIN_BUDGET_SQL = with_models(
    "SELECT campaign_key, campaign_name, budget_gbp, spend_gbp, budget_spent_pct FROM mart "
    "WHERE budget_spent_pct > 110")


def source_freshness(spark: SparkSession, base_dir: str) -> DataFrame:
    """Age of the newest landed spend row at 2027-01-05, graded pass, warn or error."""
    return q.source_freshness(Models(spark, base_dir).feeds.spend, "loaded_at", FRESHNESS_AS_OF)


SOURCE_FRESHNESS_SQL = (
    "SELECT TIMESTAMP '2027-01-05 00:00:00' AS as_of, max_loaded_at, "
    "CAST(date_diff('second', max_loaded_at, TIMESTAMP '2027-01-05 00:00:00') AS BIGINT) AS age_seconds, "
    "CASE WHEN max_loaded_at IS NULL OR date_diff('second', max_loaded_at, TIMESTAMP '2027-01-05 00:00:00') "
    "> 604800 THEN 'error' WHEN date_diff('second', max_loaded_at, TIMESTAMP '2027-01-05 00:00:00') > 259200 "
    "THEN 'warn' ELSE 'pass' END AS status "
    "FROM (SELECT max(loaded_at) AS max_loaded_at FROM ad_spend_daily)")


def client_name_variants(spark: SparkSession, base_dir: str) -> DataFrame:
    """Advertisers booked under names differing only in case or surrounding white space."""
    return q.client_name_variants(Models(spark, base_dir).feeds.campaigns)


CLIENT_NAME_VARIANTS_SQL = r"""
SELECT normalized_name, count(DISTINCT client_name) AS variants, count(*) AS campaigns
FROM (SELECT lower(regexp_replace(client_name, '^[\t\n\x0B\f\r\x{85}\pZ]+|[\t\n\x0B\f\r\x{85}\pZ]+$', '', 'g'))
             AS normalized_name, client_name
      FROM media_campaigns WHERE client_name IS NOT NULL)
GROUP BY normalized_name HAVING count(DISTINCT client_name) >= 2"""


def orphan_spend_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per campaign id reported by the platforms but never booked: spend and date range."""
    f = Models(spark, base_dir).feeds
    orphans = q.check_relationships(f.spend, "campaign_id", f.campaigns, "campaign_id")
    return orphans.groupBy("campaign_id").agg(
        F.count(F.lit(1)).alias("spend_rows"),
        pence_to_pounds(F.sum("spend_pence")).alias("spend_gbp"),
        F.min("event_date").alias("first_event_date"),
        F.max("event_date").alias("last_event_date"),
        F.max("loaded_at").alias("last_loaded_at"),
    )


ORPHAN_SPEND_SUMMARY_SQL = f"""
SELECT campaign_id, count(*) AS spend_rows, {pence_to_gbp_sql('sum(spend_pence)')} AS spend_gbp,
       min(event_date) AS first_event_date, max(event_date) AS last_event_date,
       max(loaded_at) AS last_loaded_at
FROM ad_spend_daily
WHERE campaign_id IS NOT NULL AND campaign_id NOT IN (SELECT campaign_id FROM media_campaigns)
GROUP BY campaign_id"""

