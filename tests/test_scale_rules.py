"""Results that must not depend on the number of rows, and hand-worked cases of the audits."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from pacehouse.operators.approx import stratified_sample
from pacehouse.operators.feed_audit import overspend_causes, restatement_impact
from pacehouse.operators.history import observations
from pacehouse.operators.ordering import global_row_number, rank_within_group
from pacehouse.operators.reports import campaign_delivery_calendar
from pacehouse.plans.history import SnapshotStore
from pacehouse.plans.publish import PublishedMart

HEADER = "event_date,campaign_id,impressions,clicks,conversions,spend_pence,loaded_at"
LINES = "file_name string, line_no long, line string"


@pytest.fixture(scope="module")
def many(spark):
    """400,000 rows with columns beside those that are sorted by."""
    return spark.range(0, 400_000, 1, 8).select(
        "id", (F.xxhash64("id") % 1000).alias("v"), (F.col("id") % 4).alias("g"),
        F.sha1(F.col("id").cast("string")).alias("payload"))


def test_positions_are_gapless_over_many_rows(many):
    top = global_row_number(many, [F.desc("v"), F.asc("id")], "pos").agg(
        F.count_distinct("pos"), F.min("pos"), F.max("pos")).first()
    assert tuple(top) == (400_000, 1, 400_000)
    ranks = rank_within_group(many, ["g"], [F.asc("v"), F.asc("id")], "r").groupBy("g").agg(
        F.count_distinct("r"), F.min("r"), F.max("r")).collect()
    assert [tuple(r)[1:] for r in ranks] == [(100_000, 1, 100_000)] * 4


def test_sample_is_exact_in_every_stratum_of_many_rows(many):
    sample = stratified_sample(many.withColumnRenamed("g", "channel_key"))
    assert {tuple(r) for r in sample.groupBy("channel_key").count().collect()} == {
        (g, 1000) for g in range(4)}


def test_snapshot_run_repeated_with_other_rows_is_an_error(spark, work_dir):
    def run(budget):
        rows = spark.createDataFrame(
            [(5, "n", "c", 1, dt.date(2026, 1, 1), dt.date(2026, 2, 1), budget, "ACTIVE")],
            "campaign_id long, campaign_name string, client_name string, channel_id long, "
            "start_date date, end_date date, budget_gbp long, status string")
        return observations(rows, F.lit("2026-03-01 00:00:00").cast("timestamp_ntz"))

    store = SnapshotStore(spark, work_dir)
    assert store.apply(run(10)) is True
    assert store.apply(run(10)) is False
    with pytest.raises(ValueError):
        store.apply(run(11))


FACT = ("ad_spend_key string, campaign_key long, event_date date, impressions long, clicks long, "
        "conversions long, spend_gbp decimal(18,2), loaded_at timestamp_ntz")


def row(key, campaign, day, spend, landed):
    landed = landed and dt.datetime(2026, 1, landed)
    return key, campaign, dt.date(2026, 1, day), 1, 1, 0, Decimal(spend), landed


def test_restatements_and_separate_rows_account_for_all_spend(spark):
    rows = [row("a", 1, 1, 10, 2), row("a", 1, 1, 12, 5), row("b", 1, 2, 7, 3), row("b", 1, 2, 7, 3),
            row("c", 1, 3, 4, 4), row("c", 1, 3, 5, 4), row("c", 1, 3, 6, 5)]
    found = restatement_impact(spark.createDataFrame(rows, FACT)).first().asDict()
    assert (found["campaign_days"], found["restated_days"], found["separate_days"]) == (3, 1, 1)
    assert (found["first_spend_gbp"], found["last_spend_gbp"]) == (17, 19)
    assert found["separate_spend_gbp"] == 15


def test_overspend_is_explained(spark):
    rows = [row("a", 1, 1, 60, 2), row("a", 1, 1, 60, 2), row("b", 1, 2, 40, 3),
            row("c", 2, 1, 90, None), row("c", 2, 1, 95, 4), row("d", 2, 3, 30, 4)]
    failures = spark.createDataFrame(
        [(1, "x", 100, Decimal(160), 160.0), (2, "y", 100, Decimal(215), 215.0)],
        "campaign_key long, campaign_name string, budget_gbp long, spend_gbp decimal(18,2), "
        "budget_spent_pct double")
    found = {r["campaign_key"]: tuple(r)[5:] for r in overspend_causes(
        spark.createDataFrame(rows, FACT), failures).collect()}
    assert found == {1: (60, 0, 100.0, "duplicated rows"), 2: (0, 90, 125.0, "pacing")}


def test_delivery_calendar_by_hand(spark):
    fact = spark.createDataFrame([row("a", 1, 1, 10, 2), row("b", 1, 3, 15, 4), row("c", 1, 9, 5, 9)], FACT)
    flights = spark.createDataFrame(
        [(1, dt.date(2026, 1, 2), dt.date(2026, 1, 4), 100), (2, dt.date(2026, 1, 2), dt.date(2026, 1, 2), None),
         (3, dt.date(2026, 1, 2), dt.date(2026, 1, 1), 5), (4, None, dt.date(2026, 1, 1), 5)],
        "campaign_key long, start_date date, end_date date, budget_gbp long")
    found = sorted(tuple(r) for r in campaign_delivery_calendar(fact, flights).collect())
    assert found == [(1, dt.date(2026, 1, 2), False, 0, 10.0), (1, dt.date(2026, 1, 3), True, 15, 25.0),
                     (1, dt.date(2026, 1, 4), False, 0, 25.0), (2, dt.date(2026, 1, 2), False, 0, None)]


def test_failed_build_leaves_the_published_mart(spark, work_dir):
    def mart(name, pct):
        return spark.createDataFrame([(1, name, 100, Decimal(1), pct)],
                                     "campaign_key long, campaign_name string, budget_gbp long, "
                                     "spend_gbp decimal(18,2), budget_spent_pct double")

    published = PublishedMart(spark, work_dir)
    assert published.publish(mart("old", None)).isEmpty()
    assert published.publish(mart("new", 110.1)).count() == 1
    assert published.read().first()["campaign_name"] == "old"
    assert published.publish(mart("newer", 110.0)).isEmpty()
    assert published.read().first()["campaign_name"] == "newer"
