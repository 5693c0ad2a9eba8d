"""Streaming jobs give the batch answer whatever the batch sizes, and survive a rerun."""

import datetime as dt
import glob
import os

import pytest
from pyspark.sql import functions as F

from pacehouse.operators.fact import  fct_ad_performance
from pacehouse.operators.staging import stg_ad_spend, stg_campaigns
from pacehouse.sources.feeds import SPEND_COLUMNS, Feeds
from pacehouse.streaming import spend_stream as ss


def _land(df, folder, part_col):
    """Write one Parquet file per value of part_col, with modification times in value order."""
    df.repartition(1, part_col).write.partitionBy(part_col).parquet(folder)
    for i, d in enumerate(sorted(glob.glob(os.path.join(folder, f"{part_col}=*")))):
        for f in glob.glob(os.path.join(d, "*.parquet")):
            os.utime(f, (1_700_000_000 + i, 1_700_000_000 + i))
    return folder


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda t: tuple((v is None, str(v)) for v in t))


@pytest.fixture(scope="module")
def feed(spark, small_dir, tmp_path_factory):
    feeds = Feeds(spark, small_dir)
    spend = feeds.spend.where(
        F.col("loaded_at").between(dt.datetime(2026, 4, 1), dt.datetime(2026, 4, 10))
        | F.col("loaded_at").isNull() | (F.col("campaign_id") == 1000000)
        & (F.col("loaded_at") < dt.datetime(2026, 4, 14))).cache()
    landing = str(tmp_path_factory.mktemp("landing") / "spend")
    day = F.coalesce(F.date_format(F.to_date("loaded_at"), "yyyy-MM-dd"), F.lit("0000-00-00"))
    _land(spend.withColumn("landing_day", day), landing, "landing_day")
    return spend, feeds.campaigns, landing


def _stream(spark, landing, n):
    return ss.read_spend_stream(spark, landing, files_per_batch=n).select(*SPEND_COLUMNS)


def _fact(spend, campaigns):
    return fct_ad_performance(stg_ad_spend(spend), stg_campaigns(campaigns))


def test_delivery_dedup_passes_each_distinct_row_once(spark, feed, tmp_path):
    spend, _, landing = feed
    work = str(tmp_path / "dedup")
    ss.stream_delivery_dedup(spark, _stream(spark, landing, 4), f"{work}/rows", work)
    ss.stream_delivery_dedup(spark, _stream(spark, landing, 4), f"{work}/rows", work)
    assert _rows(ss.read_deduplicated(spark, f"{work}/rows")) == _rows(spend.distinct())


def _brute_force_alerts(spend_rows, budgets):
    totals, crossed, out = {}, {}, []
    rows = sorted((r for r in spend_rows if r.campaign_id in budgets and r.loaded_at is not None),
                  key=lambda r: r.loaded_at)
    by_time = {}
    for r in rows:
        key = (r.campaign_id, r.loaded_at)
        by_time[key] = by_time.get(key, 0) + (r.spend_pence or 0)
    for (cid, ts), amount in sorted(by_time.items(), key=lambda kv: kv[0][1]):
        totals[cid] = totals.get(cid, 0) + amount
        for p in (80, 100, 110):
            if (cid, p) not in crossed and totals[cid] * 100 >= p * budgets[cid] * 100:
                crossed[(cid, p)] = True
                out.append((cid, p, ts, totals[cid]))
    return sorted(out)


def test_pacing_alerts_fire_once_per_threshold(spark, feed, tmp_path):
    spend, campaigns, landing = feed
    budgets = {r.campaign_id: r.budget_gbp for r in campaigns.collect()
               if r.budget_gbp is not None and r.budget_gbp > 0}
    # Tiny budgets so that thresholds are crossed inside the slice of the feed.
    small = campaigns.withColumn("budget_gbp", F.when(F.col("budget_gbp") > 0, F.lit(50)))
    budgets = {k: 50 for k in budgets}
    work = str(tmp_path / "alerts")
    ss.stream_pacing_alerts(spark, _stream(spark, landing, 5), small, f"{work}/alerts", work)
    ss.stream_pacing_alerts(spark, _stream(spark, landing, 5), small, f"{work}/alerts", work)
    got = sorted((r.campaign_id, r.threshold_pct, r.crossed_at, int(r.cumulative_spend_gbp * 100))
                 for r in ss.read_alerts(spark, f"{work}/alerts").collect())
    expected = _brute_force_alerts(spend.collect(), budgets)
    assert got == expected and len(got) > 0


def test_pacing_alerts_hold_the_whole_amount_of_a_landing_time_split_over_batches(spark, tmp_path):
    first, second = dt.datetime(2026, 5, 1, 4), dt.datetime(2026, 5, 2, 4)
    day = dt.date(2026, 4, 30)
    # Campaign 1 (budget 100) passes 80 % and then 100 % at the same landing time, in two batches.
    batches = [[(day, 1, 5, 1, 0, 5000, first), (day, 2, 5, 1, 0, 9000, first)],
               [(day, 1, 5, 1, 0, 3500, second)],
               [(day, 1, 5, 1, 0, 2000, second), (day, 2, 5, 1, 0, 500, second)]]
    landing, work = str(tmp_path / "landing"), str(tmp_path / "work")
    rows = [(n, *row) for n, batch in enumerate(batches) for row in batch]
    spend = spark.createDataFrame(
        rows, "part int, event_date date, campaign_id long, impressions long, clicks long, "
              "conversions long, spend_pence long, loaded_at timestamp_ntz")
    _land(spend, landing, "part")
    campaigns = spark.createDataFrame([(1, 100), (2, 100)], "campaign_id long, budget_gbp long")
    ss.stream_pacing_alerts(spark, _stream(spark, landing, 1), campaigns, f"{work}/alerts", work)
    got = sorted((r.campaign_id, r.threshold_pct, r.crossed_at, int(r.cumulative_spend_gbp * 100))
                 for r in ss.read_alerts(spark, f"{work}/alerts").collect())
    assert got == [(1, 80, second, 10500), (1, 100, second, 10500), (2, 80, first, 9000)]


def test_a_credit_of_the_same_landing_time_prevents_an_alert(spark, tmp_path):
    first, second = dt.datetime(2026, 5, 1, 4), dt.datetime(2026, 5, 2, 4, 15, 0, 5)
    day = dt.date(2026, 4, 30)
    # Campaign 1 (budget 100) would pass 80 % if its credit, in a batch of its own, came later.
    batches = [[(day, 1, 5, 1, 0, 9000, first)], [(day, 1, 5, 1, 0, -3000, first)],
               [(day, 1, 5, 1, 0, 2500, second), (day, 2, 5, 1, 0, None, second)]]
    landing, work = str(tmp_path / "landing"), str(tmp_path / "work")
    campaigns = spark.createDataFrame([(1, 100), (2, 100)], "campaign_id long, budget_gbp long")

    def alerts():
        return [(r.campaign_id, r.threshold_pct, r.crossed_at, int(r.cumulative_spend_gbp * 100))
                for r in ss.read_alerts(spark, f"{work}/alerts").collect()]

    for number, batch in enumerate(batches):
        spend = spark.createDataFrame(
            [(number, *row) for row in batch],
            "part int, event_date date, campaign_id long, impressions long, clicks long, "
            "conversions long, spend_pence long, loaded_at timestamp_ntz")
        spend.coalesce(1).write.mode("append").partitionBy("part").parquet(landing)
        ss.stream_pacing_alerts(spark, _stream(spark, landing, 1), campaigns, f"{work}/alerts", work,
                                complete=False)
        assert alerts() == []
    for _ in range(2):
        ss.stream_pacing_alerts(spark, _stream(spark, landing, 1), campaigns, f"{work}/alerts", work)
        assert alerts() == [(1, 80, second, 8500)]


def test_upsert_stages_rows_without_their_hashed_keys(spark, feed, tmp_path):
    _, campaigns, landing = feed
    work = str(tmp_path / "work")
    ss.stream_fact_upsert(spark, _stream(spark, landing, 100), campaigns, f"{work}/fact", work)
    assert "ad_spend_key" not in spark.read.parquet(f"{work}/batches/0/merged").columns
    assert spark.read.parquet(f"{work}/fact").where("ad_spend_key is null").isEmpty()
