"""Reading feeds: typed CSV with CRLF line ends, SQL views, and the development row limit."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from pacehouse.operators.fact import limit_recent_days
from pacehouse.sources.feeds import CAMPAIGNS_SCHEMA, SPEND_SCHEMA, load_csv_feed, publish_view


def test_load_csv_feed_reads_crlf_and_keeps_padding(spark, tmp_path):
    path = tmp_path / "campaigns.csv"
    # Invented booking rows, made up for the test.
    path.write_bytes(
        b"campaign_id,campaign_name,client_name,channel_id,start_date,end_date,budget_gbp,status\r\n"
        b"1001,Spring,Acme,1,2026-01-01,2026-03-01,28000, active \r\n"
        b"1002,Summer,Bolt,,2026-02-15,2026-05-15,,PAUSED\r\n")
    rows = load_csv_feed(spark, str(path), CAMPAIGNS_SCHEMA).orderBy("campaign_id").collect()
    assert rows[0].status == " active " and rows[0].start_date == dt.date(2026, 1, 1)
    assert rows[1].channel_id is None and rows[1].budget_gbp is None and rows[1].status == "PAUSED"


def test_load_csv_feed_rejects_values_that_do_not_fit(spark, tmp_path):
    path = tmp_path / "spend.csv"
    path.write_text("event_date,campaign_id,impressions,clicks,conversions,spend_pence,loaded_at\n"
                    "2026-03-01,abc,1,1,1,1,2026-03-02 04:15:00\n")
    with pytest.raises(Exception):
        load_csv_feed(spark, str(path), SPEND_SCHEMA).collect()


def test_publish_view_exposes_a_model_to_sql(spark):
    publish_view(spark.range(3).withColumnRenamed("id", "n"), "numbers_for_view_test")
    assert spark.sql("SELECT sum(n) AS s FROM numbers_for_view_test").first().s == 3


def test_dev_limit_applies_only_to_enabled_dev_builds(spark):
    df = spark.createDataFrame([(dt.date(2026, 11, 1),), (dt.date(2026, 12, 2),), (dt.date(2036, 1, 1),),
                                (None,)], "event_date date")
    assert limit_recent_days(df, 30, target="dev", enabled=True, as_of="2027-01-01").count() == 2
    assert limit_recent_days(df, 30, target="prod", enabled=True, as_of="2027-01-01").count() == 4
    assert limit_recent_days(df, 30, target="dev", enabled=False, as_of="2027-01-01").count() == 4
    kept = limit_recent_days(df, 30, target="dev", enabled=True, as_of="2027-01-01")
    assert kept.where(F.col("event_date") == dt.date(2036, 1, 1)).count() == 1
