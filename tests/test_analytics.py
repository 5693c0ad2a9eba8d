"""Sketches, samples and models checked against exact answers, baselines and held-out labels."""

import math
import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from pacehouse.operators import approx, models
from pacehouse.operators.ordering import global_row_number, rank_within_group
from pacehouse.plans.warehouse import Models


@pytest.fixture(scope="module")
def medium(spark, medium_dir):
    return Models(spark, medium_dir)


def test_approx_active_campaigns_within_five_percent(medium):
    est = approx.approx_active_campaigns_daily(medium.fact).toPandas().set_index("event_date")
    exact = (medium.fact.where(F.col("event_date").isNotNull()).groupBy("event_date")
             .agg(F.count_distinct("campaign_key").alias("n")).toPandas().set_index("event_date"))
    assert set(est.index) == set(exact.index)
    j = est.join(exact)
    assert ((j.active_campaigns_est - j.n).abs() <= 0.05 * j.n).all()
    assert (j.active_campaigns_est >= 1).all()


def test_approx_cpc_quantiles_within_rank_bound(medium):
    got = approx.approx_cpc_quantiles(medium.mart, medium.campaign_dim).toPandas()
    vals = (medium.mart.where(F.col("cpc_gbp").isNotNull()).select("campaign_key", "cpc_gbp")
            .join(medium.campaign_dim.select("campaign_key", "channel_key"), "campaign_key").toPandas())
    for _, row in got.iterrows():
        ch = vals[vals.channel_key.isna()] if pd.isna(row.channel_key) else vals[vals.channel_key == row.channel_key]
        s = sorted(ch.cpc_gbp)
        n = len(s)
        assert row.n_campaigns == n
        for p in (50, 90, 99):
            v = row[f"p{p}_cpc_gbp"]
            target = math.ceil(p / 100 * n)
            positions = [i + 1 for i, x in enumerate(s) if x == v]
            assert positions and min(abs(pos - target) for pos in positions) <= 0.01 * n


def test_top_spenders_meet_the_heavy_hitter_bounds(medium):
    got = approx.top_spenders(medium.fact, 100).toPandas()
    totals = medium.fact.groupBy("campaign_key").agg(F.sum("spend_gbp").alias("t")).toPandas()
    totals["t"] = totals.t.astype(float)
    positive = totals[totals.t > 0].sort_values("t", ascending=False)
    v = positive.t.iloc[min(99, len(positive) - 1)]
    truth = dict(zip(totals.campaign_key, totals.t))
    assert got.campaign_key.is_unique and len(got) <= 100
    assert all(truth[k] >= 0.95 * v for k in got.campaign_key)
    assert set(positive[positive.t >= 1.05 * v].campaign_key) <= set(got.campaign_key)
    assert all(abs(r.spend_est_gbp - truth[r.campaign_key]) <= 0.01 * abs(truth[r.campaign_key])
               for r in got.itertuples())


def test_audit_sample_has_exact_stratum_sizes_and_distinct_rows(spark, medium):
    fact = medium.fact
    sample_df = approx.stratified_sample(fact, "channel_key", 1)
    sample = sample_df.toPandas()
    counts = fact.groupBy("channel_key").count().toPandas()
    for _, row in counts.iterrows():
        k = max(1, (int(row["count"]) + 50) // 100)
        got = sample[sample.channel_key.isna()] if pd.isna(row.channel_key) else \
            sample[sample.channel_key == row.channel_key]
        assert len(got) == k
    # Every sampled row is a fact row, used no more often than it occurs (multiset difference).
    assert sample_df.exceptAll(fact).count() == 0


def test_forecast_beats_the_last_week_mean(medium):
    fc = models.daily_spend_forecast(medium.fact, medium.campaign_dim)
    assert fc.where(F.col("forecast_spend_gbp") < 0).count() == 0
    err = models.forecast_abs_error(medium.fact, fc, "forecast_spend_gbp").first()[0]
    base = models.last_days_mean_baseline(medium.fact, fc).withColumn(
        "baseline", F.coalesce("baseline", F.lit(0.0)))
    base_err = models.forecast_abs_error(medium.fact, base, "baseline").first()[0]
    assert err <= base_err


def _auc(labels, scores):
    ranks = pd.Series(scores).rank(method="average").values
    pos = labels == 1
    n1, n0 = pos.sum(), (~pos).sum()
    return (ranks[pos].sum() - n1 * (n1 + 1) / 2) / (n1 * n0)


def test_overspend_model_ranks_held_out_campaigns(medium):
    scores = models.overspend_risk(medium.fact, medium.campaign_dim).toPandas()
    labels = models.overspend_features(medium.fact, medium.campaign_dim).select(
        "campaign_key", "label", "end_date").toPandas()
    j = scores.merge(labels, on="campaign_key")
    assert len(j) == len(scores) and (j.end_date >= pd.Timestamp("2026-09-01").date()).all()
    assert scores.overspend_probability.between(0, 1).all()
    assert j.label.nunique() == 2 and _auc(j.label.values, j.overspend_probability.values) >= 0.75


def test_segments_cover_every_mart_campaign(medium):
    seg = models.performance_segments(medium.mart).toPandas()
    assert len(seg) == medium.mart.count() and seg.campaign_key.is_unique
    assert seg.segment.between(0, 4).all() and seg.segment.nunique() >= 2


def test_response_curves_are_fitted_per_channel(medium):
    curves = models.channel_response_curves(medium.fact, medium.campaign_dim).toPandas()
    assert curves.channel_key.is_unique and (curves.observations > 0).all()
    good = curves[curves.observations > 50]
    assert (good.log_spend_slope > 0).all() and good.r_squared.between(0, 1).all()


def test_global_row_number_and_group_ranks_match_pandas(spark):
    pdf = pd.DataFrame({"g": [i % 3 if i % 7 else None for i in range(500)],
                        "v": [(i * 37) % 101 for i in range(500)], "id": range(500)})
    df = spark.createDataFrame(pdf).repartition(7)
    numbered = global_row_number(df, [F.col("v").desc(), F.col("id").asc()], "pos", 5).toPandas()
    expected = pdf.sort_values(["v", "id"], ascending=[False, True]).reset_index(drop=True)
    expected["pos"] = range(1, 501)
    assert numbered.sort_values("pos")[["id", "pos"]].values.tolist() == expected[["id", "pos"]].values.tolist()
    ranked = rank_within_group(df, ["g"], [F.col("v").asc(), F.col("id").asc()], "r").toPandas()
    key = pdf.assign(g=pdf.g.fillna(-1)).sort_values(["g", "v", "id"])
    key["r"] = key.groupby("g").cumcount() + 1
    got = ranked.assign(g=ranked.g.fillna(-1)).sort_values(["g", "v", "id"])
    assert got.r.tolist() == key.r.tolist()


def test_odd_folder_models_run(spark, data_root):
    odd = os.path.join(data_root, "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd folder")
    m = Models(spark, odd)
    assert models.channel_response_curves(m.fact, m.campaign_dim).count() > 0
    assert approx.stratified_sample(m.fact, "channel_key", 1).count() > 0
