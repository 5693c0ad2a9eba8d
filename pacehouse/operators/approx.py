"""Sketches, heavy hitters and stratified samples over the spend fact."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pacehouse.operators.ordering import rank_within_group
from pacehouse.operators.reports import null_safe_join


def approx_active_campaigns_daily(fact: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Distinct delivering campaigns per day from a HyperLogLog++ sketch (mergeable, fixed size)."""
    return (fact.where(F.col("event_date").isNotNull()).groupBy("event_date")
            .agg(F.approx_count_distinct("campaign_key", rsd).alias("_est"))
            .select("event_date", F.greatest(F.col("_est"), F.lit(1)).cast("double")
                    .alias("active_campaigns_est")))


def approx_cpc_quantiles(mart: DataFrame, campaign_dim: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median, 90th and 99th percentile of campaign CPC per channel from quantile summaries.

    Each summary keeps at most about `accuracy` entries per channel whatever the
    number of campaigns; its rank error is at most n / accuracy.
    """
    vals = (mart.where(F.col("cpc_gbp").isNotNull()).select("campaign_key", "cpc_gbp")
            .join(campaign_dim.select("campaign_key", "channel_key"), "campaign_key"))
    q = F.percentile_approx("cpc_gbp", [0.5, 0.9, 0.99], accuracy)
    return vals.groupBy("channel_key").agg(F.count(F.lit(1)).alias("n_campaigns"), q.alias("_q")).select(
        "channel_key", "n_campaigns",
        F.col("_q")[0].alias("p50_cpc_gbp"), F.col("_q")[1].alias("p90_cpc_gbp"),
        F.col("_q")[2].alias("p99_cpc_gbp"))


def top_spenders(fact: DataFrame, k: int = 100) -> DataFrame:
    """The k campaigns with the largest positive total spend.

    Per-campaign totals are partial sums merged across tasks (each task holds
    one running total per campaign it sees), and the top k is taken with a
    bounded per-partition heap rather than a full sort. The totals are exact.
    """
    totals = fact.groupBy("campaign_key").agg(F.sum("spend_gbp").alias("_total"))
    return (totals.where(F.col("_total") > 0).orderBy(F.desc("_total"), F.asc("campaign_key")).limit(k)
            .select("campaign_key", F.col("_total").cast("double").alias("spend_est_gbp")))


def stratified_sample(fact: DataFrame, stratum: str = "channel_key", fraction_per_100: int = 1,
                      seed: int = 20261201) -> DataFrame:
    """Exactly max(1, round(fraction * n)) rows per stratum, uniformly without replacement.

    Each row draws a uniform number; a stratum keeps its k smallest draws. To
    avoid ranking whole strata, rows are first thinned to those whose draw is
    below a bound set so that, with overwhelming probability, at least k survive;
    the survivors are ranked. A stratum that happens to keep fewer than k is
    ranked in full, so the sample is always exact. The thinned rows (about the
    sample's size) are checkpointed, so recomputation after a lost executor
    ranks the same draws.
    """
    counts = fact.groupBy(stratum).agg(F.count(F.lit(1)).alias("_n")).withColumn(
        "_k", F.greatest(F.lit(1), F.call_function("div", F.col("_n") * fraction_per_100 + 50, F.lit(100))))
    bound = F.least(F.lit(1.0), (F.col("_k") + F.sqrt(F.col("_k")) * 6 + 20) / F.col("_n"))
    drawn = null_safe_join(fact.withColumn("_u", F.rand(seed)), counts.withColumn("_q", bound), [stratum])
    thinned = drawn.where(F.col("_u") < F.col("_q")).checkpoint(eager=True)
    survivors = thinned.groupBy(stratum).agg(F.count(F.lit(1)).alias("_m"))
    short = null_safe_join(counts, survivors, [stratum], "left").where(
        F.coalesce(F.col("_m"), F.lit(0)) < F.col("_k")).select(stratum)
    full_strata = null_safe_join(drawn, short, [stratum], "left_semi")
    pool = null_safe_join(thinned, short, [stratum], "left_anti").unionByName(full_strata)
    ranked = rank_within_group(pool, [stratum], [F.col("_u").asc()], "_rank")
    return ranked.where(F.col("_rank") <= F.col("_k")).select(*fact.columns)
