"""Type 2 history of campaign budget, status and end date.

A snapshot run compares the booking feed with the open versions: a new campaign
opens a version; a change in a tracked column (NULL equal to NULL) closes the
open version at the run's time and opens one holding the whole current row;
changes to other columns, or a campaign missing from the run, change nothing.

Between two runs the open version of a campaign always carries the tracked
values of its latest observation, so a sequence of runs has a closed form: a
version starts at every observation whose tracked values differ from the
campaign's previous observation. `apply_snapshot_runs` uses that form to apply
one run or many in a single pass; each campaign's observations are bounded by
the number of runs, so the per-campaign windows stay small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pacehouse.functions.columns import surrogate_key, to_ts_lit
from pacehouse.operators.staging import stg_campaigns

TRACKED = ["budget_gbp", "campaign_status", "end_date"]
ROW_COLUMNS = ["campaign_id", "campaign_name", "client_name", "budget_gbp", "campaign_status",
               "start_date", "end_date"]
HISTORY_COLUMNS = ROW_COLUMNS + ["scd_id", "updated_at", "valid_from", "valid_to"]

HISTORY_SCHEMA = T.StructType([
    T.StructField("campaign_id", T.LongType()),
    T.StructField("campaign_name", T.StringType()),
    T.StructField("client_name", T.StringType()),
    T.StructField("budget_gbp", T.LongType()),
    T.StructField("campaign_status", T.StringType()),
    T.StructField("start_date", T.DateType()),
    T.StructField("end_date", T.DateType()),
    T.StructField("scd_id", T.StringType()),
    T.StructField("updated_at", T.TimestampNTZType()),
    T.StructField("valid_from", T.TimestampNTZType()),
    T.StructField("valid_to", T.TimestampNTZType()),
])


def observations(raw_campaigns: DataFrame, as_of: F.Column) -> DataFrame:
    """One snapshot run's input: staged campaign rows stamped with the run time, repeats once."""
    return observations_with_time(stg_campaigns(raw_campaigns), as_of)


def extract_observations(extracts: DataFrame) -> DataFrame:
    """Runs from monthly booking extracts: each extract is a run at its date, 00:00."""
    staged = stg_campaigns(extracts, keep=("extract_date",))
    return observations_with_time(staged, F.col("extract_date"))


def observations_with_time(staged: DataFrame, as_of: F.Column) -> DataFrame:
    """Staged rows stamped with their run time, repeats once."""
    return staged.where(F.col("campaign_id").isNotNull()).select(
        *ROW_COLUMNS, as_of.cast("timestamp_ntz").alias("as_of")).distinct()


def _changed(prev: str, cur: str) -> F.Column:
    diff = None
    for c in TRACKED:
        d = ~F.col(f"{prev}{c}").eqNullSafe(F.col(f"{cur}{c}"))
        diff = d if diff is None else diff | d
    return diff


def apply_snapshot_runs(history: DataFrame, obs: DataFrame) -> DataFrame:
    """The history after applying the runs in `obs` (all later than the history's versions)."""
    open_versions = history.where(F.col("valid_to").isNull())
    closed = history.where(F.col("valid_to").isNotNull()).select(*HISTORY_COLUMNS)
    existing = open_versions.select(*ROW_COLUMNS, F.col("valid_from").alias("as_of"),
                                    F.lit(True).alias("_existing"))
    seq = existing.unionByName(obs.select(*ROW_COLUMNS, "as_of", F.lit(False).alias("_existing")))
    w = Window.partitionBy("campaign_id").orderBy("as_of", F.col("_existing").desc())
    with_prev = seq.select("*", *[F.lag(c).over(w).alias(f"_prev_{c}") for c in TRACKED],
                           F.lag("as_of").over(w).alias("_prev_as_of"))
    starts = with_prev.where(F.col("_existing") | F.col("_prev_as_of").isNull()
                             | _changed("_prev_", ""))
    ws = Window.partitionBy("campaign_id").orderBy("as_of")
    bounded = starts.select(*ROW_COLUMNS, "as_of", "_existing",
                            F.lead("as_of").over(ws).alias("_next_start"))
    new_versions = bounded.where(~F.col("_existing")).select(
        *ROW_COLUMNS,
        surrogate_key("campaign_id", F.date_format("as_of", "yyyy-MM-dd HH:mm:ss")).alias("scd_id"),
        F.col("as_of").alias("updated_at"),
        F.col("as_of").alias("valid_from"),
        F.col("_next_start").alias("valid_to"))
    closing = bounded.where(F.col("_existing")).select(
        F.col("campaign_id").alias("_cid"), F.col("as_of").alias("_vf"), "_next_start")
    reopened = open_versions.join(
        closing, (open_versions["campaign_id"] == closing["_cid"])
        & (open_versions["valid_from"] == closing["_vf"]), "left").select(
        *ROW_COLUMNS, "scd_id", "updated_at", "valid_from", F.col("_next_start").alias("valid_to"))
    return closed.unionByName(reopened).unionByName(new_versions)


def snapshot_scd2(history: DataFrame, current: DataFrame, as_of: str) -> DataFrame:
    """One snapshot run: the history after comparing the current raw bookings at `as_of`."""
    return apply_snapshot_runs(history, observations(current, to_ts_lit(as_of)))


def state_as_of(history: DataFrame, instant: F.Column) -> DataFrame:
    """Each campaign's version in effect at an instant."""
    return history.where((F.col("valid_from") <= instant)
                         & (F.col("valid_to").isNull() | (F.col("valid_to") > instant))).select(
        "campaign_id", "budget_gbp", "campaign_status", "end_date", "valid_from")


def change_log(history: DataFrame) -> DataFrame:
    """One line per version after a campaign's first, with old and new tracked values."""
    w = Window.partitionBy("campaign_id").orderBy("valid_from")
    seq = history.select("campaign_id", "valid_from", *TRACKED,
                         *[F.lag(c).over(w).alias(f"_old_{c}") for c in TRACKED],
                         F.lag("valid_from").over(w).alias("_prev_from"))
    return seq.where(F.col("_prev_from").isNotNull()).select(
        "campaign_id", F.col("valid_from").alias("changed_at"),
        F.col("_old_budget_gbp").alias("old_budget_gbp"), F.col("budget_gbp").alias("new_budget_gbp"),
        F.col("_old_campaign_status").alias("old_status"), F.col("campaign_status").alias("new_status"),
        F.col("_old_end_date").alias("old_end_date"), F.col("end_date").alias("new_end_date"))


def in_effect_on_delivery_day(fact: DataFrame, history: DataFrame) -> DataFrame:
    """Attach to each dated fact row the budget and status in effect on its delivery day.

    An as-of lookup without a range join: distinct (campaign, day) pairs and the
    campaign's versions are put in one time order per campaign, and each day
    carries forward the latest version that started at or before it; the version
    is in effect unless it closed by then. A campaign contributes at most one row
    per delivery day plus one per version, so its window stays small, and the
    answer is joined back to the fact on (campaign, day) without multiplying rows.
    """
    dated = fact.where(F.col("event_date").isNotNull())
    days = dated.select("campaign_key", "event_date").distinct().select(
        "campaign_key", "event_date", F.col("event_date").cast("timestamp_ntz").alias("_t"),
        F.lit(1).alias("_kind"), F.lit(None).cast(
            "struct<valid_to:timestamp_ntz,budget_gbp:bigint,campaign_status:string>").alias("_version"))
    versions = history.select(
        F.col("campaign_id").alias("campaign_key"), F.lit(None).cast("date").alias("event_date"),
        F.col("valid_from").alias("_t"), F.lit(0).alias("_kind"),
        F.struct("valid_to", "budget_gbp", "campaign_status").alias("_version"))
    w = (Window.partitionBy("campaign_key").orderBy("_t", "_kind")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    carried = days.unionByName(versions).select(
        "campaign_key", "event_date", "_t", "_kind", F.last("_version", ignorenulls=True).over(w).alias("_v"))
    in_effect = F.col("_v").isNotNull() & (F.col("_v.valid_to").isNull() | (F.col("_v.valid_to") > F.col("_t")))
    lookup = carried.where(F.col("_kind") == 1).select(
        "campaign_key", "event_date",
        F.when(in_effect, F.col("_v.budget_gbp")).alias("budget_gbp_in_effect"),
        F.when(in_effect, F.col("_v.campaign_status")).alias("campaign_status_in_effect"))
    return dated.join(lookup, ["campaign_key", "event_date"], "left").select(
        "ad_spend_key", "campaign_key", "event_date", "spend_gbp", "budget_gbp_in_effect",
        "campaign_status_in_effect")


def pauses(history: DataFrame) -> DataFrame:
    """Each campaign's pauses: longest runs of successive PAUSED versions.

    `paused_until` is NULL while a pause lasts. A campaign has few versions, so its window is small.
    """
    w = Window.partitionBy("campaign_id").orderBy("valid_from")
    paused = F.col("campaign_status").eqNullSafe("PAUSED")
    runs = history.select("campaign_id", "valid_from", "valid_to", paused.alias("paused"),
                          F.sum(F.when(paused, 0).otherwise(1)).over(w).alias("run"))
    return runs.where("paused").groupBy("campaign_id", "run").agg(
        F.min("valid_from").alias("paused_from"),
        F.max_by("valid_to", "valid_from").alias("paused_until")).drop("run")


def paused_spend(fact: DataFrame, history: DataFrame) -> DataFrame:
    """What was delivered and charged in each pause; pauses without a fact row are left out.

    The fact is first summed per campaign and day, which keeps the join with a campaign's few
    pauses small however many rows it has.
    """
    days = fact.where(F.col("event_date").isNotNull()).groupBy("campaign_key", "event_date").agg(
        F.sum("spend_gbp").alias("spend"))
    day = F.col("event_date").cast("timestamp_ntz")
    inside = (F.col("campaign_key") == F.col("campaign_id")) & (day >= F.col("paused_from")) & (
        F.col("paused_until").isNull() | (day < F.col("paused_until")))
    return days.join(pauses(history), inside).groupBy(
        "campaign_key", "paused_from", "paused_until").agg(
        F.count("event_date").alias("delivered_days"),
        F.coalesce(F.sum("spend"), F.lit(0)).cast("decimal(18,2)").alias("spend_gbp"))
