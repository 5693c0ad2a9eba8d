"""Jobs for the budget snapshot (Type 2 history) and the views built on it."""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pacehouse.functions.columns import to_ts_lit
from pacehouse.operators import history as h
from pacehouse.plans.sql_text import STATUS_TRIM_SQL, with_models
from pacehouse.plans.warehouse import Models
from pacehouse.session import new_run_dir
from pacehouse.sources import storage
from pacehouse.sources.feeds import publish_table, read_table

CURRENT_AS_OF = "2027-01-05 00:00:00"
STATE_INSTANT = "2026-07-01 00:00:00"


class SnapshotStore:
    """Stored Type 2 history; each run writes a new state and then repoints readers to it.

    The pointer file names the current state and the run times already applied.
    Re-applying a run already recorded changes nothing, also when it comes along with
    new ones; a new run that is not later than all recorded ones is rejected.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.dir = f"{root.rstrip('/')}/snap_campaign_budget"

    def _pointer(self) -> dict | None:
        text = storage.read_text(self.spark, f"{self.dir}/_CURRENT")
        return json.loads(text) if text else None

    def read(self) -> DataFrame:
        pointer = self._pointer()
        if pointer is None:
            return self.spark.createDataFrame([], h.HISTORY_SCHEMA)
        return read_table(self.spark, f"{self.dir}/{pointer['state']}", h.HISTORY_SCHEMA,
                          h.HISTORY_COLUMNS)

    def apply(self, obs: DataFrame) -> bool:
        """Apply the runs in `obs` (rows with an `as_of` run time); False when already applied.

        A run time seen before must bring the same rows again; other rows are an error.
        """
        pointer = self._pointer() or {"state": None, "applied": {}}
        content = F.sum(F.xxhash64(*h.ROW_COLUMNS).cast("decimal(38,0)"))
        # One row per run.
        runs = {str(r["as_of"]): f"{r['n']}:{r['content']}" for r in obs.groupBy("as_of").agg(
            F.count(F.lit(1)).alias("n"), content.alias("content")).collect()}
        applied = pointer["applied"]
        differing = sorted(t for t in runs if applied.get(t, runs[t]) != runs[t])
        if differing:
            raise ValueError(f"snapshot run at {differing[0]} was applied before with other rows")
        new = sorted(set(runs) - set(applied))
        if not new:
            return False
        if applied and new[0] <= max(applied):
            raise ValueError(f"snapshot run at {new[0]} is not after the last run {max(applied)}")
        obs = obs.where(F.col("as_of").cast("string").isin(new))
        state = f"s-{uuid.uuid4().hex[:12]}"
        history = h.apply_snapshot_runs(self.read(), obs)
        publish_table(history.select(*h.HISTORY_COLUMNS), f"{self.dir}/{state}")
        pointer = {"state": state, "applied": applied | runs}
        storage.write_text(self.spark, f"{self.dir}/_CURRENT", json.dumps(pointer))
        return True


def booking_observations(m: Models) -> DataFrame:
    """Snapshot runs: every monthly extract at its date, then current bookings at 2027-01-05."""
    return h.extract_observations(m.feeds.extracts).unionByName(
        h.observations(m.feeds.campaigns, to_ts_lit(CURRENT_AS_OF)))


def snapshot_history(m: Models) -> DataFrame:
    """The history of all booking runs, computed without storing it."""
    empty = m.spark.createDataFrame([], h.HISTORY_SCHEMA)
    return h.apply_snapshot_runs(empty, booking_observations(m))


def budget_snapshot_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Type 2 history of budget, status and end date over the extracts and current bookings."""
    m = Models(spark, base_dir)
    store = SnapshotStore(spark, new_run_dir(spark, "budget_snapshot_history"))
    store.apply(booking_observations(m))
    return store.read()


HISTORY_CTES_SQL = f"""obs AS (
    SELECT DISTINCT campaign_id, campaign_name, client_name, budget_gbp,
           upper(trim(status, {STATUS_TRIM_SQL})) AS campaign_status, start_date, end_date,
           CAST(extract_date AS TIMESTAMP) AS as_of
    FROM booking_extracts WHERE campaign_id IS NOT NULL
    UNION
    SELECT DISTINCT campaign_id, campaign_name, client_name, budget_gbp,
           upper(trim(status, {STATUS_TRIM_SQL})) AS campaign_status, start_date, end_date,
           TIMESTAMP '2027-01-05 00:00:00' AS as_of
    FROM media_campaigns WHERE campaign_id IS NOT NULL
),
seq AS (
    SELECT *, lag(budget_gbp) OVER w AS pb, lag(campaign_status) OVER w AS ps,
           lag(end_date) OVER w AS pe, lag(as_of) OVER w AS pa
    FROM obs WINDOW w AS (PARTITION BY campaign_id ORDER BY as_of)
),
snap AS (
    SELECT campaign_id, campaign_name, client_name, budget_gbp, campaign_status, start_date, end_date,
           md5(CAST(campaign_id AS VARCHAR) || '-' || strftime(as_of, '%Y-%m-%d %H:%M:%S')) AS scd_id,
           as_of AS updated_at, as_of AS valid_from,
           lead(as_of) OVER (PARTITION BY campaign_id ORDER BY as_of) AS valid_to
    FROM seq
    WHERE pa IS NULL OR budget_gbp IS DISTINCT FROM pb OR campaign_status IS DISTINCT FROM ps
          OR end_date IS DISTINCT FROM pe
)"""

BUDGET_SNAPSHOT_HISTORY_SQL = with_models(
    "SELECT campaign_id, campaign_name, client_name, budget_gbp, campaign_status, start_date, end_date, "
    "scd_id, updated_at, valid_from, valid_to FROM snap", HISTORY_CTES_SQL)


def campaign_state_as_of(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each campaign's budget, status and end date as recorded at 2026-07-01 00:00."""
    return h.state_as_of(snapshot_history(Models(spark, base_dir)), to_ts_lit(STATE_INSTANT))


CAMPAIGN_STATE_AS_OF_SQL = with_models(
    "SELECT campaign_id, budget_gbp, campaign_status, end_date, valid_from FROM snap "
    "WHERE valid_from <= TIMESTAMP '2026-07-01 00:00:00' "
    "AND (valid_to IS NULL OR valid_to > TIMESTAMP '2026-07-01 00:00:00')", HISTORY_CTES_SQL)


def budget_change_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """One line per recorded change of budget, status or end date, with old and new values."""
    return h.change_log(snapshot_history(Models(spark, base_dir)))


BUDGET_CHANGE_LOG_SQL = with_models("""
SELECT campaign_id, valid_from AS changed_at, ob AS old_budget_gbp, budget_gbp AS new_budget_gbp,
       os AS old_status, campaign_status AS new_status, oe AS old_end_date, end_date AS new_end_date
FROM (SELECT *, lag(budget_gbp) OVER w AS ob, lag(campaign_status) OVER w AS os, lag(end_date) OVER w AS oe,
             lag(valid_from) OVER w AS pf
      FROM snap WINDOW w AS (PARTITION BY campaign_id ORDER BY valid_from))
WHERE pf IS NOT NULL""", HISTORY_CTES_SQL)


def budget_in_effect_spend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each dated fact row with the budget and status in effect on its delivery day."""
    m = Models(spark, base_dir)
    return h.in_effect_on_delivery_day(m.fact, snapshot_history(m))


BUDGET_IN_EFFECT_SPEND_SQL = with_models("""
SELECT f.ad_spend_key, f.campaign_key, f.event_date, f.spend_gbp, s.budget_gbp AS budget_gbp_in_effect,
       s.campaign_status AS campaign_status_in_effect
FROM fct f LEFT JOIN snap s ON s.campaign_id = f.campaign_key
     AND s.valid_from <= CAST(f.event_date AS TIMESTAMP)
     AND (s.valid_to IS NULL OR s.valid_to > CAST(f.event_date AS TIMESTAMP))
WHERE f.event_date IS NOT NULL""", HISTORY_CTES_SQL)


def paused_campaign_spend(spark: SparkSession, base_dir: str) -> DataFrame:
    """What the platforms charged in each period in which a campaign was recorded as paused."""
    m = Models(spark, base_dir)
    return h.paused_spend(m.fact, snapshot_history(m))


PAUSED_CAMPAIGN_SPEND_SQL = with_models("""
SELECT campaign_key, paused_from, paused_until, count(DISTINCT event_date) AS delivered_days,
       CAST(coalesce(sum(spend_gbp), 0) AS DECIMAL(18,2)) AS spend_gbp
FROM (SELECT campaign_id, min(valid_from) AS paused_from,
             CASE WHEN bool_or(valid_to IS NULL) THEN NULL ELSE max(valid_to) END AS paused_until
      FROM (SELECT *, count(*) FILTER (WHERE campaign_status IS DISTINCT FROM 'PAUSED')
                      OVER (PARTITION BY campaign_id ORDER BY valid_from) AS run FROM snap)
      WHERE campaign_status = 'PAUSED' GROUP BY campaign_id, run) p
JOIN fct f ON f.campaign_key = p.campaign_id AND f.event_date >= p.paused_from
     AND (p.paused_until IS NULL OR f.event_date < p.paused_until)
GROUP BY 1, 2, 3""", HISTORY_CTES_SQL)
