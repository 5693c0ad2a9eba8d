"""Type 2 snapshot runs: new, changed, renamed, removed and repeated campaigns."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from pacehouse.functions.columns import to_ts_lit
from pacehouse.operators import history as h
from pacehouse.plans.history import SnapshotStore
from pacehouse.sources.feeds import CAMPAIGNS_SCHEMA

D = dt.date


def _campaign(cid, budget=1000, status="ACTIVE", end=D(2026, 6, 30), name=None):
    return (cid, name or f"campaign {cid}", "client", 1, D(2026, 3, 1), end, budget, status)


@pytest.fixture(scope="module")
def runs(spark):
    run1 = [_campaign(c) for c in range(1, 10)]
    run2 = [_campaign(10),
            _campaign(1, budget=2000), _campaign(2, status="PAUSED"), _campaign(3, end=D(2026, 7, 7)),
            _campaign(4, budget=None), _campaign(5, name="renamed"),
            _campaign(7), _campaign(8), _campaign(9)]
    frames = [spark.createDataFrame(rows, CAMPAIGNS_SCHEMA) for rows in (run1, run2, run2)]
    times = ["2026-03-01 00:00:00", "2026-03-08 00:00:00", "2026-03-15 00:00:00"]
    return frames, times


def _versions(history):
    out = {}
    for r in history.orderBy("valid_from").collect():
        out.setdefault(r.campaign_id, []).append(r)
    return out


def _check(history):
    v = _versions(history)
    assert len(v[10]) == 1 and v[10][0].valid_from == dt.datetime(2026, 3, 8)
    for c in (1, 2, 3, 4):
        assert len(v[c]) == 2, c
        assert v[c][0].valid_to == v[c][1].valid_from == dt.datetime(2026, 3, 8)
        assert v[c][1].valid_to is None
    assert v[4][1].budget_gbp is None
    assert len(v[5]) == 1 and v[5][0].campaign_name == "campaign 5"
    assert len(v[6]) == 1 and v[6][0].valid_to is None
    for c in (7, 8, 9):
        assert len(v[c]) == 1
    assert history.select("scd_id").distinct().count() == history.count()
    # One open version per campaign, and versions never overlap.
    assert history.where(F.col("valid_to").isNull()).groupBy("campaign_id").count().where(
        F.col("count") > 1).count() == 0


def test_runs_one_at_a_time_in_a_store(spark, runs, work_dir):
    frames, times = runs
    store = SnapshotStore(spark, work_dir)
    for df, t in zip(frames, times):
        store.apply(h.observations(df, to_ts_lit(t)))
    _check(store.read())


def test_all_runs_at_once_equal_runs_one_at_a_time(spark, runs, work_dir):
    frames, times = runs
    obs = None
    for df, t in zip(frames, times):
        o = h.observations(df, to_ts_lit(t))
        obs = o if obs is None else obs.unionByName(o)
    empty = spark.createDataFrame([], h.HISTORY_SCHEMA)
    at_once = h.apply_snapshot_runs(empty, obs)
    _check(at_once)
    store = SnapshotStore(spark, work_dir)
    for df, t in zip(frames, times):
        store.apply(h.observations(df, to_ts_lit(t)))
    assert sorted(map(tuple, at_once.collect()), key=lambda t: (t[0], t[9])) == sorted(
        map(tuple, store.read().collect()), key=lambda t: (t[0], t[9]))


def test_repeated_run_changes_nothing_and_older_runs_are_rejected(spark, runs, work_dir):
    frames, times = runs
    store = SnapshotStore(spark, work_dir)
    assert store.apply(h.observations(frames[0], to_ts_lit(times[0])))
    assert store.apply(h.observations(frames[1], to_ts_lit(times[1])))
    before = sorted(map(str, store.read().collect()))
    assert not store.apply(h.observations(frames[1], to_ts_lit(times[1])))
    assert sorted(map(str, store.read().collect())) == before
    with pytest.raises(ValueError):
        store.apply(h.observations(frames[1], to_ts_lit("2026-03-02 00:00:00")))


def test_old_runs_that_come_with_a_new_one_are_left_alone(spark, runs, work_dir):
    frames, times = runs
    first, second = (h.observations(df, to_ts_lit(t)) for df, t in zip(frames[:2], times))
    store = SnapshotStore(spark, work_dir)
    assert store.apply(first)
    assert store.apply(first.unionByName(second))
    _check(store.read())
    changed = first.withColumn("budget_gbp", F.col("budget_gbp") + 1)
    third = h.observations(frames[2], to_ts_lit(times[2]))
    with pytest.raises(ValueError):
        store.apply(changed.unionByName(third))
    assert store.apply(second.unionByName(third))


def test_state_as_of_and_change_log(spark, runs):
    frames, times = runs
    obs = h.observations(frames[0], to_ts_lit(times[0])).unionByName(
        h.observations(frames[1], to_ts_lit(times[1])))
    history = h.apply_snapshot_runs(spark.createDataFrame([], h.HISTORY_SCHEMA), obs)
    state = {r.campaign_id: r for r in h.state_as_of(history, to_ts_lit("2026-03-05 00:00:00")).collect()}
    assert 10 not in state and state[1].budget_gbp == 1000
    log = {r.campaign_id: r for r in h.change_log(history).collect()}
    assert set(log) == {1, 2, 3, 4}
    assert (log[1].old_budget_gbp, log[1].new_budget_gbp) == (1000, 2000)
    assert (log[2].old_status, log[2].new_status) == ("ACTIVE", "PAUSED")
    assert log[4].new_budget_gbp is None


def test_single_run_helper_matches_the_store(spark, runs):
    frames, times = runs
    empty = spark.createDataFrame([], h.HISTORY_SCHEMA)
    once = h.snapshot_scd2(empty, frames[0], times[0])
    twice = h.snapshot_scd2(once, frames[1], times[1])
    assert twice.count() == 14 and twice.where(F.col("valid_to").isNull()).count() == 10
