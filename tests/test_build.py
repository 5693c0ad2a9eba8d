"""The full warehouse build writes every table and can be rerun without changing them."""

import json

from pyspark.sql import functions as F

from pacehouse.operators.dimensions import DATE_DIM_COLUMNS
from pacehouse.operators.history import extract_observations
from pacehouse.plans.build import build_warehouse
from pacehouse.plans.warehouse import Models


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda t: tuple((v is None, str(v)) for v in t))


def test_build_then_rebuild_leaves_every_table_unchanged(spark, small_dir, work_dir):
    first = build_warehouse(spark, small_dir, work_dir)
    before = {name: _rows(df) for name, df in first.items() if name != "failed"}
    second = build_warehouse(spark, small_dir, work_dir)
    after = {name: _rows(df) for name, df in second.items() if name != "failed"}
    assert before == after
    failed = [r["check_name"] for r in second["checks"].where("failures > 0").collect()]
    assert first["failed"] == second["failed"] == sorted(failed) != []
    m = Models(spark, small_dir)
    assert len(before["fact"]) == m.fact.count()
    assert len(before["date_dim"]) == 365 and first["date_dim"].columns == DATE_DIM_COLUMNS
    assert len(before["checks"]) == 38
    snapshot = second["snapshot"]
    assert snapshot.count() == m.feeds.campaigns.count()
    assert snapshot.where(F.col("valid_to").isNotNull()).count() == 0
    assert snapshot.select("valid_from").distinct().count() == 1
