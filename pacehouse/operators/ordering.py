"""Distributed global ordering: row numbers and exact per-group ranks.

A window with an ORDER BY but no PARTITION BY moves every row into one task.
These helpers range-partition the rows instead, number them inside each range
partition, and add the row counts of the partitions before it. Only one row per
partition (a few hundred at most) is ever gathered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pacehouse.session import new_run_dir


def global_row_number(df: DataFrame, order: list[Column], name: str = "row_number",
                      num_partitions: int | None = None) -> DataFrame:
    """Add a 1-based position in the total order `order` (ties must already be broken)."""
    ranged = (df.repartitionByRange(num_partitions, *order) if num_partitions
              else df.repartitionByRange(*order))
    # Range boundaries are sampled anew each time the ranges are computed. Numbers and counts
    # must come from the same ranges, hence these are stored first.
    spark = df.sparkSession
    path = f"{new_run_dir(spark, 'ranges')}/rows"
    placed = ranged.withColumn("_pid", F.spark_partition_id())
    placed.write.parquet(path)
    with_pid = spark.read.schema(placed.schema).parquet(path)
    local = with_pid.withColumn(
        "_local", F.row_number().over(Window.partitionBy("_pid").orderBy(*order)))
    counts = with_pid.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition.
    offsets = counts.select(
        "_pid",
        F.coalesce(F.sum("_n").over(Window.orderBy("_pid").rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0)).alias("_offset"))
    numbered = local.join(offsets, "_pid")
    return numbered.withColumn(name, (F.col("_offset") + F.col("_local")).cast("long")).drop(
        "_pid", "_local", "_offset")


def rank_within_group(df: DataFrame, group: list[str], order: list[Column],
                      name: str = "rank_in_group") -> DataFrame:
    """1-based position of each row inside its group, ordered by `order` (ties broken).

    Large groups are spread over several range partitions; the group's first
    global position is found with a per-group minimum (combined map-side).
    """
    keys = [F.col(g).asc_nulls_first() for g in group]
    numbered = global_row_number(df, keys + order, "_global")
    firsts = numbered.groupBy(*group).agg(F.min("_global").alias("_first")).select(
        *[F.col(g).alias(f"_first_{g}") for g in group], "_first")
    cond = None
    for g in group:
        c = F.col(g).eqNullSafe(F.col(f"_first_{g}"))
        cond = c if cond is None else cond & c
    joined = numbered.join(firsts, cond)
    return joined.select(
        *df.columns,
        (F.col("_global") - F.col("_first") + 1).cast("long").alias(name))
