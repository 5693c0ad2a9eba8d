"""Shards of equal size from sampled splitters."""

from __future__ import annotations

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pacehouse.llm.common import read_table, stored

# Rows meant for one range: what a task sorts at once.
RANGE_ROWS = 500_000
# Keys drawn per range when choosing the boundaries.
SAMPLES_PER_RANGE = 50


def unit_hash(*columns) -> F.Column:
    """A hash of the columns as a double in [0, 1)."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11).cast("double") / F.lit(float(1 << 53))


def splitters(rows: DataFrame, ranges: int, total: int, hot: list[float]) -> list[float]:
    """Boundaries of `ranges` ranges of `_key`, at the quantiles of a sample.

    Each of the `hot` keys gets a range of its own besides.

    A row is drawn with a chance in proportion to its size, so the quantiles cut the
    bytes, not the rows, into equal parts. The sample holds about SAMPLES_PER_RANGE keys a
    range whatever the number of rows.
    """
    wanted = ranges * SAMPLES_PER_RANGE
    drawn = rows.where(F.col("_luck") * total < F.col("size") * wanted).select("_key")
    keys = sorted(r[0] for r in drawn.toLocalIterator())
    inner = {keys[len(keys) * n // ranges] for n in range(1, ranges)} if keys else set()
    around = {end for key in hot for end in (key, math.nextafter(key, 1))}
    return [float("-inf"), *sorted(inner | around | {0.5}), float("inf")]


def shard_by_size(rows: DataFrame, shards: int, key: str, unique: str,
                  range_rows: int = RANGE_ROWS) -> DataFrame:
    """Deal `rows`, which have a positive `size` column, into shards of near equal size.

    Rows are ordered by a hash of `key`, so rows with equal keys lie together, and cut at
    equal shares of the summed size; a shard is off by less than its largest row. `unique`
    breaks ties. Adds `shard` (from 0) and `slot` (from 0 without gaps in each shard).

    The order comes from ranges between sampled splitters. A key too common for one range is
    subdivided by a hash of `unique`; all others stay together but for those at a shard's
    border. NULL keys are one key. Rows alike in every column may take each other's place.
    """
    names = rows.columns
    keyed = stored(rows.select(*names, unit_hash(F.lit("key"), key).alias("_key"),
                               unit_hash(F.lit("tie"), unique).alias("_tie"),
                               unit_hash(F.lit("luck"), unique).alias("_luck")), "shard-keys")
    count, total = keyed.agg(F.count(F.lit(1)), F.sum("size")).first()
    parallel = int(keyed.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranges = max(shards, 2 * parallel, -(-count // range_rows))
    full = max(1, 2 * count // ranges)
    # Fewer keys than ranges can be so common.
    hot = [r["_key"] for r in keyed.groupBy("_key").count().where(F.col("count") > full).collect()]
    bounds = splitters(keyed, ranges, total or 0, hot)
    ranged = Bucketizer(splits=bounds, inputCol="_key", outputCol="_range").transform(keyed)

    # One row per range, so at most a few MB to broadcast for a hundred billion rows.
    one_key = F.min("_key") == F.max("_key")
    pieces = ranged.groupBy("_range").agg(F.when(one_key, F.ceil(F.count(F.lit(1)) / F.lit(full)))
                                          .otherwise(1).alias("_pieces"))
    split = (ranged.join(F.broadcast(pieces), "_range")
             .withColumn("_part", F.floor(F.col("_tie") * F.col("_pieces"))))

    parts = split.groupBy("_range", "_part").agg(F.count(F.lit(1)).alias("_rows"),
                                                 F.sum("size").alias("_bytes"))
    before = Window.orderBy("_range", "_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select(
        "_range", "_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_rows_before"),
        F.coalesce(F.sum("_bytes").over(before), F.lit(0)).alias("_bytes_before"))

    inside = Window.partitionBy("_range", "_part").orderBy("_key", "_tie", unique)
    middle = (F.col("_bytes_before") + F.sum("size").over(
        inside.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size") / 2)
    placed = stored(split.join(F.broadcast(starts), ["_range", "_part"]).select(
        *names, (F.col("_rows_before") + F.row_number().over(inside)).alias("_position"),
        F.least(F.floor(middle * shards / F.lit(total)), F.lit(shards - 1)).cast("int")
        .alias("shard")), "shards")
    first = placed.groupBy("shard").agg(F.min("_position").alias("_first"))
    return placed.join(F.broadcast(first), "shard").select(
        *names, "shard", (F.col("_position") - F.col("_first")).cast("long").alias("slot"))


def sharded_documents(spark: SparkSession, folder: str, shards: int = 16) -> DataFrame:
    """All documents in 16 shards of near equal bytes, copies of a text side by side."""
    docs = read_table(spark, folder, "documents").select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce(F.col("text"), F.lit("")).cast("binary")).alias("text_crc32"))
    return shard_by_size(docs, shards, "text_crc32", "doc_id").select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
