"""Structured Streaming over the spend feed and landed spend files.

Streams read Parquet files from a landing folder in arrival order. Sinks are
made exactly-once across restarts: the checkpoint records each micro-batch,
file sinks keep their own commit log, and `foreachBatch` writers commit per
batch id through partition-scoped merges (see sources.tables), so a replayed
batch changes nothing.
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pacehouse.functions.columns import MONEY, pence_to_pounds
from pacehouse.operators.fact import BASE_SCHEMA, KEY_COLUMNS, fct_ad_performance, with_derived
from pacehouse.operators.staging import stg_ad_spend, stg_campaigns
from pacehouse.sources import storage
from pacehouse.sources.feeds import FILE_LINES_SCHEMA, SPEND_COLUMNS, SPEND_SCHEMA, publish_table
from pacehouse.sources.spend_csv import SpendFileLoader
from pacehouse.sources.tables import merge_partitions, read_or_empty

ALERT_THRESHOLDS = (80, 100, 110)
EARLIEST = "0001-01-01 00:00:00"

DAILY_CHANNEL_SCHEMA = T.StructType([
    T.StructField("channel_key", T.LongType()),
    T.StructField("event_date", T.DateType()),
    T.StructField("fact_rows", T.LongType()),
    T.StructField("impressions", T.LongType()),
    T.StructField("spend_gbp", T.DecimalType(18, 2)),
])

DEDUP_SCHEMA = T.StructType(SPEND_SCHEMA.fields + [T.StructField("landing_date", T.DateType())])

ALERT_SCHEMA = T.StructType([
    T.StructField("campaign_id", T.LongType()),
    T.StructField("threshold_pct", T.IntegerType()),
    T.StructField("crossed_at", T.TimestampNTZType()),
    T.StructField("cumulative_spend_gbp", T.DecimalType(18, 2)),
])


def read_spend_stream(spark: SparkSession, landing_dir: str, files_per_batch: int = 30) -> DataFrame:
    """Spend rows landing as Parquet files, oldest file first."""
    return (spark.readStream.schema(SPEND_SCHEMA).option("maxFilesPerTrigger", files_per_batch)
            .parquet(landing_dir))


def read_file_lines_stream(spark: SparkSession, landing_dir: str, files_per_batch: int | None = None,
                           bytes_per_batch: int = 256 << 20) -> DataFrame:
    """Lines of landed spend CSV files; each Parquet file holds one complete CSV file.

    A micro-batch takes the files that wait, up to `bytes_per_batch`, so that many small files
    don't cost a load each. With `files_per_batch` it takes that many files instead.
    """
    limit = (("maxFilesPerTrigger", files_per_batch) if files_per_batch
             else ("maxBytesPerTrigger", bytes_per_batch))
    return spark.readStream.schema(FILE_LINES_SCHEMA).option(*limit).parquet(landing_dir)


def _run(query_builder, checkpoint: str) -> None:
    query = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# -- fact upsert ----------------------------------------------------------

def keep_latest(existing: DataFrame, updates: DataFrame) -> DataFrame:
    """Per campaign and day, the rows with the greatest loaded_at (NULL earliest); ties all stay.

    The rule is associative, so the result does not depend on how rows are
    split into batches. The per-key maximum is a grouped aggregate joined back,
    which spreads a busy key over many tasks.
    """
    # A missing date is a day of its own.
    day = F.coalesce(F.unix_date("event_date"), F.lit(-2 ** 31))
    landed = F.coalesce(F.col("loaded_at"), F.to_timestamp_ntz(F.lit(EARLIEST)))
    rows = existing.unionByName(updates)
    latest = rows.groupBy(day.alias("_day"), F.col("campaign_key").alias("_campaign")).agg(
        F.max(landed).alias("_latest"))
    same_key = (day == F.col("_day")) & (F.col("campaign_key") == F.col("_campaign"))
    return rows.join(latest, same_key).where(landed == F.col("_latest")).select(*existing.columns)


def stream_fact_upsert(spark: SparkSession, stream: DataFrame, raw_campaigns: DataFrame,
                       table_path: str, work_dir: str) -> None:
    """Keep the stored fact current from the spend stream, upserting by spend key."""
    campaigns = stg_campaigns(raw_campaigns)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        merge_partitions(spark, table_path, fct_ad_performance(stg_ad_spend(batch), campaigns),
                         BASE_SCHEMA, "event_date", f"{work_dir}/batches/{batch_id}", keep_latest,
                         with_derived)

    _run(stream.writeStream.foreachBatch(upsert), f"{work_dir}/checkpoint")


# -- channel daily spend --------------------------------------------------

def channel_daily_aggregate(stream: DataFrame, raw_campaigns: DataFrame, max_lag_days: int = 7
                            ) -> DataFrame:
    """Streaming daily spend per channel over rows landing 0 to `max_lag_days` days late.

    A landing day may come in several batches, so the watermark trails the newest
    counted event date by one day more than `max_lag_days`: a day's state is dropped
    only when no counted row for it can still arrive.
    """
    fact = fct_ad_performance(stg_ad_spend(stream), stg_campaigns(raw_campaigns))
    counted = fact.where(F.col("load_lag_days").between(0, max_lag_days))
    timed = counted.withColumn("_event_ts", F.to_timestamp(F.col("event_date")))
    return (timed.withWatermark("_event_ts", f"{max_lag_days + 1} days")
            .groupBy("channel_key", "_event_ts")
            .agg(F.count(F.lit(1)).alias("fact_rows"),
                 F.sum("impressions").alias("impressions"),
                 F.sum("spend_gbp").cast(MONEY).alias("spend_gbp"))
            .select("channel_key", F.to_date("_event_ts").alias("event_date"), "fact_rows",
                    "impressions", "spend_gbp"))


def replace_by_key(keys: list[str]):
    def combine(existing: DataFrame, updates: DataFrame) -> DataFrame:
        cond = None
        for k in keys:
            c = existing[k].eqNullSafe(updates[k])
            cond = c if cond is None else cond & c
        return existing.join(updates, cond, "left_anti").unionByName(updates)
    return combine


def stream_channel_daily_spend(spark: SparkSession, stream: DataFrame, raw_campaigns: DataFrame,
                               table_path: str, work_dir: str) -> None:
    """Maintain daily spend per channel; each batch replaces the groups it updated."""
    agg = channel_daily_aggregate(stream, raw_campaigns)

    def write(batch: DataFrame, batch_id: int) -> None:
        merge_partitions(spark, table_path, batch, DAILY_CHANNEL_SCHEMA, "event_date",
                         f"{work_dir}/batches/{batch_id}",
                         replace_by_key(["channel_key", "event_date"]))

    _run(agg.writeStream.outputMode("update").foreachBatch(write), f"{work_dir}/checkpoint")


# -- exact-repeat removal -------------------------------------------------

def add_new_rows(existing: DataFrame, updates: DataFrame) -> DataFrame:
    """Existing rows plus update rows not already present (all columns, NULL equal to NULL)."""
    fresh = updates.distinct()
    cond = None
    for c in SPEND_COLUMNS:
        e = fresh[c].eqNullSafe(existing[c])
        cond = e if cond is None else cond & e
    return existing.unionByName(fresh.join(existing, cond, "left_anti"))


def stream_delivery_dedup(spark: SparkSession, stream: DataFrame, table_path: str, work_dir: str) -> None:
    """Pass each distinct spend row on once; repeats share loaded_at, hence a landing partition."""
    def write(batch: DataFrame, batch_id: int) -> None:
        rows = batch.withColumn("landing_date", F.to_date("loaded_at"))
        merge_partitions(spark, table_path, rows, DEDUP_SCHEMA, "landing_date",
                         f"{work_dir}/batches/{batch_id}", add_new_rows)

    _run(stream.writeStream.foreachBatch(write), f"{work_dir}/checkpoint")


def read_deduplicated(spark: SparkSession, table_path: str) -> DataFrame:
    return read_or_empty(spark, table_path, DEDUP_SCHEMA).select(*SPEND_COLUMNS)


# -- pacing alerts ----------------------------------------------------------

ALERT_STATE_SCHEMA = T.StructType([
    T.StructField("campaign_id", T.LongType()),
    T.StructField("total_pence", T.LongType()),
    T.StructField("crossed", T.IntegerType()),
    T.StructField("bucket", T.IntegerType()),
])
STATE_BUCKETS = 64

LANDED_SCHEMA = T.StructType([
    T.StructField("campaign_id", T.LongType()),
    T.StructField("loaded_at", T.TimestampNTZType()),
    T.StructField("spend_pence", T.LongType()),
])


def landed_amounts(rows: DataFrame) -> DataFrame:
    """Spend per campaign and landing time; rows that lack either are left out."""
    return (rows.where(F.col("campaign_id").isNotNull() & F.col("loaded_at").isNotNull())
            .groupBy("campaign_id", "loaded_at")
            .agg(F.sum(F.coalesce(F.col("spend_pence"), F.lit(0))).alias("spend_pence")))


def pacing_alert_step(amounts: DataFrame, budgets: DataFrame, state: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Judge complete landing times: (alerts, new state rows of the campaigns in `amounts`).

    `amounts` has one row per campaign and landing time. A running total over those few
    rows, started from the stored total, finds the first landing time at or above each
    threshold that was not crossed before.
    """
    prior = state.select("campaign_id", F.col("total_pence").alias("_prior"), F.col("crossed").alias("_before"))
    w = (Window.partitionBy("campaign_id").orderBy("loaded_at")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    running = amounts.join(budgets, "campaign_id").join(prior, "campaign_id", "left").select(
        "campaign_id", "loaded_at", F.coalesce("_before", F.lit(0)).alias("_before"),
        F.col("budget_gbp").alias("_budget"),
        (F.coalesce("_prior", F.lit(0)) + F.sum("spend_pence").over(w)).alias("_total"))
    thresholds = F.array(*[F.struct(F.lit(p).alias("threshold_pct"), F.lit(1 << i).alias("bit"))
                           for i, p in enumerate(ALERT_THRESHOLDS)])
    reached = F.filter(thresholds, lambda t: F.col("_total") >= F.col("_budget") * t["threshold_pct"])
    judged = running.withColumn("_reached", reached)

    alerts = (judged.select("*", F.inline("_reached"))
              .where(F.col("_before").bitwiseAND(F.col("bit")) == 0)
              .groupBy("campaign_id", "threshold_pct")
              .agg(F.min("loaded_at").alias("crossed_at"), F.min_by("_total", "loaded_at").alias("_total"))
              .select("campaign_id", "threshold_pct", "crossed_at",
                      pence_to_pounds("_total").alias("cumulative_spend_gbp")))
    bits = F.aggregate("_reached", F.col("_before"), lambda all_bits, t: all_bits.bitwiseOR(t["bit"]))
    new_state = judged.groupBy("campaign_id").agg(
        F.max_by("_total", "loaded_at").alias("total_pence"), F.bit_or(bits).alias("crossed")).withColumn(
        "bucket", F.pmod(F.xxhash64("campaign_id"), F.lit(STATE_BUCKETS)).cast("int"))
    return alerts, new_state


def stream_pacing_alerts(spark: SparkSession, stream: DataFrame, raw_campaigns: DataFrame,
                         table_path: str, work_dir: str, complete: bool = True) -> None:
    """Raise each campaign's 80, 100 and 110 percent budget alerts once, across restarts.

    The rows of one landing time may arrive in several micro-batches, and a credit in a later
    one can take a crossing back. The newest landing time is therefore held back, as one
    amount per campaign, and judged once a later time arrives. With `complete`, the newest
    landing time is taken to be whole when the run ends, and is judged then; otherwise it waits for
    the next run. Rows older than a judged time still count towards the totals that follow.

    Running totals and crossed thresholds live in a state table bucketed by campaign. Each
    step stages what it read, held back and found, publishes its alerts under its own name and
    then merges the state; a step whose merge was committed is skipped when replayed, and one that
    stopped earlier is finished from what it staged.
    """
    budgets = raw_campaigns.where(F.col("budget_gbp") > 0).select("campaign_id", "budget_gbp")
    state_path, batches = f"{work_dir}/alert_state", f"{work_dir}/batches"

    def staged(path: str, schema: T.StructType, rows: Callable[[], DataFrame]) -> DataFrame:
        if not storage.exists(spark, f"{path}/_SUCCESS"):
            publish_table(rows(), path)
        return spark.read.schema(schema).parquet(path)

    def held_after(batch_id: int) -> DataFrame:
        held = read_or_empty(spark, f"{batches}/{batch_id}/held", LANDED_SCHEMA)
        if storage.exists(spark, f"{batches}/{batch_id}-end/state/_SUCCESS"):
            judge(held, f"{batch_id}-end")
            return held.limit(0)
        return held

    def judge(amounts: DataFrame, name: str) -> None:
        step = f"{batches}/{name}"
        if storage.exists(spark, f"{step}/_COMMITTED"):
            return
        if not storage.exists(spark, f"{step}/state/_SUCCESS"):
            alerts, new_state = pacing_alert_step(
                amounts, budgets, read_or_empty(spark, state_path, ALERT_STATE_SCHEMA))
            publish_table(alerts, f"{step}/alerts")
            publish_table(new_state, f"{step}/state")
        (spark.read.schema(ALERT_SCHEMA).parquet(f"{step}/alerts").withColumn("step", F.lit(f"batch-{name}"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("step")
         .parquet(table_path))
        merge_partitions(spark, state_path, spark.read.schema(ALERT_STATE_SCHEMA).parquet(f"{step}/state"),
                         ALERT_STATE_SCHEMA, "bucket", step, replace_by_key(["campaign_id"]))

    def write(batch: DataFrame, batch_id: int) -> None:
        step = f"{batches}/{batch_id}"
        if storage.exists(spark, f"{step}/_COMMITTED"):
            return
        landed = staged(f"{step}/landed", LANDED_SCHEMA, lambda: landed_amounts(
            batch.select(*LANDED_SCHEMA.names).unionByName(held_after(batch_id - 1))))
        newest = F.lit(landed.agg(F.max("loaded_at").cast("string")).first()[0]).cast("timestamp_ntz")
        staged(f"{step}/held", LANDED_SCHEMA, lambda: landed.where(F.col("loaded_at") == newest))
        judge(landed.where(F.col("loaded_at") < newest), str(batch_id))

    _run(stream.writeStream.foreachBatch(write), f"{work_dir}/checkpoint")
    done = [int(name) for name in storage.list_names(spark, batches) if name.isdigit()]
    if complete and done:
        judge(held_after(max(done)), f"{max(done)}-end")


def read_alerts(spark: SparkSession, table_path: str) -> DataFrame:
    """Alerts written by stream_pacing_alerts, one per campaign and threshold."""
    return read_or_empty(spark, table_path, ALERT_SCHEMA)


# -- landed CSV files -------------------------------------------------------

def stream_csv_ingest(spark: SparkSession, stream: DataFrame, loader: SpendFileLoader, work_dir: str) -> None:
    """Load landed CSV files as they arrive; the loader's file log skips files already loaded."""
    def load(batch: DataFrame, batch_id: int) -> None:
        loader.load(batch, load_id=f"batch-{batch_id:08d}")

    _run(stream.writeStream.foreachBatch(load), f"{work_dir}/checkpoint")
