"""Readers and writers for the raw feeds and the stored warehouse tables."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

CHANNELS_SCHEMA = T.StructType([
    T.StructField("channel_id", T.LongType()),
    T.StructField("channel_name", T.StringType()),
    T.StructField("channel_group", T.StringType()),
    T.StructField("platform", T.StringType()),
])

CAMPAIGNS_SCHEMA = T.StructType([
    T.StructField("campaign_id", T.LongType()),
    T.StructField("campaign_name", T.StringType()),
    T.StructField("client_name", T.StringType()),
    T.StructField("channel_id", T.LongType()),
    T.StructField("start_date", T.DateType()),
    T.StructField("end_date", T.DateType()),
    T.StructField("budget_gbp", T.LongType()),
    T.StructField("status", T.StringType()),
])

EXTRACTS_SCHEMA = T.StructType([T.StructField("extract_date", T.DateType())] + CAMPAIGNS_SCHEMA.fields)

SPEND_COLUMNS = ["event_date", "campaign_id", "impressions", "clicks", "conversions",
                 "spend_pence", "loaded_at"]

SPEND_SCHEMA = T.StructType([
    T.StructField("event_date", T.DateType()),
    T.StructField("campaign_id", T.LongType()),
    T.StructField("impressions", T.LongType()),
    T.StructField("clicks", T.LongType()),
    T.StructField("conversions", T.LongType()),
    T.StructField("spend_pence", T.LongType()),
    T.StructField("loaded_at", T.TimestampNTZType()),
])

FILE_LINES_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

# Halves the hashed keys of stored tables, which Spark's default codec leaves as they are.
STORED_COMPRESSION = "zstd"

FEED_SCHEMAS = {
    "media_channels": CHANNELS_SCHEMA,
    "media_campaigns": CAMPAIGNS_SCHEMA,
    "booking_extracts": EXTRACTS_SCHEMA,
    "ad_spend_daily": SPEND_SCHEMA,
    "spend_file_lines": FILE_LINES_SCHEMA,
}


def scan_source(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read a landed raw table by logical name from `base_dir/<name>.parquet`.

    The declared schema is applied, so a feed whose files drift in type fails at
    read time instead of deep inside a model. Only columns a model uses are read
    (Catalyst prunes the projection into the Parquet scan).
    """
    schema = FEED_SCHEMAS[name]
    return spark.read.schema(schema).parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def load_csv_feed(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Load headed CSV files with typed dates and timestamps; empty fields are NULL.

    Values keep their padding, CRLF line ends are accepted, and a file whose
    header or values do not fit the schema fails the read.
    """
    return (spark.read.schema(schema)
            .option("header", True)
            .option("mode", "FAILFAST")
            .option("enforceSchema", False)
            .option("dateFormat", "yyyy-MM-dd")
            .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss")
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .csv(path))


class Feeds:
    """The raw feeds of one landing area, read lazily."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def table(self, name: str) -> DataFrame:
        return scan_source(self.spark, self.base_dir, name)

    @property
    def channels(self) -> DataFrame:
        return self.table("media_channels")

    @property
    def campaigns(self) -> DataFrame:
        return self.table("media_campaigns")

    @property
    def extracts(self) -> DataFrame:
        return self.table("booking_extracts")

    @property
    def spend(self) -> DataFrame:
        return self.table("ad_spend_daily")

    @property
    def file_lines(self) -> DataFrame:
        return self.table("spend_file_lines")


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Expose a model to SQL without storing rows."""
    df.createOrReplaceTempView(name)
    return df


def publish_table(df: DataFrame, path: str, partition_by: list[str] | None = None,
                  rebalance: bool = True,
                  complete: Callable[[DataFrame], DataFrame] | None = None,
                  rows_per_file: int = 0) -> None:
    """Replace a stored Parquet table in full.

    With partition columns, rows are rebalanced by them first so each task writes
    few partitions; AQE splits an oversized partition and merges small ones.
    `complete` adds columns that follow from the others once the rows have moved.
    A task's file is split after `rows_per_file` rows, if given.
    """
    writer_df = df
    if partition_by and rebalance:
        writer_df = df.hint("rebalance", *partition_by)
    if complete:
        # Rows are sorted for the writer while they are still narrow.
        writer_df = complete(writer_df.sortWithinPartitions(*partition_by) if partition_by else writer_df)
    writer = (writer_df.write.mode("overwrite").option("partitionOverwriteMode", "static")
              .option("compression", STORED_COMPRESSION).option("maxRecordsPerFile", rows_per_file))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def replace_partitions(df: DataFrame, path: str, partition_by: str,
                       complete: Callable[[DataFrame], DataFrame] = lambda rows: rows) -> None:
    """Replace those partitions of a stored table that `df` has rows for; see `publish_table`."""
    (complete(df.sortWithinPartitions(partition_by)).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").option("compression", STORED_COMPRESSION)
     .partitionBy(partition_by).parquet(path))


def read_table(spark: SparkSession, path: str, schema: T.StructType | None = None,
               columns: list[str] | None = None) -> DataFrame:
    """Read a stored table; `columns` restores the column order of partitioned tables."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.parquet(path)
    if columns:
        df = df.select(*columns)
    return df
