"""Data checks. A check is a query returning offending rows; it passes when empty.

The generic kinds (unique, not_null, accepted values, relationships) work on any
table; the singular checks encode the spend fact's business rules. The quality
report counts the failures of every check in one Spark job.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pacehouse.functions.columns import to_ts_lit

# Accepted values of the two enumerated columns, compared case-sensitively.
CHANNEL_GROUPS = ["Search", "Social", "Display", "Video", "Commerce"]
CAMPAIGN_STATUSES = ["ACTIVE", "PAUSED", "COMPLETED"]

FRESHNESS_WARN_SECONDS = 3 * 86400
FRESHNESS_ERROR_SECONDS = 7 * 86400


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Non-NULL values occurring more than once, with their counts (map-side combined)."""
    return (df.where(F.col(column).isNotNull()).groupBy(column)
            .agg(F.count(F.lit(1)).alias("n_records"))
            .where(F.col("n_records") > 1))


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows where the column is NULL."""
    return df.where(F.col(column).isNull())


def check_accepted_values(df: DataFrame, column: str, values: list[str]) -> DataFrame:
    """Distinct non-NULL values outside the list, with counts; NULL passes."""
    return (df.where(F.col(column).isNotNull() & ~F.col(column).isin(values))
            .groupBy(column).agg(F.count(F.lit(1)).alias("n_records")))


def check_relationships(child: DataFrame, column: str, parent: DataFrame, field: str) -> DataFrame:
    """Child rows whose non-NULL key has no parent row (an anti-join on the key)."""
    keys = parent.select(F.col(field).alias("_parent_key")).where(F.col("_parent_key").isNotNull())
    c = child.where(F.col(column).isNotNull())
    return c.join(keys, c[column] == keys["_parent_key"], "left_anti")


def check_clicks_within_impressions(fact: DataFrame) -> DataFrame:
    """Fact rows reporting more clicks than impressions; a NULL in either passes."""
    return fact.where(F.col("clicks") > F.col("impressions")).select(
        "ad_spend_key", "event_date", "campaign_key", "impressions", "clicks")


def check_non_negative_metrics(fact: DataFrame) -> DataFrame:
    """Fact rows where a non-NULL impressions, clicks, conversions or spend is negative."""
    measures = ["impressions", "clicks", "conversions", "spend_gbp"]
    negative = [F.coalesce(F.col(m) < 0, F.lit(False)) for m in measures]
    any_negative = negative[0]
    for n in negative[1:]:
        any_negative = any_negative | n
    return fact.where(any_negative).select(
        "ad_spend_key", "event_date", "campaign_key", "impressions", "clicks", "conversions",
        "spend_gbp")


def check_spend_within_budget(mart: DataFrame, limit_pct: float = 110) -> DataFrame:
    """Campaigns whose rounded budget spent percentage exceeds the limit; NULL passes."""
    return mart.where(F.col("budget_spent_pct") > limit_pct).select(
        "campaign_key", "campaign_name", "budget_gbp", "spend_gbp", "budget_spent_pct")


def check_spend_not_null(raw_spend: DataFrame,
                         columns: tuple[str, ...] = ("event_date", "campaign_id", "spend_pence")
                         ) -> DataFrame:
    """One row per raw spend row and required column that is NULL, naming the column."""
    parts = [raw_spend.where(F.col(c).isNull()).select(F.lit(c).alias("column_name"), *raw_spend.columns)
             for c in columns]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def source_freshness(df: DataFrame, column: str, as_of: dt.datetime | str,
                     warn_seconds: int = FRESHNESS_WARN_SECONDS,
                     error_seconds: int = FRESHNESS_ERROR_SECONDS) -> DataFrame:
    """Age of the newest landed row graded pass, warn or error; an empty feed is an error."""
    as_of_col = to_ts_lit(as_of)
    newest = df.agg(F.max(column).alias("max_loaded_at"))
    age = F.timestamp_diff("SECOND", F.col("max_loaded_at"), as_of_col)
    return newest.select(
        as_of_col.alias("as_of"),
        F.col("max_loaded_at"),
        age.cast("long").alias("age_seconds"),
        F.when(F.col("max_loaded_at").isNull() | (age > error_seconds), "error")
        .when(age > warn_seconds, "warn").otherwise("pass").alias("status"),
    )


# Characters counted as white space around client names: the Unicode White_Space
# property, i.e. the separators (category Z) plus tab, line feed, vertical tab,
# form feed, carriage return and next line.
_EDGE_SPACE = r"[\t\n\x0B\f\r\x{85}\p{Z}]"


def client_name_variants(campaigns: DataFrame) -> DataFrame:
    """Advertisers booked under names differing only in case or surrounding white space."""
    normalized = F.lower(F.regexp_replace(F.col("client_name"), f"^{_EDGE_SPACE}+|{_EDGE_SPACE}+$", ""))
    named = campaigns.where(F.col("client_name").isNotNull()).select(
        normalized.alias("normalized_name"), "client_name")
    per_name = named.groupBy("normalized_name", "client_name").agg(F.count(F.lit(1)).alias("_n"))
    return (per_name.groupBy("normalized_name")
            .agg(F.count(F.lit(1)).alias("variants"), F.sum("_n").cast("long").alias("campaigns"))
            .where(F.col("variants") >= 2))


def counted_checks(df: DataFrame, conditions: dict[str, Column]) -> DataFrame:
    """Count the rows meeting each named failure condition in one pass over `df`.

    Returns one row per condition: (check_name, failures).
    """
    names = list(conditions)
    agg = df.agg(*[F.count_if(F.coalesce(c, F.lit(False))).alias(f"_c{i}")
                   for i, c in enumerate(conditions.values())])
    return _long_form(agg, names)


def keyed_checks(df: DataFrame, key: str, unique_name: str, conditions: dict[str, Column]) -> DataFrame:
    """Count repeated values of `key` and the rows meeting each condition in one pass over `df`.

    Rows are first counted per key, so the row conditions ride along with the one
    shuffle that the uniqueness check needs. NULL keys are not repeats of each other.
    """
    counted = [f"_c{i + 1}" for i in range(len(conditions))]
    per_key = df.groupBy(key).agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(F.coalesce(c, F.lit(False))).alias(a) for a, c in zip(counted, conditions.values())])
    totals = per_key.agg(F.count_if(F.col(key).isNotNull() & (F.col("_rows") > 1)).alias("_c0"),
                         *[F.coalesce(F.sum(a), F.lit(0)).alias(a) for a in counted])
    return _long_form(totals, [unique_name, *conditions])


def hashed_key_checks(df: DataFrame, key: str, parts: tuple[str, str], unique_name: str,
                      conditions: dict[str, Column], parents: tuple[tuple, ...],
                      group_conditions: dict[str, Column], tasks: int) -> DataFrame:
    """`keyed_checks` for a table with about a row per key, where `key` is a hash of `parts`.

    Rows are grouped by the parts, which take a fraction of the hash's room. They are dealt to
    `tasks` tasks by the second part before they are grouped, so a task holds as many groups
    however large the table is. `group_conditions` follow from the parts and from the flags of
    `parents` (arguments of `with_parent_flag` after the child), attached once per group.
    """
    flags = {f"_c{i + 1}": F.coalesce(c, F.lit(False)) for i, c in enumerate(conditions.values())}
    rows = df.select(*parts, F.col(key).isNotNull().alias("_keyed"),
                     *[c.alias(a) for a, c in flags.items()]).repartition(tasks, parts[1])
    groups = rows.groupBy(*parts).agg(F.count(F.lit(1)).alias("_rows"), F.count_if("_keyed").alias("_keys"),
                                      *[F.count_if(a).alias(a) for a in flags])
    for parent in parents:
        groups = with_parent_flag(groups, *parent)
    sums = {a: F.sum(a) for a in flags} | {
        f"_c{i + 1}": F.sum(F.when(c, F.col("_rows")))
        for i, c in enumerate(group_conditions.values(), len(flags))}
    totals = groups.agg(F.count_if(F.col("_keys") > 1).alias("_c0"),
                        *[F.coalesce(s, F.lit(0)).alias(a) for a, s in sums.items()])
    return _long_form(totals, [unique_name, *conditions, *group_conditions])


def distinct_outside(column: str, values: list[str]) -> Column:
    """Aggregate: number of distinct non-NULL values of `column` outside `values`."""
    c = F.col(column)
    return F.count_distinct(F.when(c.isNotNull() & ~c.isin(values), c))


def _long_form(agg: DataFrame, names: list[str]) -> DataFrame:
    rows = F.array(*[F.struct(F.lit(n).alias("check_name"), F.col(f"_c{i}").cast("long").alias("failures"))
                     for i, n in enumerate(names)])
    return agg.select(F.inline(rows))


def aggregate_checks(df: DataFrame, aggregates: dict[str, Column]) -> DataFrame:
    """Evaluate named failure-count aggregates in one pass: (check_name, failures) rows."""
    names = list(aggregates)
    agg = df.agg(*[a.alias(f"_c{i}") for i, a in enumerate(aggregates.values())])
    return _long_form(agg, names)


def with_parent_flag(child: DataFrame, column: str, parent: DataFrame, field: str, flag: str) -> DataFrame:
    """Add `flag`: the child's non-NULL `column` value has no parent row.

    The parent's keys are de-duplicated first, so the left join never
    multiplies child rows.
    """
    key = f"_{flag}_parent"
    keys = parent.select(F.col(field).alias(key)).where(F.col(key).isNotNull()).distinct()
    joined = child.join(keys, child[column] == keys[key], "left")
    return joined.withColumn(flag, F.col(column).isNotNull() & F.col(key).isNull()).drop(key)


def unique_count(df: DataFrame, name: str, column: str) -> DataFrame:
    """Number of non-NULL values of `column` occurring more than once, as (check_name, failures)."""
    return check_unique(df, column).agg(F.count(F.lit(1)).cast("long").alias("failures")).select(
        F.lit(name).alias("check_name"), "failures")


# The table each business-rule check reads, for reports limited to one table.
SINGULAR_CHECK_TABLES = {
    "check_clicks_within_impressions": "ad_performance_fact",
    "check_non_negative_metrics": "ad_performance_fact",
    "check_spend_within_budget": "campaign_pacing_mart",
}


def quality_report(parts: list[DataFrame], only: str | None = None) -> DataFrame:
    """Stack (check_name, failures) parts and grade each check pass or fail.

    With `only`, keep the checks of that one table.
    """
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    if only is not None:
        singular = [name for name, table in SINGULAR_CHECK_TABLES.items() if table == only]
        out = out.where(F.col("check_name").contains(f":{only}.") | F.col("check_name").isin(singular))
    return out.select("check_name", F.col("failures").cast("long"),
                      F.when(F.col("failures") == 0, "pass").otherwise("fail").alias("status"))
