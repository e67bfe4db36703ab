"""Profiling of the free-text columns in staged orders, used to maintain the cleaning rules."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    get,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    min_by,
    size,
    when,
)

from starmill.functions.labels import classify, classify_multilabel
from starmill.functions.text import (
    normalize_code,
    could_be_misdecoded,
    fold,
    is_blank,
    repair_encoding,
)
from starmill.operators import profiling
from starmill.operators.filters import filter_without_pushdown
from starmill.operators.graph import connected_components
from starmill.operators.joins import join_aggregated, lookup_join
from starmill.operators.ordering import number_rows
from starmill.operators.similarity import find_single_edit_links
from starmill.operators.summaries import money, summarize
from starmill.plans.intake.orders import clean_orders
from starmill.sources.scratch import resolve_output_folder
from starmill.sources.staging import STG_ORDER, Staging
from starmill.sources.tables import StoredTable, Table
from starmill.vocabulary import ALL, CATEGORY_RULES, CHANNEL_RULES, UNKNOWN_LABEL

FREE_TEXT_COLUMNS = ("store_name", "category_raw", "discount_raw", "channel_raw")

SPELLING_SKETCH = Table(
    "spelling_sketch",
    {
        "column_name": "string",
        "order_month": "string",
        "row_count": "bigint",
        "sketch": "binary",
    },
)


def column_profile(spark: SparkSession, source: str) -> DataFrame:
    """Profile every order column: nulls, blanks, dashes, distinct values, and the longest and most frequent value."""
    return profiling.profile_columns(
        Staging(spark, source).orders, list(STG_ORDER.columns)
    )


def encoding_repair(spark: SparkSession, source: str) -> DataFrame:
    """List the values whose UTF-8 bytes were decoded as Latin-1 (mojibake), each with its repaired form."""
    values = profiling.unpivot_columns(Staging(spark, source).orders, FREE_TEXT_COLUMNS)
    return (
        values.filter(could_be_misdecoded("value"))
        .groupBy(
            "column_name",
            col("value").alias("damaged_value"),
            repair_encoding("value").alias("repaired_value"),
        )
        .agg(count("*").alias("row_count"))
        .dropna(subset="repaired_value")
    )


def unmapped_categories(spark: SparkSession, source: str) -> DataFrame:
    """List the category spellings that no rule matches, with their order count and revenue."""
    raw_totals = (
        clean_orders(Staging(spark, source).orders.dropna(subset="category_raw"))
        .groupBy("category_raw")
        .agg(count("*").alias("order_count"), F.sum("net_value").alias("revenue"))
    )
    spellings = raw_totals.groupBy(fold("category_raw").alias("spelling")).agg(
        F.min("category_raw").alias("category_raw"),
        F.sum("order_count").alias("order_count"),
        F.sum("revenue").alias("revenue"),
    )
    unmapped = filter_without_pushdown(
        spellings, classify(col("spelling"), CATEGORY_RULES) == UNKNOWN_LABEL
    )
    return unmapped.select("category_raw", "order_count", money("revenue"))


def rule_order_conflicts(spark: SparkSession, source: str) -> DataFrame:
    """List the category and channel spellings that match multiple rules, so their label depends on rule order."""
    orders = Staging(spark, source).orders.selectExpr(
        "category_raw AS category", "channel_raw AS channel"
    )
    spelling = col("spelling")
    labels = when(
        col("column_name") == "category", classify_multilabel(spelling, CATEGORY_RULES)
    ).otherwise(classify_multilabel(spelling, CHANNEL_RULES))
    spellings = profiling.count_normalized_values(orders, orders.columns).withColumn(
        "matching_labels", labels
    )
    return filter_without_pushdown(spellings, size("matching_labels") > 1).select(
        col("column_name").alias("rule_set"),
        "spelling",
        get("matching_labels", 0).alias("winning_label"),
        "matching_labels",
        col("row_count").alias("order_count"),
    )


def category_spelling_counts(orders: DataFrame) -> DataFrame:
    """Return the `order_count` for each normalized, non-blank category `spelling`."""
    raw_counts = (
        orders.filter(~is_blank("category_raw")).groupBy("category_raw").count()
    )
    return raw_counts.groupBy(normalize_code("category_raw").alias("spelling")).agg(
        F.sum("count").alias("order_count")
    )


def category_spelling_clusters(spark: SparkSession, source: str) -> DataFrame:
    """Cluster category spellings into connected components linked by single edits.

    A cluster's `leader` is its most frequent spelling, whose category unmapped spellings can inherit.
    """
    counts = category_spelling_counts(Staging(spark, source).orders)
    # Assign node IDs by descending frequency, so each component's minimum ID is its leader.
    spellings = number_rows(counts, [desc("order_count"), "spelling"], "node")
    components = connected_components(
        find_single_edit_links(spellings, "node", "spelling"), "node", "anchor"
    )
    members = join_aggregated(spellings, components, "node").withColumn(
        "root", coalesce("root", "node")
    )
    clusters = members.groupBy("root").agg(
        min_by("spelling", "node").alias("leader"), count("*").alias("cluster_size")
    )
    return lookup_join(members, clusters, "root").select(
        "spelling",
        "order_count",
        "leader",
        "cluster_size",
        classify(col("spelling"), CATEGORY_RULES).alias("own_category"),
        classify(col("leader"), CATEGORY_RULES).alias("leader_category"),
    )


def approx_spelling_counts(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Estimate distinct order numbers and spellings per month and overall, from persisted HLL sketches.

    Distinct counts are not additive across months, but the sketches are mergeable, so any range of
    months can later be estimated without rescanning the orders.
    """
    orders = clean_orders(Staging(spark, source).orders).withColumnRenamed(
        "typed_name", "store_name"
    )
    sketch_table = StoredTable(resolve_output_folder(spark, target), SPELLING_SKETCH)
    columns = ["order_no", *FREE_TEXT_COLUMNS]
    sketch_table.replace(profiling.build_hll_sketches(orders, columns, "order_month"))
    monthly = sketch_table.read()
    merged = summarize(
        monthly,
        ["column_name"],
        {"row_count": F.sum("row_count"), "sketch": hll_union_agg("sketch")},
    )
    overall = profiling.ensure_row_per_column(merged, columns).withColumn(
        "order_month", lit(ALL)
    )
    estimate = hll_sketch_estimate("sketch").alias("distinct_estimate")
    return (
        monthly.unionByName(overall)
        .select("column_name", "order_month", "row_count", estimate)
        .fillna(0)
    )


def approx_frequent_spellings(
    spark: SparkSession, source: str, support: float = 0.005, error: float = 0.001
) -> DataFrame:
    """Find the most frequent store and category spellings (heavy hitters) without counting the long tail."""
    return profiling.approx_frequent_values(
        Staging(spark, source).orders, ["store_name", "category_raw"], support, error
    )
