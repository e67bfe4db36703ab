"""Optional data quality steps that keep duplicate or invalid staged orders out of the warehouse.

Each writes a new `stg_order` table and an audit table containing every removed row. Pass its
target as `orders` to the next step or to the build, which then read it instead of the raw table.
"""

from functools import partial, reduce
from operator import add, or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    isnull,
    least,
    lit,
    sequence,
    size,
    struct,
)

from starmill.concurrency import run_concurrently
from starmill.functions.labels import all_matching_labels
from starmill.functions.numbers import parse_status, strip_currency
from starmill.functions.text import is_blank
from starmill.operators import checks
from starmill.operators.joins import lookup_join, sparse_lookup_join
from starmill.plans.intake.orders import clean_orders
from starmill.plans.intake.store_names import (
    flag_unknown_stores,
    build_staged_store_lookup,
)
from starmill.sources.location import Location
from starmill.sources.scratch import cached, materialize, resolve_output_folder
from starmill.sources.staging import STG_ORDER, Staging
from starmill.sources.tables import StoredTable, Table
from starmill.vocabulary import (
    CURRENCY_SIGN,
    DEFAULT_PERIOD,
    LAGS,
    LOGISTICS_DATES,
    UNKNOWN_LABEL,
    Period,
)

DEDUPLICATED_ORDER = Table(
    STG_ORDER.name, {**STG_ORDER.columns, "copies": "bigint", "versions": "bigint"}
)
DROPPED_ORDER = Table("dropped_order", STG_ORDER.columns)
QUARANTINED_ORDER = Table(
    "quarantined_order", {**STG_ORDER.columns, "reasons": "array<string>"}
)

# A row's dropped duplicates are written in chunks of this size, which are distributed across tasks.
_COPIES_PER_CHUNK = 1000


def _resolve_output_location(staging: Staging, target: str | None) -> Location:
    root = resolve_output_folder(staging.spark, target)
    if root.same_as(staging.root) or root.same_as(staging.orders_root):
        raise ValueError(
            "screening writes a new stg_order, so its target must differ from its source"
        )
    return root


def _select_most_complete_version(versions: DataFrame) -> DataFrame:
    """Return each order's version with the most non-blank milestones as `kept`. The greatest row breaks ties."""
    milestone_count = reduce(
        add, ((~is_blank(name)).cast("int") for name in LOGISTICS_DATES)
    )
    return versions.groupBy("order_no").agg(
        F.max(struct(milestone_count, struct(*STG_ORDER.columns).alias("row")))[
            "row"
        ].alias("kept"),
        F.sum("count").alias("copies"),
        count("*").alias("versions"),
    )


def _replicate_rows(df: DataFrame, num_copies: Column) -> DataFrame:
    """Repeat each staged row `num_copies` times, spreading hot rows across tasks to avoid skew."""
    chunks = df.withColumn("_times", num_copies).filter("_times > 0")
    chunks = chunks.withColumn(
        "_left", explode(sequence("_times", lit(1), lit(-_COPIES_PER_CHUNK)))
    )
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    copy_indices = sequence(lit(1), least("_left", lit(_COPIES_PER_CHUNK)))
    return chunks.repartition(num_partitions, "order_no", "_left").withColumn(
        "_copy", explode(copy_indices)
    )


def order_deduplicate(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    orders: str | None = None,
) -> DataFrame:
    """Deduplicate orders, keeping the most complete version of each. Returns the deduplicated rows.

    `copies` is an order's row count and `versions` its distinct row count. Duplicates are detected
    from order numbers alone, so unique orders, the majority, are never compared or sorted.
    """
    staging = Staging(spark, source, orders)
    root = _resolve_output_location(staging, target)
    staged = staging.orders
    duplicate_keys = materialize(
        staged.groupBy("order_no").count().filter("count > 1").select("order_no")
    )
    unique_orders = sparse_lookup_join(
        staged, duplicate_keys, "order_no", "anti"
    ).withColumns({"copies": lit(1), "versions": lit(1)})
    versions = materialize(
        sparse_lookup_join(staged, duplicate_keys, "order_no", "semi")
        .groupBy(*STG_ORDER.columns)
        .count()
    )

    best_versions = _select_most_complete_version(versions)
    is_best_version = struct(*STG_ORDER.columns) == col("kept")
    duplicates = _replicate_rows(
        lookup_join(versions, best_versions, "order_no"),
        col("count") - is_best_version.cast("int"),
    )
    deduplicated_table = StoredTable(root, DEDUPLICATED_ORDER)
    dropped_table = StoredTable(root, DROPPED_ORDER)
    writes = [
        partial(
            deduplicated_table.replace,
            unique_orders.unionByName(
                best_versions.select("kept.*", "copies", "versions")
            ),
        ),
        partial(dropped_table.replace, duplicates),
    ]
    run_concurrently(spark, writes)
    return deduplicated_table.read()


def _rejection_reasons(period: Period) -> Column:
    """List a cleaned order's validation failures. Requires `raw` and `unknown_store`; optional fields may be blank."""
    unparseable_milestones = (
        isnull(name) & ~is_blank(f"raw.{name}") for name in LOGISTICS_DATES
    )
    value_status = parse_status(strip_currency("value_raw", CURRENCY_SIGN), "net_value")
    return all_matching_labels(
        [
            (checks.any_null(["ordered_at", "integrated_at"]), "bad_time"),
            (
                ~col("ordered_on").between(period.first_day, period.last_order_day),
                "outside_window",
            ),
            (col("unknown_store"), "unknown_store"),
            (col("category") == UNKNOWN_LABEL, "unmapped_category"),
            (parse_status("items_raw", "item_count") == "unreadable", "bad_items"),
            (value_status == "unreadable", "bad_value"),
            (reduce(or_, unparseable_milestones), "bad_milestone"),
            (checks.any_negative(LAGS), "negative_lag"),
        ]
    )


def order_quarantine(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    period: Period = DEFAULT_PERIOD,
    orders: str | None = None,
) -> DataFrame:
    """Quarantine orders with unparseable or invalid values. Returns each with all its rejection reasons."""
    staging = Staging(spark, source, orders)
    root = _resolve_output_location(staging, target)
    accepted = StoredTable(root, STG_ORDER)
    quarantined = StoredTable(root, QUARANTINED_ORDER)
    flagged = flag_unknown_stores(staging.orders, build_staged_store_lookup(staging))
    cleaned = clean_orders(flagged.withColumn("raw", struct(*STG_ORDER.columns)))
    with cached(
        cleaned.select("raw.*", _rejection_reasons(period).alias("reasons"))
    ) as validated:
        is_valid = size("reasons") == 0
        run_concurrently(
            spark,
            [
                partial(accepted.replace, validated.filter(is_valid)),
                partial(quarantined.replace, validated.filter(~is_valid)),
            ],
        )
    written = accepted.read().unionByName(quarantined.read().drop("reasons"))
    row_count_check = checks.row_count(
        "row_count", checks.row_count_subquery(staging.orders)
    )
    checks.require(
        checks.run_checks(written, [row_count_check]), "accepted and quarantined orders"
    )
    return quarantined.read().select("order_no", "reasons")
