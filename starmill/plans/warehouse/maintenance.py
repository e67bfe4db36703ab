"""Incremental maintenance jobs for an existing warehouse.

Every job is idempotent and can be rerun after an interruption without losing or duplicating rows. Surrogate
keys referenced by facts never change. If a job's table is missing, it is first loaded from staging.
"""

from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    input_file_name,
    isnull,
    lit,
    struct,
    to_date,
    when,
)

from starmill.concurrency import run_concurrently
from starmill.functions.labels import first_matching_label
from starmill.functions.text import fold, is_blank
from starmill.operators.checks import DataQualityError, require
from starmill.operators.dimensions import calendar, next_key
from starmill.operators.joins import (
    join_aggregated,
    lookup_dimension_key,
    sparse_lookup_join,
)
from starmill.operators.merge import filter_newer_changes, upsert
from starmill.operators.ordering import number_rows
from starmill.operators.summaries import summarize, union_all
from starmill.operators.versions import first_per_key, last_per_key
from starmill.plans.intake.files import split_order_lines
from starmill.plans.warehouse.dimensions import (
    unpivot_date_roles,
    build_category_attributes,
    clean_stores,
    exclude_unknown_member,
    load_calendar,
    load_categories,
    load_stores,
    with_daily_order_counts,
)
from starmill.plans.warehouse.fact import (
    prepare_fact_rows,
    check_fact_keys,
    count_fact_keys,
    fact_rows,
    keyed_directory,
    load_fact_with_dimensions,
    generate_order_key,
)
from starmill.plans.warehouse.schema import (
    DIM_STORE,
    FACT_ORDER,
    MESSAGE_VERSION,
    ORDER_FACTS,
    Warehouse,
)
from starmill.sources.scratch import materialize
from starmill.sources.staging import STG_ORDER_DELTA, Staging
from starmill.sources.tables import StoredTable
from starmill.vocabulary import DEFAULT_PERIOD, UNKNOWN_CODE, UNKNOWN_KEY, Period

_VERSION_COLUMNS = list(MESSAGE_VERSION)


def _ensure_table_loaded(
    table: StoredTable,
    loader: Callable[[Staging, Warehouse], None],
    staging: Staging,
    warehouse: Warehouse,
) -> None:
    """Recover any interrupted write, then load `table` if it is missing or incomplete."""
    warehouse.log.require_settled()
    warehouse.recover()
    if not table.exists():
        loader(staging, warehouse)


def get_latest_messages(change_feed: DataFrame) -> DataFrame:
    """Return the latest message for each order, regardless of arrival order or duplicate deliveries."""
    return last_per_key(change_feed, ["order_no"], _VERSION_COLUMNS)


def extend_categories(warehouse: Warehouse, orders: DataFrame) -> int:
    """Append new category spellings from `orders` to the dimension. Returns the starting key for new rows."""
    existing = exclude_unknown_member(warehouse.dim_category)
    existing_spellings = existing.select(
        fold("category_raw").alias("category_spelling")
    )
    new_categories = join_aggregated(
        materialize(build_category_attributes(orders)),
        existing_spellings,
        "category_spelling",
        "anti",
    )
    first_key = next_key(existing, "category_key")
    warehouse.dim_category.append(
        number_rows(new_categories, ["category_spelling"], "category_key", first_key)
    )
    return first_key


def dim_category_extend(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Add new category spellings from the change feed. Returns the dimension with an `is_new` flag."""
    staging = Staging(spark, source)
    warehouse = Warehouse(spark, target)
    _ensure_table_loaded(warehouse.dim_category, load_categories, staging, warehouse)
    first_key = extend_categories(warehouse, staging.order_changes)
    return warehouse.dim_category.read().withColumn(
        "is_new", col("category_key") >= first_key
    )


def upsert_stores(
    warehouse: Warehouse, extracts: DataFrame, period: Period
) -> DataFrame:
    """Upsert stores that have an extract newer than the registry. Returns the changed keys."""
    recent_extracts = extracts.filter(to_date("extracted_at") > period.as_of)
    latest = clean_stores(
        last_per_key(recent_extracts, ["store_code"], ["extracted_at", "extract_id"])
    )
    attributes = struct(*(name for name in DIM_STORE.columns if name != "store_key"))
    existing = exclude_unknown_member(warehouse.dim_store)
    changed = materialize(
        join_aggregated(
            latest,
            existing.select("store_code", "store_key", attributes.alias("before")),
            "store_code",
        )
        .filter(~attributes.eqNullSafe(col("before")))
        .select(*DIM_STORE.columns)
    )
    updated = changed.dropna(subset="store_key")
    new_stores = changed.filter(isnull("store_key")).drop("store_key")
    inserted = number_rows(
        new_stores, ["store_code"], "store_key", next_key(existing, "store_key")
    )
    unchanged = join_aggregated(
        warehouse.dim_store.read(), updated.select("store_key"), "store_key", "anti"
    )
    warehouse.dim_store.rewrite(union_all([unchanged, updated, inserted]))
    changes = {"updated": updated, "inserted": inserted}
    return union_all(
        df.select("store_key", lit(change_type).alias("change_type"))
        for change_type, df in changes.items()
    )


def dim_store_upsert(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    period: Period = DEFAULT_PERIOD,
) -> DataFrame:
    """Apply newer registry extracts as SCD Type 1, preserving keys. Returns each store with its `change_type`."""
    staging = Staging(spark, source)
    warehouse = Warehouse(spark, target)
    _ensure_table_loaded(warehouse.dim_store, load_stores, staging, warehouse)
    changed_keys = upsert_stores(warehouse, staging.store_extracts, period)
    return join_aggregated(
        warehouse.dim_store.read(), changed_keys, "store_key"
    ).fillna({"change_type": "unchanged"})


def compute_baseline_totals(warehouse: Warehouse) -> DataFrame:
    """Compute the fact table's `row_count`, total `net_value` and maximum `order_key` before an update.

    The unknown store has one row per `unresolved_name`. Known stores are aggregated under a null `store_key`.
    """
    unknown_key = when(col("store_key") == UNKNOWN_KEY, UNKNOWN_KEY).alias("store_key")
    measures = {
        "row_count": count("*"),
        "net_value": F.sum("net_value"),
        "order_key": F.max("order_key"),
    }
    return materialize(
        summarize(warehouse.fact.read(), [unknown_key, "unresolved_name"], measures)
    )


def append_orders(
    staging: Staging, warehouse: Warehouse, totals: DataFrame | None = None
) -> int:
    """Append new orders from the export files to the fact table. Returns the starting key for new rows.

    Passing `totals` from `compute_baseline_totals` avoids a fact table scan. No orders may have been
    added since they were computed.
    """
    fact = warehouse.fact.read()
    incoming, _ = split_order_lines(staging.order_lines)
    deduplicated = materialize(
        first_per_key(incoming, ["order_no"], ["line_id"])
    ).filter(~is_blank("order_no"))
    existing = sparse_lookup_join(
        fact.select("order_no"),
        deduplicated.select("order_no"),
        "order_no",
        "semi",
        costly=True,
    )
    new_orders = materialize(deduplicated.join(existing.distinct(), "order_no", "anti"))

    used_keys = fact if totals is None else totals
    _, first_key = run_concurrently(
        staging.spark,
        [
            partial(extend_categories, warehouse, new_orders),
            partial(next_key, used_keys, "order_key"),
        ],
    )
    if not new_orders.isEmpty():
        warehouse.fact.append(
            prepare_fact_rows(fact_rows(new_orders, staging, warehouse), first_key)
        )
    return first_key


def fact_order_append(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Append new orders from the export files. Returns existing and appended row counts and revenue per order date.

    Orders sent more than once are deduplicated, keeping the first line.
    """
    staging = Staging(spark, source)
    warehouse = Warehouse(spark, target)
    _ensure_table_loaded(warehouse.fact, load_fact_with_dimensions, staging, warehouse)
    is_appended = col("order_key") >= append_orders(staging, warehouse)
    return (
        warehouse.fact.read()
        .groupBy("order_date_key")
        .agg(
            count_if(~is_appended).alias("rows_before"),
            count_if(is_appended).alias("rows_appended"),
            F.sum("net_value").alias("revenue"),
        )
    )


def merge_feed(staging: Staging, warehouse: Warehouse, least_key: int = 1) -> int:
    """Merge the change feed into the fact table. Returns the starting key for new orders, at least `least_key`."""
    fact = warehouse.fact.read()
    messages = materialize(get_latest_messages(staging.order_changes))
    newer_messages = filter_newer_changes(
        messages,
        fact.select("order_no", *_VERSION_COLUMNS, "order_key"),
        "order_no",
        _VERSION_COLUMNS,
    )
    _, changes, first_key = run_concurrently(
        staging.spark,
        [
            partial(extend_categories, warehouse, staging.order_changes),
            partial(materialize, newer_messages),
            partial(next_key, fact, "order_key", least_key),
        ],
    )
    changed_rows = fact_rows(changes, staging, warehouse)
    keyed_rows = changed_rows.withColumn(
        "order_key", coalesce("stored.order_key", generate_order_key(first_key))
    )
    upsert(warehouse.fact, materialize(FACT_ORDER.conform(keyed_rows)))
    return first_key


def fact_order_upsert(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Merge the change feed into the fact table. Returns every fact row with its `change_type`.

    An order's latest message replaces all its rows and reuses their key. Each row stores its message
    version, so a stale message arriving in a later feed cannot overwrite it.
    """
    staging = Staging(spark, source)
    warehouse = Warehouse(spark, target)
    _ensure_table_loaded(warehouse.fact, load_fact_with_dimensions, staging, warehouse)
    first_key = merge_feed(staging, warehouse)

    # `delta_id` is assigned in arrival order, so each feed covers a single range of IDs.
    in_current_feed = col("delta_id").between(
        *staging.order_changes.agg(F.min("delta_id"), F.max("delta_id")).first()
    )
    change_type = first_matching_label(
        [(col("order_key") >= first_key, "inserted"), (in_current_feed, "updated")],
        "kept",
    )
    return warehouse.fact.read().select(*ORDER_FACTS, change_type.alias("change_type"))


def _order_aggregates() -> list[Column]:
    return [count("*").alias("order_count"), F.sum("net_value").alias("revenue")]


def rekey_orders(
    staging: Staging, warehouse: Warehouse, totals: DataFrame | None = None
) -> DataFrame:
    """Rekey unknown-store rows whose name now resolves. Returns the current state of all previously unknown rows.

    Passing `totals` from `compute_baseline_totals` avoids a fact table scan. The table must not have
    changed since they were computed.
    """
    fact = warehouse.fact.read()
    if totals is None:
        totals = compute_baseline_totals(warehouse)
    before = totals.selectExpr(
        "coalesce(sum(row_count), 0) AS order_count", "sum(net_value) AS revenue"
    ).first()
    # Few names resolve late, so the filtered lookup can usually be broadcast even if the full one cannot.
    store_lookup = keyed_directory(staging, warehouse).withColumnRenamed(
        "match_key", "unresolved_name"
    )
    resolved = materialize(
        join_aggregated(
            store_lookup, totals.select("unresolved_name"), "unresolved_name", "semi"
        )
    )
    is_unknown = col("store_key") == UNKNOWN_KEY
    retried_rows = materialize(
        lookup_dimension_key(
            fact.filter(is_unknown).drop("store_key", "store_code"),
            resolved,
            "unresolved_name",
            {"store_key": UNKNOWN_KEY, "store_code": UNKNOWN_CODE},
        ).withColumn("unresolved_name", when(is_unknown, col("unresolved_name")))
    )
    # The upsert replaces whole orders, so it must include every row of a rekeyed order.
    rekeyed_orders = materialize(
        retried_rows.filter(~is_unknown).select("order_no").distinct()
    )
    all_rows = fact.filter(~is_unknown).unionByName(retried_rows)
    upsert(
        warehouse.fact,
        materialize(
            sparse_lookup_join(
                all_rows, rekeyed_orders, "order_no", "semi", costly=True
            )
        ),
    )

    after = warehouse.fact.read().agg(*_order_aggregates()).first()
    if after != before:
        raise DataQualityError(
            f"moving orders between stores changed the fact from {before} to {after}"
        )
    return retried_rows


def late_store_rekey(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    period: Period = DEFAULT_PERIOD,
) -> DataFrame:
    """Upsert the store dimension, then rekey unknown-store orders whose store name now resolves.

    Returns the count and revenue of the previously unknown orders, grouped by their store after rekeying.
    """
    staging = Staging(spark, source)
    warehouse = Warehouse(spark, target)
    _ensure_table_loaded(warehouse.fact, load_fact_with_dimensions, staging, warehouse)
    upsert_stores(warehouse, staging.store_extracts, period)
    return (
        rekey_orders(staging, warehouse).groupBy("store_code").agg(*_order_aggregates())
    )


def _load_current_fact(staging: Staging, warehouse: Warehouse) -> None:
    staging.require(STG_ORDER_DELTA)
    load_fact_with_dimensions(staging, warehouse)
    merge_feed(staging, warehouse)


def extend_date_dimension(warehouse: Warehouse, key_counts: DataFrame) -> DataFrame:
    """Append missing dates in the range spanned by the date dimension and fact table. Returns the added rows.

    `key_counts` must come from `count_fact_keys` on the stored fact table and cover both date roles.
    """
    existing_keys = warehouse.dim_date.read().select("date_key")
    all_keys = (
        unpivot_date_roles(key_counts, []).select("date_key").union(existing_keys)
    )
    bounds = (
        all_keys.filter(col("date_key") != UNKNOWN_KEY)
        .agg(F.min("date_key"), F.max("date_key"))
        .first()
    )
    dates = calendar(
        warehouse.spark,
        *(date(key // 10000, key // 100 % 100, key % 100) for key in bounds),
    )
    missing_dates = materialize(
        join_aggregated(dates, existing_keys, "date_key", "anti")
    )
    if not missing_dates.isEmpty():
        warehouse.dim_date.append(missing_dates)
    return missing_dates


def dim_date_extend(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    period: Period = DEFAULT_PERIOD,
) -> DataFrame:
    """Extend the date dimension, without gaps, to cover every date in the fact table, including outliers.

    Returns the dimension with an `is_new` flag and daily counts of placed and delivered orders. If the
    fact table is missing, it is first loaded and the change feed merged into it.
    """
    staging = Staging(spark, source)
    warehouse = Warehouse(spark, target)
    _ensure_table_loaded(warehouse.fact, _load_current_fact, staging, warehouse)
    if not warehouse.dim_date.exists():
        load_calendar(warehouse, period)
    date_roles = ["order_date", "delivery_date"]
    key_counts = materialize(count_fact_keys(warehouse, date_roles))
    new_dates = extend_date_dimension(warehouse, key_counts).select(
        "date_key", lit(True).alias("is_new")
    )
    require(check_fact_keys(warehouse, date_roles, key_counts), "the extended calendar")
    dates = join_aggregated(warehouse.dim_date.read(), new_dates, "date_key").fillna(
        {"is_new": False}
    )
    return with_daily_order_counts(dates, key_counts, col("row_count"))


def fact_order_compact(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Compact merged changes into the fact table's monthly partitions so any Parquet reader can use them.

    Returns the row count, revenue and file count per month. If the fact table is missing, it is first
    loaded and the change feed merged into it.
    """
    staging = Staging(spark, source)
    warehouse = Warehouse(spark, target)
    _ensure_table_loaded(warehouse.fact, _load_current_fact, staging, warehouse)
    warehouse.fact.compact()
    fact = warehouse.fact.read().withColumn("file", input_file_name())
    return fact.groupBy("order_month").agg(
        *_order_aggregates(), count_distinct("file").alias("file_count")
    )
