"""Transformations and loads for the four dimensions and the store-region bridge.

Surrogate keys are assigned in natural key order, so they are deterministic for a given input.
Overwriting a dimension reassigns its keys, so any fact or bridge table that references it cannot be
read until it is also reloaded. To update a dimension while preserving its keys, use `maintenance`.
"""

from functools import cache, partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct, when

from starmill.concurrency import run_concurrently
from starmill.functions.labels import label_by_range, classify, label_by_membership
from starmill.functions.numbers import parse_fraction, parse_grouped_count
from starmill.functions.text import (
    normalize_code,
    is_blank,
    trim_or_default,
    trim_to_null,
)
from starmill.operators.checks import weighted_count_if
from starmill.operators.dimensions import (
    calendar,
    distinct_normalized_values,
    with_unknown_member,
)
from starmill.operators.joins import lookup_join
from starmill.operators.ordering import number_rows
from starmill.plans.intake.orders import clean_orders
from starmill.plans.intake.store_names import with_match_key
from starmill.plans.warehouse.schema import Warehouse, get_key_column
from starmill.sources.staging import Staging
from starmill.sources.tables import StoredTable
from starmill.vocabulary import (
    CATEGORY_GROUPS,
    CATEGORY_RULES,
    DEFAULT_PERIOD,
    SIZE_BANDS,
    UNKNOWN_CODE,
    UNKNOWN_KEY,
    UNKNOWN_LABEL,
    Period,
)

# Default values for store text attributes that are blank in the registry.
_STORE_DEFAULTS = {
    "store_name": UNKNOWN_LABEL,
    "city": UNKNOWN_LABEL,
    "state_code": UNKNOWN_CODE,
    "macro_region": UNKNOWN_LABEL,
    "tier": UNKNOWN_LABEL,
    "store_format": UNKNOWN_LABEL,
}

# Unknown member row for each dimension. Columns not listed are null.
UNKNOWN_DATE_MEMBER = {
    "date_key": UNKNOWN_KEY,
    "year_month": UNKNOWN_CODE,
    "month_name": UNKNOWN_LABEL,
    "weekday_name": UNKNOWN_LABEL,
    "is_weekend": UNKNOWN_CODE,
}
UNKNOWN_STORE_MEMBER = {
    "store_key": UNKNOWN_KEY,
    "store_code": UNKNOWN_CODE,
    "match_key": UNKNOWN_LABEL.upper(),
    "store_size": UNKNOWN_LABEL,
    **_STORE_DEFAULTS,
}
UNKNOWN_CATEGORY_MEMBER = {
    "category_key": UNKNOWN_KEY,
    "category_raw": UNKNOWN_LABEL,
    "category": UNKNOWN_LABEL,
    "category_group": UNKNOWN_LABEL,
    "is_unknown": True,
}
UNKNOWN_REGION_MEMBER = {
    "region_key": UNKNOWN_KEY,
    "region_code": UNKNOWN_CODE,
    "region_name": UNKNOWN_LABEL,
    "division": UNKNOWN_LABEL,
}


def clean_stores(registry: DataFrame) -> DataFrame:
    """Clean the store registry: add a match key and size band, parse numbers and fill blank text with defaults."""
    attributes, size_band = _store_columns()
    return (
        with_match_key(registry, "store_name")
        .withColumns(attributes)
        .withColumn("store_size", size_band)
    )


@cache
def _store_columns() -> tuple[dict[str, Column], Column]:
    attributes = {
        "match_key": when(col("match_key") != "", col("match_key")),
        "population": parse_grouped_count("population"),
        "sales_area": parse_grouped_count("sales_area"),
        **{
            name: trim_or_default(name, default)
            for name, default in _STORE_DEFAULTS.items()
        },
    }
    return attributes, label_by_range(col("sales_area"), SIZE_BANDS)


def build_category_attributes(orders: DataFrame) -> DataFrame:
    """Return one row per `category_spelling` with its category and group. Rules run once per distinct spelling."""
    return (
        distinct_normalized_values(orders, "category_raw", "category_spelling")
        .withColumn("category", classify(col("category_spelling"), CATEGORY_RULES))
        .withColumn(
            "category_group", label_by_membership(col("category"), CATEGORY_GROUPS)
        )
        .withColumn("is_unknown", lit(False))
    )


def build_region_attributes(store_regions: DataFrame) -> DataFrame:
    """Deduplicate to one row per region, resolving conflicts by taking each attribute's maximum value."""

    def max_text(name: str) -> Column:
        max_struct = F.max(
            struct(normalize_code(name), trim_to_null(name).alias("text"))
        )
        return coalesce(max_struct["text"], lit(UNKNOWN_LABEL)).alias(name)

    return (
        store_regions.filter(~is_blank("region_code"))
        .groupBy(normalize_code("region_code").alias("region_code"))
        .agg(
            max_text("region_name"),
            max_text("division"),
            F.max(parse_grouped_count("households")).alias("households"),
        )
    )


def filter_valid_mappings(store_regions: DataFrame) -> DataFrame:
    """Return the store-region mappings that have non-blank store and region codes."""
    return store_regions.filter(~is_blank("store_code") & ~is_blank("region_code"))


def build_bridge_weights(store_regions: DataFrame) -> DataFrame:
    """Return one row per store code and region code, with the pair's maximum parseable weight."""
    return (
        filter_valid_mappings(store_regions)
        .groupBy(
            normalize_code("store_code").alias("store_code"),
            normalize_code("region_code").alias("region_code"),
        )
        .agg(
            F.max(parse_fraction("weight")).alias("weight"),
            count("*").alias("source_rows"),
        )
    )


def exclude_unknown_member(dimension: StoredTable) -> DataFrame:
    """Read a stored dimension without its unknown member, which must never match a source value."""
    return dimension.read().filter(
        f"{get_key_column(dimension.layout)} != {UNKNOWN_KEY}"
    )


def load_calendar(warehouse: Warehouse, period: Period) -> None:
    dates = calendar(warehouse.spark, period.first_day, period.as_of)
    warehouse.dim_date.replace(with_unknown_member(dates, UNKNOWN_DATE_MEMBER))


def _replace_dimension(
    dimension: StoredTable, members: DataFrame, dependent_table: StoredTable
) -> None:
    dependent_table.mark_stale()
    dimension.replace(members)


def load_stores(staging: Staging, warehouse: Warehouse) -> None:
    stores = clean_stores(number_rows(staging.stores, ["store_code"], "store_key"))
    _replace_dimension(
        warehouse.dim_store,
        with_unknown_member(stores, UNKNOWN_STORE_MEMBER),
        warehouse.fact,
    )


def load_categories(staging: Staging, warehouse: Warehouse) -> None:
    categories = number_rows(
        build_category_attributes(staging.orders), ["category_spelling"], "category_key"
    )
    _replace_dimension(
        warehouse.dim_category,
        with_unknown_member(categories, UNKNOWN_CATEGORY_MEMBER),
        warehouse.fact,
    )


def load_regions(staging: Staging, warehouse: Warehouse) -> None:
    regions = number_rows(
        build_region_attributes(staging.store_regions), ["region_code"], "region_key"
    )
    _replace_dimension(
        warehouse.dim_region,
        with_unknown_member(regions, UNKNOWN_REGION_MEMBER),
        warehouse.bridge,
    )


def load_regions_and_bridge(staging: Staging, warehouse: Warehouse) -> None:
    """Load the region dimension, then the bridge table that references its keys."""
    load_regions(staging, warehouse)
    region_keys = exclude_unknown_member(warehouse.dim_region).select(
        "region_code", "region_key"
    )
    warehouse.bridge.replace(
        lookup_join(
            build_bridge_weights(staging.store_regions), region_keys, "region_code"
        )
    )


def load_derived_dimensions(staging: Staging, warehouse: Warehouse) -> None:
    """Load the tables derived from values in the extracts: categories, regions and the bridge."""
    loaders = (load_categories, load_regions_and_bridge)
    run_concurrently(
        staging.spark, [partial(loader, staging, warehouse) for loader in loaders]
    )


def unpivot_date_roles(orders: DataFrame, id_columns: list[str]) -> DataFrame:
    """Unpivot to one row per order and `date_role` ('order' or 'delivery'), with that role's `date_key`."""
    role_columns = [
        col("order_date_key").alias("order"),
        col("delivery_date_key").alias("delivery"),
    ]
    return orders.unpivot(id_columns, role_columns, "date_role", "date_key")


def with_daily_order_counts(
    dates: DataFrame, orders: DataFrame, weight: Column | int = 1
) -> DataFrame:
    """Add the number of orders placed and delivered on each day to the calendar rows.

    Each row of `orders` counts as `weight` orders, which allows pre-aggregated input.
    """
    daily_counts = (
        unpivot_date_roles(orders.withColumn("row_count", lit(weight)), ["row_count"])
        .groupBy("date_key")
        .agg(
            weighted_count_if(col("date_role") == "order").alias("orders_placed"),
            weighted_count_if(col("date_role") == "delivery").alias("orders_delivered"),
        )
    )
    return dates.join(daily_counts, "date_key", "left").fillna(
        0, ["orders_placed", "orders_delivered"]
    )


def dim_date_load(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    period: Period = DEFAULT_PERIOD,
) -> DataFrame:
    """Load the date dimension and return it with the number of orders placed and delivered on each day."""
    orders = Staging(spark, source).orders
    warehouse = Warehouse(spark, target)
    load_calendar(warehouse, period)
    return with_daily_order_counts(warehouse.dim_date.read(), clean_orders(orders))


def dim_store_load(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Load the store dimension from the registry and return it. An existing fact table must then be reloaded."""
    warehouse = Warehouse(spark, target)
    load_stores(Staging(spark, source), warehouse)
    return warehouse.dim_store.read()


def dim_category_load(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Load and return the category dimension (one row per spelling). An existing fact table must then be reloaded."""
    warehouse = Warehouse(spark, target)
    load_categories(Staging(spark, source), warehouse)
    return warehouse.dim_category.read()


def dim_region_load(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Load and return the regions, deduplicated from the spreadsheet. An existing bridge must then be reloaded."""
    warehouse = Warehouse(spark, target)
    load_regions(Staging(spark, source), warehouse)
    return warehouse.dim_region.read()


def bridge_store_region_load(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Load the region dimension and the weighted store-region bridge, and return the bridge."""
    warehouse = Warehouse(spark, target)
    load_regions_and_bridge(Staging(spark, source), warehouse)
    return warehouse.bridge.read()
