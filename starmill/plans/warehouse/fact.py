"""The order fact table: one row per staged order, with its dimension keys and lead times."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    isnull,
    lit,
    monotonically_increasing_id,
    when,
)

from starmill.concurrency import run_concurrently
from starmill.functions.text import fold
from starmill.operators import checks
from starmill.operators.joins import lookup_join, text_lookup_join
from starmill.operators.ordering import number_rows
from starmill.plans.intake.orders import clean_orders, recompute_derived_columns
from starmill.plans.intake.store_names import build_store_lookup, with_match_key
from starmill.plans.warehouse.dimensions import (
    exclude_unknown_member,
    load_categories,
    load_stores,
)
from starmill.plans.warehouse.schema import (
    DIM_CATEGORY,
    DIM_DATE,
    DIM_STORE,
    FACT_KEYS,
    FACT_ORDER,
    ORDER_FACTS,
    Warehouse,
    get_key_column,
)
from starmill.sources.sizes import fits_broadcast
from starmill.sources.staging import STG_ORDER, STG_STORE, STORE_ALIAS, Staging
from starmill.vocabulary import UNKNOWN_CODE, UNKNOWN_KEY, UNKNOWN_LABEL

# Maps each foreign key role in the fact table to the dimension it references.
_DIMENSIONS_BY_ROLE = {
    "store": DIM_STORE,
    "category": DIM_CATEGORY,
    "order_date": DIM_DATE,
    "delivery_date": DIM_DATE,
}


def keyed_directory(staging: Staging, warehouse: Warehouse) -> DataFrame:
    """Build the lookup from store names to the store dimension's surrogate keys and codes."""
    stores = exclude_unknown_member(warehouse.dim_store).select(
        "match_key", "store_code", "store_key"
    )
    return build_store_lookup(stores, staging.aliases)


def fact_rows(staged: DataFrame, staging: Staging, warehouse: Warehouse) -> DataFrame:
    """Clean staged orders and look up their keys in the stored dimensions. No rows are dropped or duplicated."""
    category_lookup = exclude_unknown_member(warehouse.dim_category).select(
        fold("category_raw").alias("category_spelling"), "category_key", "category"
    )
    orders = with_match_key(clean_orders(staged)).drop("category")
    classified = text_lookup_join(orders, category_lookup, "category_spelling")
    return (
        recompute_derived_columns(
            lookup_join(
                classified,
                keyed_directory(staging, warehouse),
                "match_key",
                like=orders,
            )
        )
        .withColumn("unresolved_name", when(isnull("store_key"), col("match_key")))
        .fillna(UNKNOWN_KEY, ["store_key", "category_key"])
        .fillna({"store_code": UNKNOWN_CODE, "category": UNKNOWN_LABEL})
    )


def generate_order_key(first_key: int) -> Column:
    """Generate unique, non-consecutive surrogate keys starting from `first_key`, without a shuffle.

    Assign them after the last shuffle before a write, because a retried task may generate different keys.
    """
    return monotonically_increasing_id() + first_key


def prepare_fact_rows(
    rows: DataFrame, first_key: int, by_month: bool = True
) -> DataFrame:
    """Prepare extract rows for writing: repartition if `by_month`, then add new keys and a null message version."""
    null_version = lit(None)
    return (FACT_ORDER.gather(rows) if by_month else rows).withColumns(
        {
            "order_key": generate_order_key(first_key),
            "extracted_at": null_version,
            "delta_id": null_version,
        }
    )


def count_fact_keys(
    warehouse: Warehouse, roles: Sequence[str] = tuple(_DIMENSIONS_BY_ROLE)
) -> DataFrame:
    """Return the fact table's `row_count` per foreign key value for each role, in the `count_keys` format."""
    return checks.count_keys(warehouse.fact.read(), [f"{role}_key" for role in roles])


def check_fact_keys(
    warehouse: Warehouse,
    roles: Sequence[str] = tuple(_DIMENSIONS_BY_ROLE),
    counts: DataFrame | None = None,
) -> DataFrame:
    """Check the fact table's referential integrity, returning one `orphan_<role>` result per role.

    Pass `counts` from `count_fact_keys` for the same roles to avoid rescanning the fact table.
    """

    def build_foreign_key(role: str) -> checks.ForeignKey:
        return checks.ForeignKey(
            f"{role}_key",
            warehouse.stored(_DIMENSIONS_BY_ROLE[role]).read(),
            get_key_column(_DIMENSIONS_BY_ROLE[role]),
        )

    if counts is None:
        counts = count_fact_keys(warehouse, roles)
    return checks.check_foreign_keys(
        counts, {f"orphan_{role}": build_foreign_key(role) for role in roles}
    )


def load_fact(staging: Staging, warehouse: Warehouse) -> None:
    """Overwrite the fact table. It is marked complete only if its row count matches staging.

    Orders are shuffled by month or, if the store lookup is too large to broadcast, by store
    name, but not by both. In the latter case, each task writes one file per month in its partition.
    """

    def validate_row_count(stored_fact: DataFrame) -> None:
        row_count_check = checks.row_count(
            "rows", checks.row_count_subquery(staging.orders)
        )
        checks.require(
            checks.run_checks(stored_fact, [row_count_check]),
            warehouse.fact.layout.name,
        )

    rows = fact_rows(staging.orders, staging, warehouse)
    can_broadcast_lookup = fits_broadcast(warehouse.dim_store.read(), staging.aliases)
    warehouse.fact.replace(
        prepare_fact_rows(rows, first_key=1, by_month=can_broadcast_lookup),
        validate_row_count,
    )


def _load_key_dimensions(staging: Staging, warehouse: Warehouse) -> None:
    staging.require(STG_ORDER, STG_STORE, STORE_ALIAS)
    # Mark the fact table stale up front so the two concurrent loads do not race to do it.
    warehouse.fact.mark_stale()
    run_concurrently(
        staging.spark,
        [
            partial(loader, staging, warehouse)
            for loader in (load_stores, load_categories)
        ],
    )


def load_fact_with_dimensions(staging: Staging, warehouse: Warehouse) -> None:
    _load_key_dimensions(staging, warehouse)
    load_fact(staging, warehouse)


def unwritten_fact(staging: Staging, warehouse: Warehouse) -> DataFrame:
    """Load the store and category dimensions, and return the fact rows without writing them."""
    _load_key_dimensions(staging, warehouse)
    return fact_rows(staging.orders, staging, warehouse)


def fact_order_load(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    orders: str | None = None,
) -> DataFrame:
    """Load the store and category dimensions, then load and return the order fact table."""
    warehouse = Warehouse(spark, target)
    load_fact_with_dimensions(Staging(spark, source, orders), warehouse)
    return warehouse.fact.read().select(*FACT_KEYS, *ORDER_FACTS)


def order_key_assign(spark: SparkSession, source: str) -> DataFrame:
    """Assign consecutive keys, starting from 1, to the distinct orders sorted by order number.

    Intended for systems that need gapless keys that are stable across rebuilds; the fact table's keys avoid the sort.
    """
    orders = (
        Staging(spark, source)
        .orders.groupBy("order_no")
        .agg(count("*").alias("staged_rows"))
    )
    return number_rows(orders, ["order_no"], "order_key").select(
        "order_no", "order_key", "staged_rows"
    )
