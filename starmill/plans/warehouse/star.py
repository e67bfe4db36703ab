"""Star schema interface for reports, backed by either staging tables or a built warehouse."""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from copy import copy
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull

from starmill.functions.text import normalize_code
from starmill.operators.dimensions import calendar, with_unknown_member
from starmill.operators.joins import join_aggregated, lookup_join
from starmill.operators.summaries import Measures, roll_up, summarize
from starmill.plans.intake.orders import clean_orders
from starmill.plans.intake.store_names import (
    resolve_stores,
    build_store_lookup,
    aggregate_by_raw_store_name,
    with_match_key,
)
from starmill.plans.warehouse import dimensions
from starmill.plans.warehouse.history import store_versions
from starmill.plans.warehouse.schema import DIM_STORE, DIM_STORE_HISTORY, Warehouse
from starmill.sources.scratch import materialize
from starmill.sources.staging import Staging
from starmill.vocabulary import Period


def service_links(stores: DataFrame, bridge: DataFrame) -> DataFrame:
    """Return the bridge rows for registered stores, using the registry's spelling of `store_code`."""
    store_codes = stores.select(
        "store_code", normalize_code("store_code").alias("bridge_code")
    )
    bridge_rows = bridge.withColumnRenamed("store_code", "bridge_code")
    return lookup_join(bridge_rows, store_codes, "bridge_code", "inner").select(
        "store_code", "region_code", "weight"
    )


class Star(ABC):
    """Cleaned orders and their dimensions.

    Orders with an unknown store have a null `store_code`, so they cannot be attributed to a
    registered store. Their other store attributes come from the unknown member.
    """

    orders: DataFrame
    stores: DataFrame
    store_versions: DataFrame
    regions: DataFrame
    bridge: DataFrame

    def orders_with(self, *store_columns: str) -> DataFrame:
        """Return all orders enriched with the given store columns."""
        return self._name_unknown_store(self._orders_with(store_columns), store_columns)

    def orders_joined(self, store_data: DataFrame, how: str) -> DataFrame:
        """Left- or inner-join the orders to `store_data`, which has a few rows per `store_code`.

        The orders' join key is added to `store_data` first, so the orders are joined only once.
        """
        orders, stores, join_key = self._store_references()
        return lookup_join(
            orders,
            materialize(lookup_join(stores, store_data, "store_code", "inner")),
            join_key,
            how,
        )

    def over(self, orders: DataFrame) -> "Star":
        """Return a copy whose orders are replaced by a derived DataFrame, such as only the open orders."""
        star = copy(self)
        star.orders = orders
        return star

    def totals(self, group_by: Sequence[str], measures: Measures) -> DataFrame:
        """Aggregate additive measures by any order and store columns, pre-aggregating before joins."""
        store_columns = [name for name in group_by if name in DIM_STORE.columns]
        if not store_columns:
            return summarize(self.orders, group_by, measures)
        order_columns = [name for name in group_by if name not in store_columns]
        partial_totals = self.partial_totals(store_columns, order_columns, measures)
        return roll_up(
            self._name_unknown_store(partial_totals, store_columns), group_by, measures
        )

    def store_totals(self, group_by: Sequence[str], measures: Measures) -> DataFrame:
        """Return `totals` grouped by registered store and the `group_by` columns."""
        return self.totals(["store_code", *group_by], measures).filter(
            isnotnull("store_code")
        )

    @cached_property
    def service_links(self) -> DataFrame:
        return service_links(self.stores, self.bridge)

    @abstractmethod
    def calendar(self, period: Period) -> DataFrame:
        """Return the date dimension with its unknown member, either stored or generated for `period`."""

    @abstractmethod
    def _store_references(self) -> tuple[DataFrame, DataFrame, str]:
        """Return the orders, a `store_code` lookup table and their join key."""

    @abstractmethod
    def _orders_with(self, store_columns: Sequence[str]) -> DataFrame:
        """Return the orders with the given store columns, which are null for the unknown store."""

    @abstractmethod
    def partial_totals(
        self, store_columns: Sequence[str], group_by: Sequence[str], measures: Measures
    ) -> DataFrame:
        """Return totals at the grain of store and `group_by` or finer, including the store columns."""

    @staticmethod
    def _name_unknown_store(df: DataFrame, store_columns: Sequence[str]) -> DataFrame:
        unknown = dimensions.UNKNOWN_STORE_MEMBER
        defaults = {
            name: unknown[name]
            for name in store_columns
            if name in unknown and name != "store_code"
        }
        return df.fillna(defaults) if defaults else df


class StagedStar(Star):
    """Star schema derived on demand from the staging tables, joined on natural keys."""

    def __init__(self, staging: Staging):
        self.staging = staging

    @cached_property
    def orders(self) -> DataFrame:
        return clean_orders(self.staging.orders)

    @cached_property
    def stores(self) -> DataFrame:
        return dimensions.clean_stores(self.staging.stores)

    @cached_property
    def store_versions(self) -> DataFrame:
        return store_versions(self.staging.store_extracts)

    @cached_property
    def regions(self) -> DataFrame:
        return dimensions.build_region_attributes(self.staging.store_regions)

    @cached_property
    def bridge(self) -> DataFrame:
        return dimensions.build_bridge_weights(self.staging.store_regions)

    def calendar(self, period: Period) -> DataFrame:
        dates = calendar(self.staging.spark, period.first_day, period.as_of)
        return with_unknown_member(dates, dimensions.UNKNOWN_DATE_MEMBER)

    def _directory(self, store_columns: Sequence[str]) -> DataFrame:
        columns = dict.fromkeys(["match_key", "store_code", *store_columns])
        return build_store_lookup(self.stores.select(*columns), self.staging.aliases)

    def _store_references(self) -> tuple[DataFrame, DataFrame, str]:
        return (
            with_match_key(self.orders),
            self._directory([]).drop("matched_by"),
            "match_key",
        )

    def _orders_with(self, store_columns: Sequence[str]) -> DataFrame:
        return resolve_stores(self.orders, self._directory(store_columns))

    def partial_totals(
        self, store_columns: Sequence[str], group_by: Sequence[str], measures: Measures
    ) -> DataFrame:
        return aggregate_by_raw_store_name(
            self.orders, self._directory(store_columns), group_by, measures
        )


class StoredStar(Star):
    """Star schema read from the warehouse tables, joined on surrogate keys."""

    def __init__(self, warehouse: Warehouse):
        warehouse.log.require_settled()
        self.warehouse = warehouse

    @cached_property
    def orders(self) -> DataFrame:
        return self.warehouse.fact.read().drop("store_code")

    @cached_property
    def stores(self) -> DataFrame:
        return dimensions.exclude_unknown_member(self.warehouse.dim_store)

    @cached_property
    def store_versions(self) -> DataFrame:
        return self.warehouse.stored(DIM_STORE_HISTORY).read()

    @cached_property
    def regions(self) -> DataFrame:
        return dimensions.exclude_unknown_member(self.warehouse.dim_region)

    @cached_property
    def bridge(self) -> DataFrame:
        return self.warehouse.bridge.read()

    def calendar(self, period: Period) -> DataFrame:
        return self.warehouse.dim_date.read()

    def _store_references(self) -> tuple[DataFrame, DataFrame, str]:
        return self.orders, self.stores.select("store_key", "store_code"), "store_key"

    def _orders_with(self, store_columns: Sequence[str]) -> DataFrame:
        return lookup_join(
            self.orders, self.stores.select("store_key", *store_columns), "store_key"
        )

    def partial_totals(
        self, store_columns: Sequence[str], group_by: Sequence[str], measures: Measures
    ) -> DataFrame:
        store_totals = summarize(self.orders, ["store_key", *group_by], measures)
        return join_aggregated(
            store_totals, self.stores.select("store_key", *store_columns), "store_key"
        )


def open_star(spark: SparkSession, source: str) -> Star:
    """Open the warehouse in `source` if it exists, otherwise derive the star schema from its staging tables."""
    warehouse = Warehouse(spark, source)
    return (
        StoredStar(warehouse)
        if warehouse.exists()
        else StagedStar(Staging(spark, source))
    )
