"""Warehouse table definitions and the build log that tracks completed stages.

dim_date (order day) ----+
dim_date (delivery day) -+- fact_order - dim_store - bridge_store_region - dim_region
dim_category ------------+
"""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from starmill.sources.location import Location
from starmill.sources.scratch import resolve_output_folder
from starmill.sources.tables import StoredTable, Table, IncompleteOutputError
from starmill.vocabulary import LAGS, MILESTONES

DIM_DATE = Table(
    "dim_date",
    {
        "date_key": "int",
        "calendar_date": "date",
        "year_no": "int",
        "month_no": "int",
        "day_no": "int",
        "year_month": "string",
        "month_name": "string",
        "quarter_no": "int",
        "weekday_name": "string",
        "is_weekend": "string",
    },
)

DIM_STORE = Table(
    "dim_store",
    {
        "store_key": "bigint",
        "store_code": "string",
        "match_key": "string",
        "store_name": "string",
        "city": "string",
        "state_code": "string",
        "macro_region": "string",
        "population": "int",
        "sales_area": "int",
        "store_size": "string",
        "tier": "string",
        "store_format": "string",
    },
)

DIM_CATEGORY = Table(
    "dim_category",
    {
        "category_key": "bigint",
        "category_raw": "string",
        "category": "string",
        "category_group": "string",
        "is_unknown": "boolean",
    },
)

DIM_REGION = Table(
    "dim_region",
    {
        "region_key": "bigint",
        "region_code": "string",
        "region_name": "string",
        "division": "string",
        "households": "int",
    },
)

BRIDGE_STORE_REGION = Table(
    "bridge_store_region",
    {
        "store_code": "string",
        "region_code": "string",
        "region_key": "bigint",
        "weight": "decimal(6,4)",
        "source_rows": "bigint",
    },
)

FACT_KEYS = {"order_key": "bigint", "store_key": "bigint", "category_key": "bigint"}
ORDER_FACTS = {
    "order_no": "string",
    "order_date_key": "int",
    "delivery_date_key": "int",
    "store_code": "string",
    "category": "string",
    "discounted": "string",
    "channel": "string",
    "ordered_at": "timestamp_ntz",
    "item_count": "int",
    "net_value": "decimal(15,2)",
    **dict.fromkeys(LAGS, "int"),
}
# Version columns for sorting an order's change feed messages, most significant first.
MESSAGE_VERSION = {"extracted_at": "timestamp_ntz", "delta_id": "bigint"}

FACT_ORDER = Table(
    "fact_order",
    {
        **FACT_KEYS,
        **ORDER_FACTS,
        **dict.fromkeys(MILESTONES, "date"),
        # Cleaned name of an unknown store, used to rekey the row once the store is registered.
        "unresolved_name": "string",
        # Null for rows loaded from an extract, which are treated as older than any message.
        **MESSAGE_VERSION,
        "order_month": "string",
    },
    partition_by="order_month",
    merge_key="order_no",
)

# Not part of the build because it is derived from the registry's monthly snapshots.
DIM_STORE_HISTORY = Table(
    "dim_store_history",
    {
        "store_code": "string",
        "version_no": "int",
        "tier": "string",
        "store_size": "string",
        "valid_from": "timestamp_ntz",
        "valid_to": "timestamp_ntz",
        "is_current": "boolean",
    },
)

# Tables loaded by each build stage, in build order.
STAGES = {
    "static": (DIM_DATE, DIM_STORE),
    "dimensions": (DIM_CATEGORY, DIM_REGION, BRIDGE_STORE_REGION),
    "fact": (FACT_ORDER,),
}
TABLES = tuple(table for tables in STAGES.values() for table in tables)


def get_key_column(dimension: Table) -> str:
    """Return the name of a dimension's key column, which is always its first column."""
    return next(iter(dimension.columns))


class BuildLog:
    """Log of build events, stored as empty `<run>.<event>` marker files to prevent partial writes."""

    _FRESH_START = "rebuild"
    _REFRESH_START, _REFRESH_END = "refresh", "refreshed"

    def __init__(self, folder: Location):
        self.folder = folder

    def start_run(self, resume: bool) -> int:
        """Start a run and return its number. Invalidates all completed stages unless `resume` is set."""
        return self._start("resume" if resume else self._FRESH_START)

    @contextmanager
    def refreshing(self) -> Iterator[None]:
        """Track a multi-table refresh. The warehouse is marked incomplete until a refresh block succeeds."""
        run_no = self._start(self._REFRESH_START)
        yield
        self.record(run_no, self._REFRESH_END)

    def record(self, run_no: int, event: str) -> None:
        (self.folder / f"{run_no:06d}.{event}").write_text()

    def finished_stages(self) -> dict[str, int]:
        """Map each completed stage of the current build to the run that completed it."""
        events = self._events()
        first_run = max(
            (run for run, event in events if event == self._FRESH_START), default=0
        )
        return {
            event: run for run, event in events if run >= first_run and event in STAGES
        }

    def require_built(self) -> None:
        """Raise if a build started but has not completed, since its tables would be inconsistent."""
        build_events = {event for _, event in self._events()} - {
            self._REFRESH_START,
            self._REFRESH_END,
        }
        if build_events and len(self.finished_stages()) < len(STAGES):
            raise IncompleteOutputError(
                f"the build recorded in {self.folder} has not finished; resume it first"
            )

    def require_settled(self) -> None:
        """Raise if a build or refresh started but has not completed."""
        self.require_built()
        last_run = {event: run for run, event in self._events()}
        last_consistent_run = max(
            last_run.get(event, 0) for event in (self._FRESH_START, self._REFRESH_END)
        )
        if last_run.get(self._REFRESH_START, 0) > last_consistent_run:
            raise IncompleteOutputError(
                f"the refresh recorded in {self.folder} has not finished; run it again"
            )

    def _start(self, event: str) -> int:
        run_no = max((run for run, _ in self._events()), default=0) + 1
        self.record(run_no, event)
        return run_no

    def _events(self) -> list[tuple[int, str]]:
        return [
            (int(run), event)
            for run, event in (name.split(".") for name in self.folder.names())
        ]


class Warehouse:
    """The star schema stored in `folder`, or in a new scratch folder if none is given."""

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.root = resolve_output_folder(spark, folder)
        self.log = BuildLog(self.root / "_build")
        self.dim_date = self.stored(DIM_DATE)
        self.dim_store = self.stored(DIM_STORE)
        self.dim_category = self.stored(DIM_CATEGORY)
        self.dim_region = self.stored(DIM_REGION)
        self.bridge = self.stored(BRIDGE_STORE_REGION)
        self.fact = self.stored(FACT_ORDER)

    def stored(self, table: Table) -> StoredTable:
        return StoredTable(self.root, table)

    def exists(self) -> bool:
        """Return whether a build or fact load has started at this location, even if it is incomplete."""
        return self.fact.folder.exists() or self.log.folder.exists()

    def recover(self) -> None:
        """Complete any interrupted rewrite of the store dimension or fact table."""
        self.dim_store.recover()
        self.fact.recover()

    def create_views(self) -> None:
        """Register the six tables as temporary views of the same name for ad hoc `spark.sql` queries."""
        self.log.require_settled()
        for table in TABLES:
            self.stored(table).read().createOrReplaceTempView(table.name)
