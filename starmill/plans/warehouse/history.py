"""SCD Type 2 history of store tier and size, which the store registry overwrites in place."""

from pyspark.sql import DataFrame, SparkSession

from starmill.functions.text import fold
from starmill.operators.versions import build_scd2_history, last_per_key
from starmill.plans.warehouse.dimensions import clean_stores
from starmill.plans.warehouse.schema import DIM_STORE_HISTORY, Warehouse
from starmill.sources.staging import Staging

_TRACKED_COLUMNS = ["tier", "store_size"]


def store_versions(extracts: DataFrame) -> DataFrame:
    """Return one row per validity interval in which a store's normalized tier and size were unchanged.

    Extracts with the same store and timestamp are deduplicated, keeping the last to arrive.
    """
    snapshots = clean_stores(extracts).withColumn("tier", fold("tier"))
    snapshots = snapshots.select(
        "store_code", "extracted_at", "extract_id", *_TRACKED_COLUMNS
    )
    deduplicated = last_per_key(
        snapshots, ["store_code", "extracted_at"], ["extract_id"]
    )
    return build_scd2_history(
        deduplicated, "store_code", "extracted_at", _TRACKED_COLUMNS
    )


def dim_store_history(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Rebuild and return each store's tier and size history from the registry's monthly snapshots."""
    table = Warehouse(spark, target).stored(DIM_STORE_HISTORY)
    table.replace(store_versions(Staging(spark, source).store_extracts))
    return table.read()
