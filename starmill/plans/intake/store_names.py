"""Store resolution from manually entered names, and maintenance reports for the alias table.

The store code entered on an order is often blank or wrong, so loads match on the name.
"""

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnull,
    lit,
    nullif,
    struct,
    when,
)

from starmill.functions.labels import first_matching_label
from starmill.functions.text import clean_name, normalize_code, fold, is_blank
from starmill.operators.filters import filter_without_pushdown
from starmill.operators.graph import resolve_pointer_chains
from starmill.operators.joins import join_aggregated, lookup_join, sparse_lookup_join
from starmill.operators.similarity import find_fuzzy_matches
from starmill.operators.summaries import Measures, roll_up, summarize
from starmill.operators.versions import first_per_key
from starmill.plans.intake.orders import clean_orders
from starmill.sources.scratch import materialize
from starmill.sources.staging import Staging
from starmill.vocabulary import STATE_SUFFIX, UNKNOWN_CODE

_MATCH_PRECEDENCE = ("alias", "name")


def with_match_key(
    df: DataFrame, name: str = "typed_name", key: str = "match_key"
) -> DataFrame:
    """Add the normalized store name as a join key. An empty key matches nothing."""
    cleaned, folded = _match_key_steps(name, key)
    return df.withColumn(key, cleaned).withColumn(key, folded)


@cache
def _match_key_steps(name: str, key: str) -> tuple[Column, Column]:
    return clean_name(name, STATE_SUFFIX), fold(key)


def _build_lookup_entries(
    names: DataFrame, matched_by: str, position: str, target: str
) -> DataFrame:
    """Return each `match_key` with an `entry` struct that holds its target key and sorts by precedence.

    If either name is empty, the entry is set to null instead of filtering out the row: a filter
    would be pushed down to the scan and normalize the names a second time.
    """
    fields = f"{_MATCH_PRECEDENCE.index(matched_by)} AS precedence, {position} AS position, '{matched_by}' AS matched_by"
    entry = f"IF(match_key != '' AND {target} != '', struct({fields}, {target} AS target_key), NULL)"
    return names.selectExpr("match_key", f"{entry} AS entry")


def _build_alias_entries(aliases: DataFrame) -> DataFrame:
    cleaned = with_match_key(
        with_match_key(aliases, "alias_name"), "store_name", "target_key"
    )
    return _build_lookup_entries(
        cleaned, "alias", position="alias_id", target="target_key"
    )


def _select_preferred_entries(entries: DataFrame) -> DataFrame:
    """Return the minimum non-null `entry` per `match_key`, flattened into columns."""
    return (
        entries.groupBy("match_key")
        .agg(F.min("entry").alias("entry"))
        .dropna()
        .select("match_key", "entry.*")
    )


def _deduplicate_stores_by_name(stores: DataFrame) -> DataFrame:
    """Keep the lowest store code per name, since a reopened store has the same name under a new code."""
    other_columns = [
        name for name in stores.columns if name not in ("match_key", "store_code")
    ]
    return _select_preferred_entries(
        stores.select("match_key", struct("store_code", *other_columns).alias("entry"))
    )


def get_registry_match_keys(staging: Staging) -> DataFrame:
    """Return each registered store's code and `match_key`."""
    return with_match_key(staging.stores, "store_name").select(
        "store_code", "match_key"
    )


def build_store_lookup(stores: DataFrame, aliases: DataFrame) -> DataFrame:
    """Build a lookup table with one row per resolvable `match_key`: the store's columns and `matched_by`.

    Aliases and registered names are combined here, so that orders need one join rather than two.
    A name's earliest alias entry is applied, for one hop only. It overrides a registered name even
    if its target matches no store.
    """
    stores = stores.fillna({"match_key": ""})
    entries = _build_alias_entries(aliases).unionByName(
        _build_lookup_entries(stores, "name", position="0L", target="match_key")
    )
    names = _select_preferred_entries(entries).select(
        "match_key", "matched_by", "target_key"
    )
    targets = _deduplicate_stores_by_name(stores).withColumnRenamed(
        "match_key", "target_key"
    )
    return lookup_join(names, targets, "target_key", "inner").drop("target_key")


def build_staged_store_lookup(staging: Staging) -> DataFrame:
    """Build the store code lookup table directly from the staged registry."""
    return build_store_lookup(get_registry_match_keys(staging), staging.aliases)


def resolve_stores(orders: DataFrame, store_lookup: DataFrame) -> DataFrame:
    """Add the store lookup's columns to each cleaned order; they are null for unmatched names."""
    return lookup_join(with_match_key(orders), store_lookup, "match_key")


def flag_unknown_stores(staged_orders: DataFrame, store_lookup: DataFrame) -> DataFrame:
    """Add an `unknown_store` flag to staged orders, true if the store name is not in the lookup.

    Each distinct spelling is resolved once, and orders are then joined to the unmatched ones only.
    This avoids shuffling the many orders of known stores, however large the lookup is.
    """
    orders = staged_orders.withColumn("_spelling", coalesce("store_name", lit("")))
    spellings = with_match_key(orders.select("_spelling").distinct(), "_spelling")
    unmatched = join_aggregated(spellings, store_lookup, "match_key").filter(
        isnull("store_code")
    )
    flags = materialize(unmatched.select("_spelling", lit(True).alias("unknown_store")))
    return (
        sparse_lookup_join(orders, flags, "_spelling")
        .fillna({"unknown_store": False})
        .drop("_spelling")
    )


def aggregate_by_raw_store_name(
    orders: DataFrame,
    store_lookup: DataFrame,
    group_by: Sequence[str],
    measures: Measures,
) -> DataFrame:
    """Aggregate additive measures by raw store name and `group_by`, then join the lookup for later roll-up.

    Pre-aggregating means each spelling is normalized and joined once, and a store with most of
    the orders does not skew the join.
    """
    return join_aggregated(
        with_match_key(summarize(orders, ["typed_name", *group_by], measures)),
        store_lookup,
        "match_key",
    )


def _count_orders(staging: Staging, *group_by: str) -> DataFrame:
    orders = clean_orders(staging.orders)
    return aggregate_by_raw_store_name(
        orders,
        build_staged_store_lookup(staging),
        group_by,
        {"order_count": count("*")},
    )


def store_name_resolve(spark: SparkSession, source: str) -> DataFrame:
    """Resolve each order's store by name, and report whether an alias was needed."""
    staging = Staging(spark, source)
    return resolve_stores(
        clean_orders(staging.orders), build_staged_store_lookup(staging)
    ).select(
        "order_no",
        nullif("match_key", lit("")).alias("match_key"),
        coalesce("store_code", lit(UNKNOWN_CODE)).alias("store_code"),
        coalesce("matched_by", lit("none")).alias("matched_by"),
    )


def store_code_conflicts(spark: SparkSession, source: str) -> DataFrame:
    """Count the orders whose entered store code does not match the store resolved by name.

    `verdict` is 'unregistered' if no store has the code, 'recoverable' if the code could be a
    fallback for an unresolved name, and 'conflict' if code and name point to different stores.
    """
    staging = Staging(spark, source)
    code_counts = _count_orders(staging, "typed_code").filter(~is_blank("typed_code"))
    code_counts = roll_up(
        code_counts,
        [normalize_code("typed_code").alias("typed_code"), "store_code"],
        ["order_count"],
    )
    mismatches = filter_without_pushdown(
        code_counts,
        isnull("store_code") | (col("typed_code") != normalize_code("store_code")),
    )
    registered = staging.stores.select(
        normalize_code("store_code").alias("typed_code"), lit(True).alias("registered")
    )
    verdict_rules = [
        (isnull("registered"), "unregistered"),
        (isnull("store_code"), "recoverable"),
    ]
    return join_aggregated(mismatches, registered.distinct(), "typed_code").select(
        "typed_code",
        coalesce("store_code", lit(UNKNOWN_CODE)).alias("resolved_code"),
        first_matching_label(verdict_rules, "conflict").alias("verdict"),
        "order_count",
    )


def store_alias_suggest(
    spark: SparkSession, source: str, max_distance: int = 2
) -> DataFrame:
    """Suggest the closest registered store, within `max_distance` edits, for each unresolved name.

    `tied_stores` above 1 means that several stores are equally close and manual review is needed.
    """
    staging = Staging(spark, source)
    unmatched_counts = _count_orders(staging).filter(isnull("store_code"))
    unresolved = materialize(
        roll_up(unmatched_counts, ["match_key"], ["order_count"])
    ).filter("match_key != ''")
    registered_names = materialize(
        get_registry_match_keys(staging)
        .groupBy(col("match_key").alias("entry"))
        .agg(F.min("store_code").alias("store_code"), count("*").alias("stores"))
    ).filter("entry != ''")
    matches = find_fuzzy_matches(
        unresolved.select(col("match_key").alias("probe")),
        registered_names.select("entry"),
        max_distance,
    )
    by_distance = (
        lookup_join(materialize(matches), registered_names, "entry")
        .groupBy(
            col("probe").alias("match_key"), col("distance").alias("edit_distance")
        )
        .agg(
            F.min("store_code").alias("store_code"),
            F.sum("stores").alias("tied_stores"),
        )
    )
    nearest = first_per_key(by_distance, ["match_key"], ["edit_distance"])
    return (
        unresolved.join(nearest, "match_key", "left")
        .select(
            "match_key", "order_count", "store_code", "edit_distance", "tied_stores"
        )
        .fillna({"tied_stores": 0})
    )


def alias_chain_resolve(spark: SparkSession, source: str) -> DataFrame:
    """Resolve each alias transitively and report its status: 'store', 'dangling' or 'loop'.

    Loads apply an alias only once, so every chain with more than one hop needs to be flattened.
    """
    staging = Staging(spark, source)
    chains = resolve_pointer_chains(
        _select_preferred_entries(_build_alias_entries(staging.aliases)),
        "match_key",
        "target_key",
    )
    stores = _deduplicate_stores_by_name(
        get_registry_match_keys(staging)
    ).withColumnRenamed("match_key", "final")
    status = (
        when(isnull("final"), "loop")
        .when(isnull("store_code"), "dangling")
        .otherwise("store")
    )
    return lookup_join(chains, stores, "final").select(
        col("match_key").alias("alias_key"),
        col("final").alias("final_key"),
        col("hops").cast("int"),
        status.alias("status"),
        "store_code",
    )
