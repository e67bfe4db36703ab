"""Allocation of amounts across a weighted many-to-many bridge table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    isnull,
    lit,
    signum,
)

from starmill.operators.joins import join_aggregated, lookup_join
from starmill.operators.ordering import number_rows
from starmill.sources.sizes import fits_broadcast

_INTEGER_DECIMAL_TYPE = "decimal(38,0)"


def allocate(
    totals: DataFrame, bridge: DataFrame, on: str, amount_col: str, output_col: str
) -> DataFrame:
    """Join totals to the bridge table and add the exact product of `amount_col` and `weight` as `output_col`.

    Totals have few rows per join key, so only the bridge side can be skewed.
    """
    joined = (
        join_aggregated(totals, bridge, on, "inner")
        if fits_broadcast(bridge)
        else lookup_join(bridge, totals, on, "inner")
    )
    return joined.withColumn(output_col, col(amount_col) * col("weight"))


def weight_sums(bridge: DataFrame, key: str) -> DataFrame:
    """Return `weight_sum` (treating nulls as 0), `link_count` and `null_weights` for each key."""
    return bridge.groupBy(key).agg(
        coalesce(F.sum("weight"), lit(0)).cast("decimal(16,4)").alias("weight_sum"),
        count("*").alias("link_count"),
        count_if(isnull("weight")).alias("null_weights"),
    )


def apportion(
    totals: DataFrame,
    bridge: DataFrame,
    on: str,
    group_cols: Sequence[str],
    recipient_col: str,
) -> DataFrame:
    """Allocate each group's `amount` in whole cents using the largest remainder method, preserving the total.

    The amount is split proportionally across the group's bridge rows with a positive weight.
    Ties on remainder are broken by `recipient_col` ascending. Only integer arithmetic is used.
    """
    weights = bridge.filter("weight > 0").select(
        on, recipient_col, (col("weight") * 10000).cast("int").alias("_units")
    )
    weight_totals = weights.groupBy(on).agg(F.sum("_units").alias("_all_units"))
    weighted_cents = (F.abs("amount") * 100).cast("decimal(27,0)") * col("_units")
    remainder = weighted_cents % col("_all_units")
    quotas = lookup_join(weights, totals.join(weight_totals, on), on, "inner").select(
        *group_cols,
        recipient_col,
        "_all_units",
        signum("amount").cast("int").alias("_sign"),
        ((weighted_cents - remainder) / col("_all_units"))
        .cast(_INTEGER_DECIMAL_TYPE)
        .alias("_cents"),
        remainder.alias("_remainder"),
    )
    ranked = number_rows(
        quotas, [*group_cols, desc("_remainder"), recipient_col], "_place"
    )
    unallocated_cents = F.sum("_remainder") / F.max("_all_units")
    cutoffs = ranked.groupBy(*group_cols).agg(
        (F.min("_place") + unallocated_cents.cast("bigint")).alias("_cutoff")
    )
    cents = col("_cents") + (col("_place") < col("_cutoff")).cast("int")
    return lookup_join(ranked, cutoffs, group_cols).select(
        *group_cols,
        recipient_col,
        (col("_sign") * cents / 100).cast("decimal(25,2)").alias("amount"),
    )
