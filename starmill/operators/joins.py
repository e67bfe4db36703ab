"""Skew-tolerant joins between a large table and its dimensions."""

from collections.abc import Mapping, Sequence
from math import ceil

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    lit,
    octet_length,
    sequence,
    spark_partition_id,
    xxhash64,
)

from starmill.operators.filters import split_by_bloom_filter, filter_without_pushdown
from starmill.sources.scratch import materialize
from starmill.sources.sizes import fits_broadcast

# Fraction of rows sampled to detect hot keys. It affects only partitioning, never the join result.
_SAMPLE_FRACTION = 0.02

# Maximum count and byte length of the most frequent text keys, which are broadcast regardless of table size.
_COMMON_SPELLINGS, _COMMON_BYTES = 10_000, 200


def join_aggregated(
    totals: DataFrame, table: DataFrame, on: str | list[str], how: str = "left"
) -> DataFrame:
    """Join aggregated rows, which are no longer skewed, to `table`, broadcasting it if it is small enough."""
    return totals.join(broadcast(table) if fits_broadcast(table) else table, on, how)


def lookup_join(
    rows: DataFrame,
    table: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    like: DataFrame | None = None,
) -> DataFrame:
    """Join `rows` to a lookup `table` with few rows per key. `how` is left, inner, semi or anti.

    A small table is broadcast. Otherwise both sides are shuffled, and each hot key is salted
    in proportion to its share of the rows. If `like` is given, it is sampled for hot keys instead
    of `rows`; it should have the same keys and be cheaper to compute.
    """
    keys = [on] if isinstance(on, str) else list(on)
    if fits_broadcast(table):
        return rows.join(broadcast(table), keys, how)
    hot_keys = _hot_keys(rows if like is None else like, keys)
    if hot_keys is None:
        return rows.join(table, keys, how)

    def add_salt_counts(df: DataFrame) -> DataFrame:
        # Cast first: equal numbers of different types match in a join but hash differently.
        key_hash = xxhash64(
            *(col(key).try_cast(rows.schema[key].dataType) for key in keys)
        )
        return df.join(broadcast(hot_keys), key_hash == col("_key_hash"), "left")

    # Salting by partition ID also spreads identical rows and, unlike rand(), is stable across task retries.
    num_salts = coalesce("_salts", lit(1))
    salt = spark_partition_id() % num_salts
    exploded_salts = explode(sequence(lit(0), num_salts - 1))
    salted = add_salt_counts(rows).select(*rows.columns, salt.alias("_salt"))
    replicated = add_salt_counts(table).select(
        *table.columns, exploded_salts.alias("_salt")
    )
    return salted.join(replicated, [*keys, "_salt"], how).drop("_salt")


def sparse_lookup_join(
    rows: DataFrame, table: DataFrame, on: str, how: str = "left", costly: bool = False
) -> DataFrame:
    """Run a `lookup_join` optimized for a low match rate. Only rows that pass a Bloom filter are shuffled.

    Both sides may be read more than once, so they should be cheap to compute. Set `costly` if `rows` is expensive:
    candidates are then materialized for hot key detection and the join, so an inner or semi join reads `rows` once.
    """
    if fits_broadcast(table):
        return lookup_join(rows, table, on, how)
    candidates, unmatched = split_by_bloom_filter(rows, table, on)
    joined = lookup_join(
        materialize(candidates) if costly else candidates, table, on, how
    )
    return (
        joined
        if how in ("inner", "semi")
        else joined.unionByName(unmatched, allowMissingColumns=True)
    )


def text_lookup_join(rows: DataFrame, table: DataFrame, on: str) -> DataFrame:
    """Run a left `lookup_join` on a free-text key with a few frequent values and a long tail of rare ones.

    Lookup entries for the frequent values are broadcast, so only the long-tail rows are shuffled.
    """
    if fits_broadcast(table):
        return lookup_join(rows, table, on)
    counts = rows.sample(fraction=_SAMPLE_FRACTION, seed=0).groupBy(on).count()
    frequent_keys = (
        counts.filter(octet_length(on) <= _COMMON_BYTES)
        .orderBy(desc("count"), on)
        .limit(_COMMON_SPELLINGS)
    )
    frequent_lookup = broadcast(
        materialize(table.join(broadcast(frequent_keys), on, "semi"))
    )
    # With an inner join, Spark would push a null filter down to the scan and evaluate the key expression again.
    flagged = rows.join(frequent_lookup.withColumn("_common", lit(True)), on, "left")
    long_tail = lookup_join(
        rows.join(frequent_lookup, on, "anti"), table, on, like=rows
    )
    return (
        filter_without_pushdown(flagged, col("_common"))
        .drop("_common")
        .unionByName(long_tail)
    )


def _hot_keys(rows: DataFrame, keys: list[str]) -> DataFrame | None:
    """Return the hash and salt count of each key with more rows than an average shuffle partition, or None.

    There are always fewer hot keys than shuffle partitions.
    """
    spark = rows.sparkSession
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    top_key_counts = (
        rows.sample(fraction=_SAMPLE_FRACTION, seed=0)
        .select(xxhash64(*keys).alias("key_hash"))
        .rollup("key_hash")
        .count()
        .orderBy(desc("count"))
        .take(num_partitions + 1)
    )
    counts = dict(top_key_counts)
    total = counts.pop(None, 0)
    salt_counts = {
        key: ceil(2 * count * num_partitions / total)
        for key, count in counts.items()
        if count * num_partitions > total
    }
    if not salt_counts:
        return None
    return spark.createDataFrame(
        pa.table({"_key_hash": list(salt_counts), "_salts": list(salt_counts.values())})
    )


def lookup_dimension_key(
    rows: DataFrame, dimension: DataFrame, on: str, defaults: Mapping[str, int | str]
) -> DataFrame:
    """Add the dimension columns named in `defaults`, using the default values for unmatched rows."""
    joined = lookup_join(rows, dimension.select(on, *defaults), on)
    return joined.withColumns(
        {name: coalesce(name, lit(value)) for name, value in defaults.items()}
    )


def alias_dimension(dimension: DataFrame, aliases: Mapping[str, str]) -> DataFrame:
    """Select and rename the given columns of a role-playing dimension."""
    return dimension.select(*aliases).toDF(*aliases.values())


def star_join(
    fact: DataFrame, dimensions: Mapping[str, DataFrame], how: str = "left"
) -> DataFrame:
    """Join the fact table to each dimension. `dimensions` maps join keys to dimension tables."""
    joined = fact
    for key, dimension in dimensions.items():
        joined = lookup_join(joined, dimension, key, how, like=fact)
    return joined


def find_orphans(
    rows: DataFrame, foreign_key: str, dimension: DataFrame, key: str
) -> DataFrame:
    """Return the rows whose foreign key is null or missing from the dimension."""
    return lookup_join(
        rows, alias_dimension(dimension, {key: foreign_key}), foreign_key, "anti"
    )
