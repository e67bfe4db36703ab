"""Filters that avoid recomputing expensive columns or reduce the input to a join."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    call_function,
    col,
    explode,
    expr,
    lit,
    shiftright,
    when,
    xxhash64,
)

# Maximum Bloom filter size in 64-bit words, and the number of bits set per key (all in the same word).
_FILTER_WORDS, _BITS_PER_KEY = 1 << 20, 3


def filter_without_pushdown(rows: DataFrame, condition: Column) -> DataFrame:
    """Filter rows like `where`, but prevent predicate pushdown so computed columns are reused.

    Spark pushes a regular filter down to the scan, inlining the full expression for each column
    reference. For parsed or normalized text, this prunes nothing and repeats the parsing several times
    per row. The optimizer does not move generators, so this uses one that emits zero or one row.
    """
    return rows.select(
        "*", explode(when(condition, array(lit(True)))).alias("_kept")
    ).drop("_kept")


def split_by_bloom_filter(
    rows: DataFrame, table: DataFrame, on: str
) -> tuple[DataFrame, DataFrame]:
    """Split `rows` into possible matches in `table` and definite non-matches, without shuffling them.

    The join keys are broadcast as a Bloom filter of bounded size. The false positive rate grows
    beyond roughly ten million keys, but there are no false negatives.
    """
    key_hash = xxhash64(col(on).try_cast(rows.schema[on].dataType))
    word_index = shiftright(key_hash, 32).bitwiseAND(_FILTER_WORDS - 1)
    bit_positions = (
        shiftright(key_hash, 6 * n).bitwiseAND(63).cast("int")
        for n in range(_BITS_PER_KEY)
    )
    bitmask = reduce(
        lambda a, b: a.bitwiseOR(b),
        (call_function("shiftleft", expr("1L"), pos) for pos in bit_positions),
    )
    bloom_filter = broadcast(
        table.groupBy(word_index.alias("_word")).agg(bit_or(bitmask).alias("_bits"))
    )
    might_match = (word_index == col("_word")) & (
        bitmask.bitwiseAND(col("_bits")) == bitmask
    )
    return rows.join(bloom_filter, might_match, "semi"), rows.join(
        bloom_filter, might_match, "anti"
    )
