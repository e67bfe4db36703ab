"""Data quality checks. All checks on a table are evaluated in a single pass."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from functools import reduce
from operator import eq, gt, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    get,
    grouping,
    inline,
    isnull,
    least,
    lit,
    struct,
    when,
)

from starmill.functions.labels import first_matching_label
from starmill.operators.joins import join_aggregated
from starmill.operators.summaries import union_all
from starmill.vocabulary import UNKNOWN_KEY


class DataQualityError(RuntimeError):
    """Raised when the data written by a load fails validation."""


@dataclass(frozen=True)
class Check:
    """An aggregate expression over a table and its expected value.

    `expected` is a number or a scalar subquery. If it is omitted, the check is informational only.
    """

    name: str
    actual: Column
    expected: Column | int | None = None
    holds: Callable[[Column, Column], Column] = eq


def run_checks(df: DataFrame, checks: Sequence[Check], **context: Column) -> DataFrame:
    """Return one row per check with `check_name`, `actual`, `expected`, `passed` and any `context` aggregates."""
    metrics = df.agg(
        array(*(check.actual.cast("bigint") for check in checks)).alias("_actual"),
        *(column.alias(name) for name, column in context.items()),
    ).withColumn(
        "_expected", array(*(lit(check.expected).cast("bigint") for check in checks))
    )

    def build_result(index: int, check: Check) -> Column:
        actual = get("_actual", index)
        expected = get("_expected", index)
        return struct(
            lit(check.name).alias("check_name"),
            actual.alias("actual"),
            expected.alias("expected"),
            check.holds(actual, expected).alias("passed"),
        )

    return metrics.select(
        inline(
            array(
                *(build_result(*indexed_check) for indexed_check in enumerate(checks))
            )
        ),
        *context,
    )


def require(results: DataFrame, subject: str) -> None:
    """Raise `DataQualityError` if any check in the `run_checks` results failed."""
    failures = [
        f"{row.check_name} is {row.actual}, expected {row.expected}"
        for row in results.collect()
        if row.passed is False
    ]
    if failures:
        raise DataQualityError(f"{subject}: {'; '.join(failures)}")


def row_count_subquery(df: DataFrame) -> Column:
    """Return the row count as a scalar subquery, for use as an expected value."""
    return df.agg(count("*")).scalar()


def any_null(columns: Sequence[str]) -> Column:
    return reduce(or_, map(isnull, columns))


def any_negative(columns: Sequence[str]) -> Column:
    return least(*columns, lit(0)) < 0


def row_count(name: str, expected: Column | int | None = None) -> Check:
    return Check(name, count("*"), expected)


def expect_no_rows(name: str, condition: Column) -> Check:
    """Expect no rows to match the condition."""
    return Check(name, count_if(condition), 0)


def expect_value_present(name: str, column: str, value: str) -> Check:
    """Expect the value to appear in the column at least once."""
    return Check(name, count_if(col(column) == value), 0, gt)


def unique(name: str, *key_cols: str) -> Check:
    """Expect the key to be unique, reporting the number of duplicate rows."""
    return Check(name, count("*") - count_distinct(*key_cols), 0)


def expect_distinct_count(name: str, column: str, expected: Column | int) -> Check:
    """Expect the column to have the given number of distinct values."""
    return Check(name, count_distinct(column), expected)


def expect_unknown_count(name: str, key: str, expected: int | None = None) -> Check:
    """Check the number of rows with the unknown member key: one in a dimension, any number in a fact table."""
    return Check(name, count_if(col(key) == UNKNOWN_KEY), expected)


def expect_dates_between(
    name: str, date_col: Column, start_date: date, end_date: date
) -> Check:
    """Expect all non-null dates to fall within the inclusive range."""
    return expect_no_rows(name, ~date_col.between(start_date, end_date))


@dataclass(frozen=True)
class ForeignKey:
    """A constraint that every value of a fact table's `column` exists in the `key` column of `dimension`."""

    column: str
    dimension: DataFrame
    key: str


def count_keys(fact: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute `row_count` for each value of each of the `columns` in a single pass.

    `key_column` identifies the column that each output row is grouped by. The other columns are null.
    """
    key_column = first_matching_label((grouping(name) == 0, name) for name in columns)
    grouped = fact.groupingSets([[name] for name in columns], *columns)
    return grouped.agg(key_column.alias("key_column"), count("*").alias("row_count"))


def weighted_count_if(condition: Column) -> Column:
    """Like `count_if`, but for pre-aggregated rows weighted by `row_count`."""
    return coalesce(F.sum(when(condition, col("row_count"))), lit(0))


def check_foreign_keys(
    key_counts: DataFrame, foreign_keys: Mapping[str, ForeignKey]
) -> DataFrame:
    """Check referential integrity, returning one result per named foreign key.

    `key_counts` comes from `count_keys`, so each key is joined only once and hot keys cause no skew.
    """
    fact_keys = key_counts.select(
        "key_column",
        coalesce(*(fk.column for fk in foreign_keys.values())).alias("key"),
        "row_count",
    )
    dimension_keys = union_all(
        fk.dimension.select(
            lit(fk.column).alias("key_column"), col(fk.key).alias("key")
        )
        for fk in foreign_keys.values()
    )
    orphan_checks = [
        Check(name, weighted_count_if(col("key_column") == fk.column), 0)
        for name, fk in foreign_keys.items()
    ]
    return run_checks(
        join_aggregated(fact_keys, dimension_keys, ["key_column", "key"], "anti"),
        orphan_checks,
    )


def profile_key(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return one row with `row_count`, `null_keys` and, for non-null keys, `repeated_keys` and `surplus_rows`."""
    row_count = col("count")
    has_null_key = any_null(key_cols)
    counts = (
        df.groupBy(*key_cols)
        .count()
        .agg(
            F.sum(row_count).alias("row_count"),
            F.sum(when(has_null_key, row_count)).alias("null_keys"),
            count_if(~has_null_key & (row_count > 1)).alias("repeated_keys"),
            F.sum(when(~has_null_key, row_count - 1)).alias("surplus_rows"),
        )
    )
    return counts.fillna(0)
