"""Parsing and cleaning of staged orders, shared by batch loads, merges and streaming jobs."""

from functools import cache
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, datediff, greatest, isnotnull

from starmill.functions.dates import (
    add_time_of_day,
    date_key,
    month_label,
    parse_date_from_12h_timestamp,
    parse_iso_day,
)
from starmill.functions.labels import (
    classify,
    first_matching_label,
    label_by_membership,
)
from starmill.functions.numbers import parse_count, parse_money
from starmill.functions.text import normalize_code, fold
from starmill.vocabulary import (
    CATEGORY_RULES,
    CHANNEL_RULES,
    CURRENCY_SIGN,
    FLAG_SPELLINGS,
    LAGS,
    LOGISTICS_DATES,
    MILESTONES,
    PROGRESS,
)


def clean_orders(staged_orders: DataFrame) -> DataFrame:
    """Parse timestamps, dates and numbers in staged orders, and derive labels, date keys and lead times.

    No rows are dropped: unparseable values become null, or the unknown key or label. The raw store
    name and code are kept as `typed_name` and `typed_code`, and other columns pass through.
    Spark prunes any columns that are not used downstream.
    """
    orders = staged_orders.withColumnsRenamed(
        {"store_name": "typed_name", "store_code": "typed_code"}
    )
    for columns in _cleaning_steps():
        orders = orders.withColumns(columns)
    return orders


def recompute_derived_columns(orders: DataFrame) -> DataFrame:
    """Recompute date keys, month, progress and lead times on cleaned orders, so upstream shuffles can omit them."""
    return orders.withColumns(_cleaning_steps()[-1])


@cache
def _cleaning_steps() -> list[dict[str, Column]]:
    """Return the cleaning projections in order. Expensive parsing is a separate step so it runs only once."""
    parsed_columns = {
        "ordered_on": parse_date_from_12h_timestamp(col("ordered_at")),
        "integrated_on": parse_date_from_12h_timestamp(col("integrated_at")),
        **{name: parse_iso_day(col(name)) for name in LOGISTICS_DATES},
        "item_count": parse_count("items_raw"),
        "net_value": parse_money("value_raw", CURRENCY_SIGN),
        "category_spelling": fold("category_raw"),
        "channel_spelling": fold("channel_raw"),
        "discount_spelling": normalize_code("discount_raw"),
    }
    standardized_columns = {
        "ordered_at": add_time_of_day(col("ordered_on"), col("ordered_at")),
        "integrated_at": add_time_of_day(col("integrated_on"), col("integrated_at")),
        "category": classify(col("category_spelling"), CATEGORY_RULES),
        "channel": classify(col("channel_spelling"), CHANNEL_RULES),
        "discounted": label_by_membership(col("discount_spelling"), FLAG_SPELLINGS),
    }
    milestone_pairs = [*pairwise(MILESTONES), (MILESTONES[0], MILESTONES[-1])]
    progress_rules = [
        (isnotnull(milestone), label)
        for milestone, label in zip(LOGISTICS_DATES, PROGRESS[1:])
    ]
    derived_columns = {
        "order_date_key": date_key("ordered_on"),
        "delivery_date_key": date_key("delivered_on"),
        "order_month": month_label(col("ordered_on")),
        "progress": first_matching_label(reversed(progress_rules), PROGRESS[0]),
        **{
            lag: datediff(end, start)
            for lag, (start, end) in zip(LAGS, milestone_pairs)
        },
    }
    return [
        _split_codegen_methods(parsed_columns),
        _split_codegen_methods(standardized_columns),
        derived_columns,
    ]


def _split_codegen_methods(columns: dict[str, Column]) -> dict[str, Column]:
    """Repeat each expression so subexpression elimination generates a separate method for it.

    Values are unchanged. Inlined together, the expressions exceed the JVM's 8,000-byte method limit
    for JIT compilation, and the fact load takes twice as long.
    """
    return {name: greatest(expr, expr) for name, expr in columns.items()}
