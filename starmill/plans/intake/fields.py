"""Row-level views of parsed order fields, for validating a new extract against the parsing rules."""

from pyspark.sql import DataFrame, SparkSession

from starmill.functions import numbers
from starmill.plans.intake.orders import clean_orders
from starmill.sources.staging import Staging
from starmill.vocabulary import CURRENCY_SIGN, LAGS, LOGISTICS_DATES


def _load_cleaned_orders(spark: SparkSession, source: str) -> DataFrame:
    return clean_orders(Staging(spark, source).orders)


def parse_order_times(spark: SparkSession, source: str) -> DataFrame:
    """Parse the month-first, 12-hour order and integration timestamps, and derive the order date key."""
    return _load_cleaned_orders(spark, source).select(
        "order_no", "ordered_at", "integrated_at", "order_date_key"
    )


def milestone_lags(spark: SparkSession, source: str) -> DataFrame:
    """Parse the logistics dates and compute lead times in calendar days; null if either date is missing."""
    return _load_cleaned_orders(spark, source).select(
        "order_no", *LOGISTICS_DATES, *LAGS, "delivery_date_key"
    )


def parse_money(spark: SparkSession, source: str) -> DataFrame:
    """Parse mixed-format order amounts, distinguishing missing from unparseable values.

    `net_value_dot_decimal` shows the amount if values like "2.310" were parsed as 2.31.
    """
    return _load_cleaned_orders(spark, source).select(
        "order_no",
        "value_raw",
        numbers.parse_status(
            numbers.strip_currency("value_raw", CURRENCY_SIGN), "net_value"
        ).alias("status"),
        "net_value",
        numbers.parse_money("value_raw", CURRENCY_SIGN, grouped_wholes=False).alias(
            "net_value_dot_decimal"
        ),
    )


def parse_quantities(spark: SparkSession, source: str) -> DataFrame:
    """Parse item counts, distinguishing missing from unparseable values. Neither defaults to zero."""
    status = numbers.parse_status("items_raw", "item_count")
    return _load_cleaned_orders(spark, source).select(
        "order_no", "items_raw", status.alias("status"), "item_count"
    )


def normalize_discount_flags(spark: SparkSession, source: str) -> DataFrame:
    """Normalize raw discount flags to yes, no or unknown."""
    return _load_cleaned_orders(spark, source).select(
        "order_no", "discount_raw", "discounted"
    )


def classify_channels(spark: SparkSession, source: str) -> DataFrame:
    """Classify each order's free-text sales channel using the first matching rule."""
    return _load_cleaned_orders(spark, source).select(
        "order_no", "channel_raw", "channel"
    )


def classify_categories(spark: SparkSession, source: str) -> DataFrame:
    """Classify each order's free-text product category using the first matching rule."""
    return _load_cleaned_orders(spark, source).select(
        "order_no", "category_raw", "category"
    )
