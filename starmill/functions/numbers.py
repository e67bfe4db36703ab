"""Numeric string parsers. Input that does not match the expected format yields null, never zero."""

from pyspark.sql import Column
from pyspark.sql.functions import isnotnull, lit, regexp_substr, replace, trim, when

from starmill.functions.text import is_missing

_INTEGER_PATTERN = r"^-?\d{1,9}\z"
_UNSIGNED_INTEGER_PATTERN = r"^\d{1,9}\z"
_DECIMAL_PATTERN = r"^-?\d++(\.\d++)?\z"
_UNSIGNED_DECIMAL_PATTERN = r"^\d++(\.\d++)?\z"
_GROUPED_INTEGER_PATTERN = r"^-?[1-9]\d{0,2}(?:\.\d{3})++\z"


def _cast_if_matches(text: Column, pattern: str, data_type: str) -> Column:
    """Cast only values matching `pattern`, since a plain cast also accepts exponents, plus signs, tabs, etc."""
    return regexp_substr(text, lit(pattern)).try_cast(data_type)


def parse_count(text: Column | str) -> Column:
    """Parse an integer of up to nine digits with an optional minus sign."""
    return _cast_if_matches(trim(text), _INTEGER_PATTERN, "int")


def parse_grouped_count(text: Column | str, separator: str = ".") -> Column:
    """Parse an unsigned integer of up to nine digits with optional thousands separators, e.g. "52.607" as 52607."""
    return _cast_if_matches(
        replace(trim(text), lit(separator)), _UNSIGNED_INTEGER_PATTERN, "int"
    )


def parse_fraction(text: Column | str, precision: int = 6, scale: int = 4) -> Column:
    """Parse an unsigned number with an optional decimal point. The value is rounded half up and never rescaled."""
    return _cast_if_matches(
        trim(text), _UNSIGNED_DECIMAL_PATTERN, f"decimal({precision},{scale})"
    )


def strip_currency(text: Column | str, currency_symbol: str) -> Column:
    """Remove currency symbols and spaces from an amount string."""
    return replace(replace(text, lit(currency_symbol)), lit(" "))


def parse_money(
    text: Column | str, currency_symbol: str, *, grouped_wholes: bool = True
) -> Column:
    """Parse an amount such as "R$ 2.310,75", "2310,75" or "2310.75" as decimal(15,2).

    A comma is always the decimal separator. Without one, "2.310" is ambiguous: it parses as 2310 by
    default and as 2.31 when `grouped_wholes` is False.
    """
    amount = strip_currency(text, currency_symbol)
    dot_is_thousands = amount.contains(",")
    if grouped_wholes:
        dot_is_thousands |= amount.rlike(_GROUPED_INTEGER_PATTERN)
    normalized = replace(replace(amount, lit(".")), lit(","), lit("."))
    return _cast_if_matches(
        when(dot_is_thousands, normalized).otherwise(amount),
        _DECIMAL_PATTERN,
        "decimal(15,2)",
    )


def parse_status(text: Column | str, parsed_value: Column | str) -> Column:
    """Return 'ok' if `parsed_value` is not null, 'missing' if `text` is a missing value, otherwise 'unreadable'."""
    return (
        when(isnotnull(parsed_value), "ok")
        .when(is_missing(text), "missing")
        .otherwise("unreadable")
    )
