"""Decimal division that rounds the exact quotient once, half away from zero."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql.functions import lit, try_divide, try_mod

_GUARANTEED_DECIMALS = 6


def safe_divide(
    dividend: Column, divisor: Column, precision: int, scale: int
) -> Column:
    """Return `dividend / divisor` as decimal(precision, scale), or null if the divisor is 0 or null.

    Spark rounds a decimal quotient to six places, so rounding again can cause a double-rounding
    error: 0.1249996 would become 0.13. To avoid this, the exact quotient is first truncated to
    `scale + 1` places. Supports up to six decimal places in the dividend and two in the divisor.
    """
    if scale + 3 > _GUARANTEED_DECIMALS:
        raise ValueError("ratio is exact for at most three decimals")
    dividend = dividend.cast("decimal(38,6)")
    divisor = divisor.cast("decimal(33,2)")
    remainder = try_mod(dividend, divisor * lit(Decimal(10) ** -(scale + 1)))
    return try_divide(dividend - remainder, divisor).cast(
        f"decimal({precision},{scale})"
    )


def percent(part: Column, total: Column, precision: int = 20, scale: int = 2) -> Column:
    """Return `part` as a percentage of `total`."""
    return safe_divide(part * 100, total, precision, scale)
