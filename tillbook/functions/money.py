"""Rounding, arithmetic and formatting for monetary amounts.

Amounts are summed as whole cents stored in doubles. A double represents integers exactly up to
2**53, so sums within that range do not depend on Spark's aggregation order. Unlike a 64-bit
integer, it does not overflow when a barcode is scanned as a quantity.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

CURRENCY_PREFIX = "Rs "


def _round_half_even(value: Column) -> Column:
    # Small negative values round to -0.0; adding zero normalizes that to 0.0.
    return F.rint(value) + 0.0


def to_cents(money: Column) -> Column:
    """Convert an amount to whole cents, rounding half to even."""
    return _round_half_even(money * 100)


def from_cents(cents: Column) -> Column:
    """Convert cents to currency units."""
    return cents / 100


def line_revenue(quantity: Column, price: Column) -> Column:
    """Return quantity times price, rounded to the cent, or null if either is null."""
    return from_cents(to_cents(quantity * price))


def percent(part: Column, total: Column) -> Column:
    """Return ``part / total`` as a percentage to one decimal (half-even); null if total is 0."""
    return _round_half_even(F.try_divide(part * 1000.0, total)) / 10


def growth_ratio(current: Column, previous: Column) -> Column:
    """Return ``current / previous`` if ``previous`` is positive, otherwise null."""
    return F.when(previous > 0, current / previous)


def exact_label(cents: Column, prefix: str = CURRENCY_PREFIX) -> Column:
    """Format cents as currency with two decimals, e.g. ``Rs 12,344.50``."""
    return _format_currency_label(cents, F.format_number(F.abs(cents) / 100, 2), prefix)


def whole_label(cents: Column, prefix: str = CURRENCY_PREFIX) -> Column:
    """Format cents as whole currency units, rounding half to even, e.g. ``Rs 12,344``."""
    return _format_currency_label(
        cents, F.format_number(F.rint(F.abs(cents) / 100), 0), prefix
    )


def thousands_label(cents: Column, prefix: str = CURRENCY_PREFIX) -> Column:
    """Format cents as thousands of currency units, rounding half to even, e.g. ``Rs 2604K``."""
    thousands = F.rint(F.abs(cents) / 100_000).try_cast("decimal(38,0)")
    return _format_currency_label(
        cents, F.concat(thousands.cast("string"), F.lit("K")), prefix
    )


def _format_currency_label(cents: Column, digits: Column, prefix: str) -> Column:
    """Prepend the prefix and sign. Negative amounts keep their sign even when rounded to zero."""
    return F.concat(F.lit(prefix), F.when(cents < 0, "-").otherwise(""), digits)
