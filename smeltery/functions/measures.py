"""Validate and repair ``amount = quantity * price``, with all three positive, using 64-bit arithmetic.

Both repairs must read the original values, so apply them in the same ``select``.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def violates_measure_rule(amount: Column, quantity: Column, price: Column) -> Column:
    """Return true if any measure is null or non-positive, or ``amount != quantity * price``; never null."""
    is_valid = (quantity > 0) & (price > 0) & (amount == quantity.cast("long") * price)
    return ~F.coalesce(is_valid, F.lit(False))


def repair_amount(amount: Column, quantity: Column, price: Column) -> Column:
    """Return ``quantity * abs(price)``. If either is null, fall back to ``amount`` if positive, else null."""
    return F.coalesce(quantity * F.abs(price.cast("long")), F.when(amount > 0, amount))


def repair_price(amount: Column, quantity: Column, price: Column) -> Column:
    """Return ``price`` if positive, otherwise derive it from ``amount`` and ``quantity``."""
    return F.when(price > 0, price).otherwise(implied_price(amount, quantity))


def implied_price(amount: Column, quantity: Column) -> Column:
    """Return the unit price, truncated toward zero, or null if ``quantity`` is 0."""
    return F.call_function("div", amount.cast("long"), F.nullif(quantity, F.lit(0)))


def repair_action(before: Column, after: Column) -> Column:
    """Classify a repair's effect on a value as ``kept``, ``filled``, ``nulled`` or ``changed``."""
    return (
        F.when(before.eqNullSafe(after), "kept")
        .when(before.isNull(), "filled")
        .when(after.isNull(), "nulled")
        .otherwise("changed")
    )
