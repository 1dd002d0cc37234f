"""Column expressions for units sold and added, revenue and inventory valuation."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def units_sold(stock_delta: Column) -> Column:
    """Return the size of a stock decrease, or 0 for an increase or a null delta."""
    return F.greatest(-stock_delta, F.lit(0))


def units_added(stock_delta: Column) -> Column:
    """Return the size of a stock increase, or 0 for a decrease or a null delta."""
    return F.greatest(stock_delta, F.lit(0))


def normalize_zero(amount: Column) -> Column:
    """Convert ``-0.0`` to ``0.0``."""
    return amount + F.lit(0.0)


def to_cents(price: Column) -> Column:
    """Convert a price to integer cents, rounding the floating-point value half to even, so 1.015 gives 101."""
    return F.rint(price * 100).cast("long")


def round_money(price: Column) -> Column:
    """Round a price to the nearest cent, using the same rounding as :func:`to_cents`."""
    return normalize_zero(F.rint(price * 100) / 100)


def revenue(units: Column, price: Column) -> Column:
    """Return the revenue from units sold, or null if the price is null."""
    return normalize_zero(units * price)


def inventory_value(stock: Column, price: Column) -> Column:
    """Return the value of stock on hand, or 0 if there is none."""
    return F.when(stock > 0, normalize_zero(stock * price)).otherwise(0.0)


def refund_liability(stock: Column, price: Column) -> Column:
    """Return the value of oversold stock as a negative amount, or 0 if there is none."""
    return F.when(stock < 0, normalize_zero(stock * price)).otherwise(0.0)
