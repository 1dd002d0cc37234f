"""Aggregates whose result does not depend on how rows are partitioned or ordered."""

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F


def last_non_null(
    col_name: str, order_col: str, over: WindowSpec | None = None
) -> Column:
    """Return the last non-null value of ``col_name``, ordered by ``order_col``."""
    value = F.max_by(col_name, F.when(F.col(col_name).isNotNull(), F.col(order_col)))
    return (value.over(over) if over else value).alias(col_name)


def total(amount: Column | str, where: Column | None = None) -> Column:
    """Sum ``amount``, optionally filtered by ``where``, returning 0 instead of null when there are no values."""
    amount = F.col(amount) if isinstance(amount, str) else amount
    return F.coalesce(
        F.sum(amount if where is None else F.when(where, amount)), F.lit(0)
    )


def sums_by_weekday(amount_col: str, date_col: str) -> Column:
    """Return an array of seven sums by day of week, Monday first, with null for days without rows."""
    return F.array(
        *[
            F.sum(F.when(F.weekday(date_col) == weekday, F.col(amount_col)))
            for weekday in range(7)
        ]
    )
