"""Small helpers shared by the column expressions."""

from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql.functions import call_function, col, lit, pmod, when

ColumnOrName = Column | str

# Placeholder for a rolled-up grouping column in subtotal rows.
ALL = "(all)"


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a Column; return a Column unchanged."""
    return col(column) if isinstance(column, str) else column


def all_not_null(*columns: ColumnOrName) -> Column:
    """Return true where no column is null. Unlike ``dropna``, this is pushed down to Parquet."""
    return reduce(and_, (as_column(column).isNotNull() for column in columns))


def difference(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Compute ``left - right`` as a bigint to avoid int overflow."""
    return as_column(left).cast("long") - as_column(right)


def floor_div(dividend: ColumnOrName, divisor: Column | int) -> Column:
    """Compute exact integer floor division. The divisor must be positive."""
    dividend = as_column(dividend)
    divisor = lit(divisor)
    return call_function("div", dividend - pmod(dividend, divisor), divisor)


def clamp(value: Column, lower: float, upper: float) -> Column:
    """Clamp the value to ``[lower, upper]``, preserving nulls."""
    return when(value < lower, lower).when(value > upper, upper).otherwise(value)
