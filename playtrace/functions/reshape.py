"""Helpers for unpivoting columns into rows."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import lit, stack


def stack_columns(
    columns: Mapping[str, Column], label_col: str, value_col: str
) -> Column:
    """Generate one (`label_col`, `value_col`) row per entry. All columns must have the same type."""
    stack_args = [
        arg for name, column in columns.items() for arg in (lit(name), column)
    ]
    return stack(lit(len(columns)), *stack_args).alias(label_col, value_col)
