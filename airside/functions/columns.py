"""Small helpers for building column expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import array, col, explode


def as_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def once(expr: Column) -> Column:
    """Prevent the optimizer from inlining an expensive expression into each filter that uses it.

    A projection can contain only one such column.
    """
    return explode(array(expr))
