"""What counts as a missing value.

A value is missing when it is NULL, or NaN in a floating-point column. Spark
keeps NaN distinct from NULL (and ``count`` counts NaN), so every profile,
filter and drop in this package goes through this one helper.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def is_missing(column: Column | str, dtype: T.DataType) -> Column:
    col = F.col(column) if isinstance(column, str) else column
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return col.isNull() | F.isnan(col)
    return col.isNull()


def is_present(column: Column | str, dtype: T.DataType) -> Column:
    return ~is_missing(column, dtype)
