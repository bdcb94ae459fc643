"""Joins with tables that are small as a rule, but not by any promise."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def broadcast_if_small(table: DataFrame, most_bytes: int = 64 << 20) -> DataFrame:
    """``table``, checkpointed, and marked for broadcast if its rows take no more than ``most_bytes`` as JSON.

    Rows that are joined with it then stay where they are, so a key that many of
    them share burdens no single task. A larger table joins by shuffle.
    """
    table = table.checkpoint()
    size = table.agg(F.sum(F.length(F.to_json(F.struct("*"))))).first()[0] or 0
    return F.broadcast(table) if size <= most_bytes else table
