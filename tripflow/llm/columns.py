"""Names of columns that operations carry along without knowing them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def free_name(df: DataFrame, name: str) -> str:
    """``name`` made longer than that of any column."""
    return name.ljust(1 + max(map(len, df.columns)), "_")


def all_columns(df: DataFrame) -> list[Column]:
    """References to all columns, also those with dots in their names."""
    return [F.col(f"`{name.replace('`', '``')}`") for name in df.columns]
