"""Column expressions shared by batch and streaming jobs.

Each function maps Columns to a Column built from Spark's built-in functions,
so it stays inside whole-stage code generation.
"""

from tripflow.functions.times import parse_timestamp, month_period, blank_text
from tripflow.functions.names import present_name
from tripflow.functions.csvtext import split_csv_line

__all__ = [
    "parse_timestamp", "month_period", "blank_text", "present_name",
    
     "split_csv_line",
]
