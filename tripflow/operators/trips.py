"""Cleaning trips and splitting them by month.

A trip is valid when its departure text parses (see ``functions.times``).
Valid trips carry the parsed time in ``departure`` and its calendar month in
``period``; nothing else is cleaned and repeated rows stay.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, functions as F

from tripflow.functions.times import blank_text, month_of_valid_text, parse_timestamp

DEPARTURE = "departure"
PERIOD = "period"


class MissingColumnError(ValueError):
    """Raised when a required input column is absent."""


def require_columns(df: DataFrame, columns: list[str]) -> None:
    """Stop with an error naming the first required column that is absent."""
    present = set(df.columns)
    for name in columns:
        if name not in present:
            raise MissingColumnError(f"required column '{name}' not found; columns are {df.columns}")


def with_parsed_departure(trips: DataFrame, col: str = DEPARTURE, into: str = "departure_ts") -> DataFrame:
    """Adds the parsed departure time as ``into``, keeping the original text."""
    require_columns(trips, [col])
    return trips.withColumn(into, parse_timestamp(col))


def valid_trips(trips: DataFrame, col: str = DEPARTURE, metrics_name: str | None = None) -> DataFrame:
    """Trips whose departure parses, with the parsed time in place and ``period``.

    All other columns pass through unchanged and in order. Rows loaded and
    dropped are published as observed metrics of the query (named
    ``metrics_name``, or a fresh ``valid_trips_...`` name), for monitoring.
    Observing them between the parse and the filter also keeps the optimizer
    from moving the filter below the parse and evaluating the parse twice.
    """
    require_columns(trips, [col])
    cols = [parse_timestamp(col).alias(col) if c == col else F.col(c) for c in trips.columns]
    parsed = trips.select(*cols, month_of_valid_text(col).alias(PERIOD))
    counted = parsed.observe(metrics_name or f"valid_trips_{uuid.uuid4().hex[:12]}",
                             F.count(F.lit(1)).alias("rows_loaded"),
                             F.count_if(F.col(col).isNull()).alias("rows_dropped"))
    return counted.where(F.col(col).isNotNull())


def invalid_trips(trips: DataFrame, col: str = DEPARTURE) -> DataFrame:
    """Rows whose departure fails to parse, with the reason, for a quarantine table."""
    require_columns(trips, [col])
    return (trips.where(parse_timestamp(col).isNull())
            .withColumn("reason", F.when(blank_text(col), F.lit("missing")).otherwise(F.lit("unparseable"))))


def split_counts(trips: DataFrame, col: str = DEPARTURE) -> DataFrame:
    """One row: rows loaded, dropped, kept, and distinct months kept (one pass)."""
    require_columns(trips, [col])
    ts = parse_timestamp(col)
    return trips.select(ts.alias("_ts"), month_of_valid_text(col).alias("_month")).agg(
        F.count(F.lit(1)).alias("rows_loaded"),
        F.count_if(F.col("_ts").isNull()).alias("rows_dropped"),
        F.count_if(F.col("_ts").isNotNull()).alias("rows_kept"),
        F.count_distinct(F.when(F.col("_ts").isNotNull(), F.col("_month"))).alias("periods"),
    )


def filter_period(valid: DataFrame, period: str) -> DataFrame:
    """The valid trips of one month, without the helper ``period`` column."""
    return valid.where(F.col(PERIOD) == F.lit(period)).drop(PERIOD)


def departure_date(col: str = DEPARTURE) -> Column:
    """Calendar date of the wall-clock departure."""
    return F.to_date(F.col(col))
