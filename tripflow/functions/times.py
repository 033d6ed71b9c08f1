"""Parsing trip time text.

Trip exports write times in several layouts. A value is accepted when, after
trimming white space, it is an ISO date ``YYYY-MM-DD`` optionally followed by
``T`` or one space and ``HH:MM`` with optional ``:SS`` and fraction, and then an
optional ``Z`` or ``+HH:MM``/``-HH:MM`` offset. The offset is dropped so the
wall-clock time is kept, and a bare date means midnight. Each row is judged on
its own; anything else (``NaT``, ``31/05/2019 10:00``, ``2019-06-31``) is NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# Accepted layout of a trimmed time value (hours 00-23, minutes and seconds 00-59).
TIME_LAYOUT = (
    r"^\d{4}-\d{2}-\d{2}"
    r"([T ]([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d+)?)?(Z|[+-]\d{2}:\d{2})?)?$"
)
# White space trimmed from both ends of time and count text.
WHITE_SPACE = " \t\n\r\f"
# Shortest accepted text carrying a +HH:MM/-HH:MM offset: YYYY-MM-DDTHH:MM+HH:MM.
SHORTEST_WITH_OFFSET = 22


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trimmed(c: str | Column) -> Column:
    """Text with leading and trailing white space removed (no regular expression)."""
    return F.btrim(_col(c), F.lit(WHITE_SPACE))


def _without_zone(t: Column) -> Column:
    """Text in the accepted layout without its trailing ``Z`` or ``+HH:MM``/``-HH:MM``.

    Only valid after the layout check: then an offset is exactly the last six
    characters, starting with a sign.
    """
    n = F.length(t)
    sign = F.substring(t, n - 5, 1)
    return (F.when(t.endswith("Z"), t.substr(F.lit(1), n - 1))
            .when((n >= SHORTEST_WITH_OFFSET) & sign.isin("+", "-"), t.substr(F.lit(1), n - 6))
            .otherwise(t))


def blank_text(c: str | Column) -> Column:
    """True when the text is NULL, empty or only white space."""
    t = trimmed(c)
    return t.isNull() | (t == "")


def parse_timestamp(c: str | Column, formats: tuple[str, ...] = ()) -> Column:
    """Text to TIMESTAMP_NTZ by the accepted layout; NULL when it does not fit.

    The calendar check (``2019-06-31`` fails) comes from the strict cast. Text in
    another layout is tried with each of ``formats`` in turn, which are Spark
    datetime patterns such as ``dd/MM/yyyy HH:mm``.
    """
    t = trimmed(c)
    iso = F.when(t.rlike(TIME_LAYOUT), _without_zone(t).try_cast("timestamp_ntz"))
    return F.coalesce(iso, *(F.try_to_timestamp(t, F.lit(f)).cast("timestamp_ntz") for f in formats))


def month_period(ts: str | Column) -> Column:
    """Calendar month of a timestamp as ``yyyy-MM``."""
    return F.date_format(_col(ts), "yyyy-MM")


def month_of_valid_text(c: str | Column) -> Column:
    """``yyyy-MM`` of time text already known to parse: its first seven characters
    after trimming, which spares formatting the parsed time again."""
    return F.substring(trimmed(c), 1, 7)
