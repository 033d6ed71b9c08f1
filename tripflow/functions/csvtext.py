"""Splitting CSV text with built-in expressions.

Fields are separated by commas and records by LF or CRLF. A field that begins with a double
quote may hold both, and doubled quotes stand for one quote, up to the next single quote.
Anywhere else a quote is a character like any other, and so is a CR without LF. A quote that
is never closed takes the rest of the text with it.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# The quantifiers never give back what they took, so long fields need no deep stack.
QUOTED = r'"(?:[^"]++|"")*+'
# One field after its separator; the line gets a comma in front first.
SEPARATOR_AND_FIELD = rf',((?:{QUOTED}"?+)?+[^,]*+)'
# A quoted field's value, and what follows its closing quote.
QUOTED_FIELD = r'(?s)^"((?:[^"]++|"")*+)"?+(.*)\z'
FIELD_IN_TEXT = rf'(?:{QUOTED}"?+)?+[^,\n]*+'
RECORD = rf'({FIELD_IN_TEXT}(?:,{FIELD_IN_TEXT})*+)(?:\n|\z)'
# Closed fields, each with the separator after it.
FIELDS_BEFORE = rf'(?:(?:{QUOTED}"|(?!"))[^,]*+,)*+'
# Lines within which a quote is opened and not closed, and lines that end within quotes if they begin so.
OPENING_LINE = rf'^{FIELDS_BEFORE}{QUOTED}\z'
ENCLOSED_LINE = rf'^(?:(?:[^"]++|"")*+"[^,]*+,{FIELDS_BEFORE}")?+(?:[^"]++|"")*+\z'


def without_line_end(record: Column) -> Column:
    """A record without the CR that its line break began with."""
    return F.when(record.endswith("\r"), record.substr(F.lit(1), F.length(record) - 1)).otherwise(record)


def split_csv_records(text: Column) -> Column:
    """Array of the records of a whole CSV text, blank lines left out."""
    records = F.transform(F.regexp_extract_all(text, F.lit(RECORD), F.lit(1)), without_line_end)
    return F.filter(records, lambda r: r != "")


def opens_quote(line: Column) -> Column:
    """Whether a field that begins in this line goes on in the next one."""
    return line.contains('"') & line.rlike(OPENING_LINE)


def stays_quoted(line: Column) -> Column:
    """Whether a line that begins within a quoted field also ends within one."""
    return ~line.contains('"') | line.rlike(ENCLOSED_LINE)


def split_csv_line(line: str | Column, empty_as_null: bool = True) -> Column:
    """Array of field texts of a CSV record (NULL for empty fields unless asked otherwise)."""
    text = F.col(line) if isinstance(line, str) else line
    raw = F.regexp_extract_all(F.concat(F.lit(","), text), F.lit(SEPARATOR_AND_FIELD), 1)

    def unquote(field: Column) -> Column:
        inner = F.replace(F.regexp_extract(field, QUOTED_FIELD, 1), F.lit('""'), F.lit('"'))
        value = F.when(field.startswith('"'), F.concat(inner, F.regexp_extract(field, QUOTED_FIELD, 2))).otherwise(field)
        return F.when(value != "", value) if empty_as_null else value

    return F.transform(raw, unquote)
