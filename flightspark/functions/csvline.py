"""Splitting comma-separated text lines into fields, JVM-side.

A field that starts with a double quote runs to the matching closing quote;
a doubled quote inside it is one literal quote and commas inside are data.
Text after the closing quote, up to the next comma, belongs to the field.
An unterminated quote runs to the end of the line.  Unquoted fields are taken
exactly as written, empty text included.  One trailing carriage return is
dropped first, and an empty line has no fields at all.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The line is matched with a comma put in front, so each match is one
# separator followed by one field and no match is empty.  Possessive
# quantifiers keep very long quoted names from backtracking.
_FIELD = r'(?s),("(?:[^"]++|"")*+"?[^,]*+|[^,]*+)'
# A quoted field: opening quote, the quoted body, the closing quote and any
# trailing text before the separator.
_QUOTED = r'(?s)\A"((?:[^"]++|"")*+)"?(.*)\z'


def strip_line_end(line: Column) -> Column:
    """The line without one trailing carriage return."""
    return F.regexp_replace(line, r"\r\z", "")


def split_csv_line(line: Column) -> Column:
    """ARRAY<STRING> of the fields of a CSV line; an empty line gives []."""
    text = strip_line_end(line)
    raw = F.regexp_extract_all(F.concat(F.lit(","), text), F.lit(_FIELD), 1)
    fields = F.transform(
        raw,
        lambda f: F.when(
            f.startswith('"'),
            F.concat(
                F.replace(F.regexp_extract(f, _QUOTED, 1), F.lit('""'), F.lit('"')),
                F.regexp_extract(f, _QUOTED, 2),
            ),
        ).otherwise(f),
    )
    return F.when(text == "", F.array().cast("array<string>")).otherwise(fields)


def field_at(fields: Column, pos: int) -> Column:
    """Field ``pos`` (0-based) of a split line, NULL past its end."""
    return F.get(fields, pos)
