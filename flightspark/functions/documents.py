"""Tests on JSON text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Standard JSON only: no single-quoted text.
STRICT = {"allowSingleQuotes": "false"}


def is_json_object(text: Column) -> Column:
    """True for exactly one JSON object with nothing but white space around it.

    As the only element of an array, the text must be one whole value; strict
    parsing then rules out single quotes.
    """
    alone = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    parsed = F.from_json(text, "map<string,string>", STRICT).isNotNull()
    return F.coalesce(text.rlike(r"\A[\x20\t\r\n]*\{") & alone & parsed, F.lit(False))
