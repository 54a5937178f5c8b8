"""Column expressions that cut texts into words."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z and nothing else; null becomes the empty text."""
    return F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)


def split_words(text: Column, between: str) -> Column:
    """The words of ``text``, which the regular expression ``between`` separates.

    A text without words gives an empty array.
    """
    spaced = F.trim(F.regexp_replace(text, between, " "))
    return F.array_remove(F.split(spaced, " "), "")
