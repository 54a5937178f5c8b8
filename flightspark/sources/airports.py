"""Airport sources: the raw reference file and prepared location files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightspark.functions.csvline import field_at, split_csv_line
from flightspark.functions.numbers import decimal_text, integer_text
from flightspark.operators.airports import split_airport_lines


def read_airport_text(spark: SparkSession, path: str) -> DataFrame:
    """``(line_no, line)`` of a raw airport text file, numbered from 1.

    Line numbers follow file order; they come from a distributed index of the
    lines, so no single task sees the whole file.
    """
    lines = spark.read.text(path)
    indexed = lines.rdd.zipWithIndex().map(lambda p: (p[1] + 1, p[0][0]))
    return spark.createDataFrame(indexed, "line_no long, line string")


def airport_csv_scan(lines: DataFrame) -> DataFrame:
    """The 32 positional text fields of every raw line, headers and blanks included."""
    return split_airport_lines(lines)


def read_airport_locations(spark: SparkSession, path: str) -> DataFrame:
    """Typed locations from headerless ``id,latitude,longitude,timezone`` CSV.

    An empty zone field or the text ``None`` reads as NULL.
    """
    fields = split_csv_line(F.col("value"))
    zone = field_at(fields, 3)
    return spark.read.text(path).select(
        integer_text(field_at(fields, 0)).alias("airport_seq_id"),
        decimal_text(field_at(fields, 1)).alias("latitude"),
        decimal_text(field_at(fields, 2)).alias("longitude"),
        F.when(zone.isin("", "None"), F.lit(None).cast("string")).otherwise(zone).alias("timezone"),
    )
