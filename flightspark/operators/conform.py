"""Checking flight records against the flight schema.

Two front ends give the same result: typed rows of a flights table, and JSON
documents whose keys come in any case.  Each returns the typed flight fields
plus ``reason``, NULL for a valid record and otherwise the first rule that
failed, so invalid records can be set apart instead of failing the job.

Rules: ``fl_date``, ``unique_carrier``, both airport ids and codes,
``crs_dep_time``, ``crs_arr_time``, ``cancelled`` and ``diverted`` are
required; a missing ``dep_time`` reads as empty text; dates are real dates;
codes and clocks are text; ids, delays and taxi times are whole numbers
(``5``, ``5.0`` and ``"5.00"``, not ``5.5``); flags are booleans, 0 or 1 or
that text in any case; distance is a number or numeric text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flightspark.functions.documents import STRICT, is_json_object
from flightspark.functions.numbers import DECIMAL_PATTERN, is_whole
from flightspark.schemas import (
    CLOCKS,
    FLAG_FIELDS,
    ID_FIELDS,
    RAW_FLIGHT_FIELDS,
    REQUIRED_FIELDS,
    TEXT_FIELDS,
    WHOLE_NUMBER_FIELDS,
)

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"
# Date text as "%Y-%m-%d" reads it.
_DATE_PATTERN = r"\A[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"
_FLAG_TEXT = ["true", "false", "0", "1"]


def ascii_lower(text: Column) -> Column:
    """Lower-case ASCII letters only; other characters are kept."""
    return F.translate(text, _UPPER, _LOWER)


def _first_reason(checks: list[tuple[Column, str]]) -> Column:
    """The message of the first failing check, NULL when all pass."""
    return F.coalesce(*[F.when(~F.coalesce(ok, F.lit(False)), F.lit(msg)) for ok, msg in checks])


def _date_from_text(text: Column) -> Column:
    return F.when(text.rlike(_DATE_PATTERN), F.try_to_date(text, "yyyy-M-d"))


# ---------------------------------------------------------------------------
# Typed table rows


def lowercase_columns(df: DataFrame) -> DataFrame:
    """Column names lower-cased; of two names that collide, the later wins."""
    chosen: dict[str, str] = {}
    for name in df.columns:
        chosen[name.lower()] = name
    return df.select([F.col(f"`{orig}`").alias(low) for low, orig in chosen.items()])


def _whole(col: Column, dtype: T.DataType) -> tuple[Column, Column]:
    """(ok, BIGINT value) of a possibly-NULL whole number of any stored type."""
    if isinstance(dtype, (T.LongType, T.IntegerType, T.ShortType, T.ByteType)):
        return F.lit(True), col.cast("long")
    if isinstance(dtype, T.StringType):
        num = F.when(col.rlike(DECIMAL_PATTERN), col.try_cast("decimal(38,18)"))
        ok = col.isNull() | (num.isNotNull() & (num == F.floor(num)))
        return ok, F.when(ok, num.try_cast("long"))
    x = col.cast("double")
    ok = col.isNull() | is_whole(x)
    return ok, F.when(ok & col.isNotNull(), x.try_cast("long"))


def _flag(col: Column, dtype: T.DataType) -> tuple[Column, Column]:
    if isinstance(dtype, T.BooleanType):
        return F.lit(True), col
    if isinstance(dtype, T.StringType):
        low = F.lower(col)
        ok = col.isNull() | low.isin(_FLAG_TEXT)
        return ok, F.when(low.isin("true", "1"), True).when(low.isin("false", "0"), False)
    x = col.cast("double")
    ok = col.isNull() | x.isin(0.0, 1.0)
    return ok, F.when(x == 1.0, True).when(x == 0.0, False)


def conform_rows(rows: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Typed flight fields and ``reason`` for rows of a flights table.

    ``rows`` has the 19 fields under lower-case names; ``keep`` names extra
    columns carried through unchanged.
    """
    types = {f.name: f.dataType for f in rows.schema.fields}
    out: dict[str, Column] = {}
    checks: list[tuple[Column, str]] = []
    for name in REQUIRED_FIELDS:
        checks.append((F.col(name).isNotNull(), f"{name} is missing"))

    fl_date = F.col("fl_date")
    if isinstance(types["fl_date"], T.StringType):
        parsed = _date_from_text(fl_date)
        checks.append((fl_date.isNull() | parsed.isNotNull(), "fl_date is not a date"))
        out["fl_date"] = parsed
    else:
        out["fl_date"] = fl_date.cast("date")

    for name in TEXT_FIELDS + CLOCKS:
        if not isinstance(types[name], T.StringType):
            checks.append((F.col(name).isNull(), f"{name} is not text"))
        out[name] = F.col(name).cast("string")
    out["dep_time"] = F.coalesce(out["dep_time"], F.lit(""))

    for name in ID_FIELDS + WHOLE_NUMBER_FIELDS:
        ok, value = _whole(F.col(name), types[name])
        checks.append((ok, f"{name} is not a whole number"))
        out[name] = value
    for name in FLAG_FIELDS:
        ok, value = _flag(F.col(name), types[name])
        checks.append((ok, f"{name} is not a flag"))
        out[name] = value

    distance = F.col("distance")
    if isinstance(types["distance"], T.StringType):
        value = F.when(distance.rlike(DECIMAL_PATTERN), distance.try_cast("double"))
        checks.append((distance.isNull() | value.isNotNull(), "distance is not a number"))
        out["distance"] = value
    else:
        out["distance"] = distance.cast("double")

    carried = [F.col(k) for k in (keep or [])]
    return rows.select(
        *carried,
        *[out[name].alias(name) for name in RAW_FLIGHT_FIELDS],
        _first_reason(checks).alias("reason"),
    )


# ---------------------------------------------------------------------------
# JSON documents


def document_entries(doc: Column) -> Column:
    """ARRAY of ``(key, value VARIANT)`` in document order; NULL if not a JSON object."""
    return F.when(is_json_object(doc), F.map_entries(F.from_json(doc, "map<string,variant>", STRICT)))


def normalized_entries(doc: Column) -> Column:
    """Entries with ASCII-lower-cased keys, keeping only the last of each key.

    Entries are tagged with their position, sorted by key and then from the
    last position to the first, and folded keeping the first entry of each
    key.  The lambdas touch only their own arguments, so the document is
    parsed once per row.
    """
    tagged = F.transform(
        document_entries(doc),
        lambda e, i: F.struct(
            ascii_lower(e["key"]).alias("key"), (-i).alias("pos"), e["value"].alias("value")
        ),
    )

    def order(left: Column, right: Column) -> Column:
        return (
            F.when(left["key"] < right["key"], -1)
            .when(left["key"] > right["key"], 1)
            .when(left["pos"] < right["pos"], -1)
            .when(left["pos"] > right["pos"], 1)
            .otherwise(0)
        )

    ordered = F.array_sort(tagged, order)
    empty = F.array().cast("array<struct<key:string,value:variant>>")
    start = F.struct(empty.alias("items"), F.lit(None).cast("string").alias("last"))

    def keep_first(acc: Column, e: Column) -> Column:
        added = F.concat(acc["items"], F.array(F.struct(e["key"].alias("key"), e["value"].alias("value"))))
        return F.when(acc["last"].eqNullSafe(e["key"]), acc).otherwise(
            F.struct(added.alias("items"), e["key"].alias("last"))
        )

    return F.aggregate(ordered, start, keep_first, lambda acc: acc["items"])


def normalize_document_keys(docs: DataFrame) -> DataFrame:
    """``(doc_id, key, value)`` per distinct lower-cased key; value is JSON text."""
    return (
        docs.select("doc_id", F.explode(normalized_entries(F.col("doc"))).alias("e"))
        .select("doc_id", F.col("e.key").alias("key"), F.to_json(F.col("e.value")).alias("value"))
    )


def conform_documents(docs: DataFrame) -> DataFrame:
    """``doc_id``, typed flight fields and ``reason`` for each JSON document.

    Keys are lower-cased first and the last of colliding keys wins; other
    keys are ignored.  A document that is not a JSON object is invalid.  Each
    field's value and JSON kind are taken once, in a first projection, so the
    checks stay small enough for whole-stage code generation.
    """
    fields = F.map_from_entries(normalized_entries(F.col("doc")))
    staged = docs.select("doc_id", fields.alias("m"))
    staged = staged.select(
        "doc_id",
        F.col("m").isNotNull().alias("is_object"),
        *[F.element_at(F.col("m"), F.lit(name)).alias(f"v_{name}") for name in RAW_FLIGHT_FIELDS],
    )
    staged = staged.select(
        "*", *[F.schema_of_variant(F.col(f"v_{name}")).alias(f"k_{name}") for name in RAW_FLIGHT_FIELDS]
    )

    def v(name: str) -> Column:
        return F.col(f"v_{name}")

    def kind(name: str) -> Column:
        return F.col(f"k_{name}")

    def present(name: str) -> Column:
        return v(name).isNotNull() & (kind(name) != "VOID")

    def is_number(name: str) -> Column:
        k = kind(name)
        return k.isin("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT") | k.startswith("DECIMAL")

    def text(name: str) -> Column:
        return F.when(kind(name) == "STRING", F.try_variant_get(v(name), "$", "string"))

    def number(name: str) -> Column:
        t = text(name)
        return F.coalesce(
            F.when(is_number(name), F.try_variant_get(v(name), "$", "decimal(38,18)")),
            F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("decimal(38,18)")),
        )

    out: dict[str, Column] = {}
    checks: list[tuple[Column, str]] = [(F.col("is_object"), "not a JSON object")]
    for name in REQUIRED_FIELDS:
        checks.append((present(name), f"{name} is missing"))

    for name in ["fl_date"] + TEXT_FIELDS + CLOCKS:
        checks.append((~present(name) | (kind(name) == "STRING"), f"{name} is not text"))
        out[name] = text(name)
    date = _date_from_text(out["fl_date"])
    checks.append((out["fl_date"].isNull() | date.isNotNull(), "fl_date is not a date"))
    out["fl_date"] = date
    out["dep_time"] = F.coalesce(out["dep_time"], F.lit(""))

    for name in ID_FIELDS + WHOLE_NUMBER_FIELDS:
        num = number(name)
        ok = ~present(name) | (num.isNotNull() & (num == F.floor(num)))
        checks.append((ok, f"{name} is not a whole number"))
        out[name] = F.when(ok, num.try_cast("long"))

    for name in FLAG_FIELDS:
        num = F.when(is_number(name), F.try_variant_get(v(name), "$", "double"))
        low = F.lower(text(name))
        flag = (
            F.when(kind(name) == "BOOLEAN", F.try_variant_get(v(name), "$", "boolean"))
            .when(num == 1.0, True)
            .when(num == 0.0, False)
            .when(low.isin("true", "1"), True)
            .when(low.isin("false", "0"), False)
        )
        checks.append((~present(name) | flag.isNotNull(), f"{name} is not a flag"))
        out[name] = flag

    dist_text = text("distance")
    distance = F.coalesce(
        F.when(is_number("distance"), F.try_variant_get(v("distance"), "$", "double")),
        F.when(dist_text.rlike(DECIMAL_PATTERN), dist_text.try_cast("double")),
    )
    checks.append((~present("distance") | distance.isNotNull(), "distance is not a number"))
    out["distance"] = distance

    return staged.select(
        "doc_id",
        *[out[name].alias(name) for name in RAW_FLIGHT_FIELDS],
        _first_reason(checks).alias("reason"),
    )


def flag_validity(conformed: DataFrame, key: str) -> DataFrame:
    """``(key, valid, reason)``: the verdict of each conformed record."""
    return conformed.select(key, F.col("reason").isNull().alias("valid"), "reason")
