"""Typed access to loosely structured JSON event payloads.

A payload is parsed once into a struct whose fields are VARIANTs, one per
field name any dialect uses. A VARIANT keeps the JSON type, so the three
fallback rules below can tell `0` from `"0"`, a JSON null from an absent
key, and an empty list from a non-empty one:

* present: the key exists and its value is neither null nor "" (0 and false count);
* truthy: also skips 0, false, [] and {} (the string "0" counts);
* exists: the key exists, whatever its value (even null).

Field names are case-sensitive. Bare NaN and Infinity are numbers and a
repeated key keeps its last value.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from quarry.functions.text import (
    INTEGER_TEXT_PATTERN,
    col_of,
    python_float,
    python_integer_text,
    strip_ws,
)

# Field names tried, in priority order, for each event attribute.
ID_FIELDS = [
    "id_producto", "component_id", "id", "componentId", "component_name", "producto",
    "nombre", "name", "codigo", "code", "sku", "product", "product_id", "item", "item_id",
    "componente",
]
PRICE_FIELDS = [
    "precio", "price", "valor", "value", "monto", "amount", "current_price", "precio_actual",
    "cost", "costo", "bid", "oferta", "importe",
]
TIME_FIELDS = ["fecreg", "timestamp", "event_timestamp", "fecha", "date"]
NAME_FIELDS = ["producto", "component_name", "nombre", "name"]
CURRENCY_FIELDS = ["currency", "moneda"]
QUANTITY_FIELD = "cantidad"
AMOUNT_FIELD = "monto"
PAYMENT_FIELDS = ["forma_pago", "payment_method"]
CUSTOMER_FIELDS = ["cliente", "customer"]
DEFAULT_CURRENCY = "CLP"


@dataclass(frozen=True)
class AcceptedNames:
    """The field names accepted for ids and prices; more can be accepted than senders used so far."""

    ids: tuple[str, ...] = tuple(ID_FIELDS)
    prices: tuple[str, ...] = tuple(PRICE_FIELDS)

    def fields(self) -> list[str]:
        """Every payload field that is read, once."""
        others = [*TIME_FIELDS, *NAME_FIELDS, *CURRENCY_FIELDS, QUANTITY_FIELD, AMOUNT_FIELD, *PAYMENT_FIELDS, *CUSTOMER_FIELDS]
        return list(dict.fromkeys([*self.ids, *self.prices, *others]))


# Strict JSON apart from NaN/Infinity: no single quotes, comments or control characters.
JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "true"}


def is_json_object_text(payload: Column | str) -> Column:
    """Whether the text is exactly one JSON object (NaN/Infinity allowed as numbers).

    The text is wrapped as `[<text>,0]` and parsed: trailing text after the
    object makes the wrapper invalid or moves the closing element, so a
    valid object gives exactly two elements, the last being 0.
    """
    p = col_of(payload)
    wrapped = F.from_json(F.concat(F.lit("["), p, F.lit(",0]")), "array<string>", JSON_OPTIONS)
    return (
        F.coalesce(p.rlike(r"^[ \t\r\n]*+\{"), F.lit(False))
        & F.coalesce(F.size(wrapped) == 2, F.lit(False))
        & F.coalesce(wrapped[1] == "0", F.lit(False))
    )


def parse_payload(payload: Column | str, fields: list[str]) -> Column:
    """Struct of VARIANT fields f0, f1, ..., one per field name (null when absent).

    Fields are known by number, as names may differ in case alone.
    """
    named = ", ".join(f"`{name}`: variant" for name in fields)
    numbered = ", ".join(f"f{i}: variant" for i in range(len(fields)))
    return F.from_json(col_of(payload), f"struct<{named}>", JSON_OPTIONS).cast(f"struct<{numbered}>")


def kind(v: Column, schema: Column | None = None) -> Column:
    """'missing', 'null', 'string', 'boolean', 'integer', 'number', 'array' or 'object'.

    `schema` is the value's `schema_of_variant` where a column holds it already,
    so that it is not found anew for each comparison.
    """
    s = F.schema_of_variant(v) if schema is None else schema
    return (
        F.when(s.isNull(), "missing")
        .when(s == "VOID", "null")
        .when(s == "STRING", "string")
        .when(s == "BOOLEAN", "boolean")
        .when(s.isin("BIGINT", "INT", "SMALLINT", "TINYINT"), "integer")
        .when(s.startswith("DECIMAL") | s.isin("DOUBLE", "FLOAT"), "number")
        .when(s.startswith("ARRAY"), "array")
        .otherwise("object")
    )


def string_value(v: Column) -> Column:
    return F.try_variant_get(v, "$", "string")


def is_present(v: Column) -> Column:
    """Whether a value is neither missing, null nor "" (no other value has an empty text)."""
    return string_value(v) != ""


def is_truthy(v: Column) -> Column:
    """Whether a value is also none of 0, false, [] and {}."""
    s = F.schema_of_variant(v)
    return (
        F.when(s == "STRING", string_value(v) != "")
        .when(s.startswith("ARRAY"), F.size(v.try_cast("array<variant>")) > 0)
        .when(s.startswith("OBJECT"), s != "OBJECT<>")
        .otherwise(F.try_variant_get(v, "$", "double") != 0)
    )


class Field:
    """One payload value: its VARIANT, its kind column and the field name it came from.

    The name may be a column (the winner of a fallback chain); it is only
    needed to read the raw text of non-integral numbers.
    """

    def __init__(self, name, value: Column, kind_col: Column):
        self.name = name if isinstance(name, Column) else F.lit(name)
        self.v, self.k = value, kind_col

    def present(self) -> Column:
        return ~self.k.isin("missing", "null") & ~((self.k == "string") & (string_value(self.v) == ""))

    def text(self, payload: Column) -> Column:
        """Strings as they are, integers in decimal, other values as JSON text.

        Non-integral numbers keep the digits they were sent with (7.0 stays
        '7.0'), read from the raw payload text.
        """
        k, v = self.k, self.v
        entries = F.map_entries(F.from_json(payload, "map<string, string>", JSON_OPTIONS))
        raw = F.element_at(F.filter(entries, lambda entry: entry["key"] == self.name), -1)["value"]
        raw = F.coalesce(raw, F.to_json(v))
        return (
            F.when(k.isin("missing", "null"), F.lit(None).cast("string"))
            .when(k == "string", string_value(v))
            .when(k == "integer", F.try_variant_get(v, "$", "bigint").cast("string"))
            .otherwise(raw)
        )

    def number(self) -> Column:
        """Numbers, booleans (1/0) and decimal strings as double; else null."""
        k, v = self.k, self.v
        return (
            F.when(k.isin("integer", "number"), F.try_variant_get(v, "$", "double"))
            .when(k == "boolean", F.try_variant_get(v, "$", "boolean").cast("double"))
            .when(k == "string", python_float(string_value(v)))
        )

    def integer(self) -> tuple[Column, Column]:
        """(decimal(38,0) value or null, out-of-range flag).

        Numbers are truncated toward zero, booleans count 1/0, strings must
        be integer text; anything else is null. NaN is null; infinities and
        values beyond 38 digits are flagged out of range.
        """
        k, v = self.k, self.v
        d = F.try_variant_get(v, "$", "double")
        infinite = F.abs(d) == float("inf")
        truncated = (d - (d % 1)).try_cast("decimal(38,0)")
        from_number = F.when(~F.isnan(d) & ~infinite, truncated)
        from_integer = F.try_variant_get(v, "$", "decimal(38,0)")
        s = string_value(v)
        from_string = python_integer_text(s)
        value = (
            F.when(k == "integer", from_integer)
            .when(k == "number", from_number)
            .when(k == "boolean", F.try_variant_get(v, "$", "boolean").cast("int").cast("decimal(38,0)"))
            .when(k == "string", from_string)
        )
        overflow = (
            F.when(k == "integer", from_integer.isNull())
            .when(k == "number", infinite | (~F.isnan(d) & truncated.isNull()))
            .when(k == "string", strip_ws(s).rlike(INTEGER_TEXT_PATTERN) & from_string.isNull())
            .otherwise(F.lit(False))
        )
        return value, overflow
