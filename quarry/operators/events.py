"""Cleaning landed price events: field resolution, validation, keys and outcomes.

A landed event is an envelope (event_id, arrival time, raw payload text).
Cleaning resolves each attribute through its list of field names, converts
it, validates the row and gives it a natural key:

    event_key = md5('<component_id>|<time text>|<price text>')

Each event gets one outcome, the first that applies:

    corrupt            payload is not a JSON object
    missing_field      no present id, or no present price
    price_not_numeric  the first present price does not convert to a number
    price_negative     price < 0 (NaN and +inf pass)
    bad_time           the event time text is not a valid time
    invalid_value      a text longer than its column allows, or a quantity
                       outside 32 bits
    duplicate          an earlier valid event has the same key
    kept               loaded into the price fact table

The first event per key is chosen by an aggregate (partial, sort-based)
joined back on the key, so a hot product never gathers its raw rows in one
window partition.
"""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.payload import (
    AMOUNT_FIELD,
    CURRENCY_FIELDS,
    CUSTOMER_FIELDS,
    DEFAULT_CURRENCY,
    NAME_FIELDS,
    PAYMENT_FIELDS,
    QUANTITY_FIELD,
    TIME_FIELDS,
    AcceptedNames,
    Field,
    is_json_object_text,
    is_present,
    is_truthy,
    kind,
    parse_payload,
)
from quarry.functions.text import float_text, parse_time_text, utc_date_text, utc_hour_text
from quarry.sources.lake import materialize

REJECT_REASONS = [
    "corrupt", "missing_field", "price_not_numeric", "price_negative", "bad_time", "invalid_value",
]

# Column limits of the price fact table (characters).
MAX_LENGTHS = {
    "component_id": 60,
    "component_name": 200,
    "currency": 10,
    "payment_method": 50,
    "customer": 200,
}
INT32_MIN, INT32_MAX = -(2**31), 2**31 - 1

SILVER_EVENT_COLUMNS = [
    "event_key", "component_id", "component_name", "price", "currency", "quantity", "amount",
    "payment_method", "customer", "event_timestamp", "received_at",
]

_P = "_payload_fields"

#: Whether a chain's rule takes a value.
TAKES = {"present": is_present, "truthy": is_truthy, "truthy_or_last": is_truthy, "exists": Column.isNotNull}


def landed_from_bronze(bronze: DataFrame) -> DataFrame:
    """Bronze rows (arrival time as ISO text) -> landed events ready for cleaning.

    Every stored row is kept (copies = 1); exact repeats are collapsed after
    resolution by `collapse_copies`, so the expensive per-row work runs in
    the scan stage, spread over all input splits, rather than after a
    shuffle whose partitions may be coalesced.
    """
    return bronze.select(
        "event_id",
        parse_time_text("received_at").alias("received_at"),
        F.col("received_at").alias("received_text"),
        "payload",
        "dt",
        "hour",
        F.lit(1).cast("bigint").alias("copies"),
        *(c for c in bronze.columns if c == "file"),
    )


def collapse_copies(resolved: DataFrame) -> DataFrame:
    """One row per distinct stored row, `copies` summed (a partial hash aggregate)."""
    keys = [c for c in resolved.columns if c != "copies"]
    return resolved.groupBy(*keys).agg(F.sum("copies").alias("copies"))


def _first_place(values: str, rule: str, count: int) -> Column:
    """Position, from 0, of the first of `count` values that the rule takes, else null.

    Values after the first one taken are not looked at.
    """
    tests = [F.when(TAKES[rule](F.get(values, F.lit(i))), i) for i in range(count)]
    if rule == "truthy_or_last":  # the last as it is
        tests[-1] = F.lit(count - 1)
    return F.coalesce(*tests)


def _chains(names: AcceptedNames) -> dict[str, tuple[list[str], str]]:
    """Fallback chains: attribute -> (field names in priority order, rule)."""
    return {
        "_id": (list(names.ids), "present"),
        "_price": (list(names.prices), "present"),
        "_time": (TIME_FIELDS, "truthy"),
        "_name": (NAME_FIELDS, "truthy"),
        "_pay": (PAYMENT_FIELDS, "truthy_or_last"),
        "_cust": (CUSTOMER_FIELDS, "truthy_or_last"),
        "_cur": (CURRENCY_FIELDS, "exists"),
        "_qty": ([QUANTITY_FIELD], "exists"),
        "_amount": ([AMOUNT_FIELD], "exists"),
    }


def with_event_fields(landed: DataFrame, names: AcceptedNames = AcceptedNames()) -> DataFrame:
    """Adds the resolved, typed attributes, `event_key` and the rejection `reason`.

    Expects `payload` (text), `received_at` (instant) and `received_text`
    (the arrival time text used when the payload has no event time).

    Each attribute's fields are an array of values in priority order, from
    which the winner is taken by its position. The rules are compiled code that
    stops at the winner; a function over the whole array would be interpreted
    for each value, which takes far longer.
    """
    columns = _resolution(names)
    carried = [*landed.columns, "_is_object"]
    listed = landed.select("*", *columns["parsed"]).select(*carried, *columns["listed"])
    chosen = listed.select("*", *columns["placed"]).select(*carried, *columns["won"])
    chosen = chosen.select("*", *columns["schemas"]).select("*", *columns["kinds"])
    resolved = chosen.select(*carried, *columns["converted"])
    return _with_reason(resolved.withColumn("component_name", F.coalesce(F.col("_name_text"), F.col("component_id"))))


@cache
def _resolution(names: AcceptedNames) -> dict[str, list[Column]]:
    """The columns that each step of the resolution adds, built once as every micro-batch needs them."""
    chains = _chains(names)
    at = {name: f"f{i}" for i, name in enumerate(names.fields())}
    values = {slot: f"array({', '.join(f'{_P}.{at[n]}' for n in tried)})" for slot, (tried, _) in chains.items()}

    def slot(name):
        return Field(F.col(f"{name}_n"), F.col(f"{name}_v"), F.col(f"{name}_k"))

    payload = F.col("payload")
    qty, qty_overflow = slot("_qty").integer()
    return {
        "parsed": [parse_payload("payload", list(at)).alias(_P), is_json_object_text("payload").alias("_is_object")],
        "listed": [F.expr(array).alias(f"{slot}_all") for slot, array in values.items()],
        "placed": [
            _first_place(f"{slot}_all", rule, len(tried)).alias(f"{slot}_i") for slot, (tried, rule) in chains.items()
        ],
        "won": [
            *[F.get(f"{slot}_all", F.col(f"{slot}_i")).alias(f"{slot}_v") for slot in chains],
            *[F.get(F.array(*map(F.lit, tried)), F.col(f"{slot}_i")).alias(f"{slot}_n") for slot, (tried, _) in chains.items()],
        ],
        "schemas": [F.schema_of_variant(f"{slot}_v").alias(f"{slot}_s") for slot in chains],
        "kinds": [kind(F.col(f"{slot}_v"), F.col(f"{slot}_s")).alias(f"{slot}_k") for slot in chains],
        "converted": [
            slot("_id").text(payload).alias("component_id"),
            (F.col("_price_k") != "missing").alias("_has_price"),
            slot("_price").number().alias("_price_raw"),
            F.coalesce(slot("_time").text(payload), F.col("received_text")).alias("time_text"),
            slot("_name").text(payload).alias("_name_text"),
            F.when(F.col("_cur_k") != "missing", slot("_cur").text(payload)).otherwise(F.lit(DEFAULT_CURRENCY)).alias("currency"),
            qty.alias("_qty"),
            qty_overflow.alias("_qty_overflow"),
            slot("_amount").number().alias("_amount_raw"),
            slot("_pay").text(payload).alias("payment_method"),
            slot("_cust").text(payload).alias("customer"),
        ],
    }


def _too_long() -> Column:
    cond = F.lit(False)
    for c, n in MAX_LENGTHS.items():
        cond = cond | F.coalesce(F.length(c) > n, F.lit(False))
    return cond


def _with_reason(resolved: DataFrame) -> DataFrame:
    price = F.col("_price_raw")
    qty = F.col("_qty")
    qty_bad = F.col("_qty_overflow") | F.coalesce((qty < INT32_MIN) | (qty > INT32_MAX), F.lit(False))
    key = F.md5(F.concat_ws("|", F.col("component_id"), F.col("time_text"), float_text(price)))
    event_ts = parse_time_text("time_text")
    reason = (
        F.when(~F.col("_is_object"), "corrupt")
        .when(F.col("component_id").isNull() | ~F.col("_has_price"), "missing_field")
        .when(price.isNull(), "price_not_numeric")
        .when(price < 0, "price_negative")
        .when(F.col("event_timestamp").isNull(), "bad_time")
        .when(_too_long() | qty_bad, "invalid_value")
    )
    return (
        resolved.withColumn("event_timestamp", event_ts)
        .withColumn(
            "event_key",
            F.when(F.col("_is_object") & F.col("component_id").isNotNull() & price.isNotNull(), key),
        )
        .withColumn("reason", reason)
        .withColumn("price", F.nanvl(price, F.lit(None).cast("double")))
        .withColumn("amount", F.nanvl(F.col("_amount_raw"), F.lit(None).cast("double")))
        .withColumn("quantity", qty.try_cast("bigint"))
    )


def event_outcomes(fielded: DataFrame, order_cols: list[str]) -> DataFrame:
    """Adds `outcome`: the rejection reason, else 'duplicate' or 'kept'.

    Among valid events with the same key, the first by `order_cols` is kept.
    """
    order = F.struct(*[F.col(c) for c in order_cols])
    valid = fielded.filter(F.col("reason").isNull()).withColumn("_order", order)
    first = valid.groupBy("event_key").agg(F.min("_order").alias("_first"))
    judged = (
        valid.join(first, "event_key", "inner")
        .withColumn("outcome", F.when(F.col("_order") == F.col("_first"), "kept").otherwise("duplicate"))
        .drop("_order", "_first")
    )
    rejected = fielded.filter(F.col("reason").isNotNull()).withColumn("outcome", F.col("reason"))
    return judged.unionByName(rejected)


def clean_events(outcomes: DataFrame, *more: str) -> DataFrame:
    """Kept events projected to the Silver/Gold price columns, and `more` columns of the outcomes."""
    return outcomes.filter(F.col("outcome") == "kept").select(
        "event_key",
        "component_id",
        "component_name",
        "price",
        "currency",
        F.col("quantity").cast("int").alias("quantity"),
        "amount",
        "payment_method",
        "customer",
        "event_timestamp",
        "received_at",
        *more,
    )


FIELDED_COLUMNS = [
    "component_id", "component_name", "price", "currency", "quantity", "amount",
    "payment_method", "customer", "time_text", "event_timestamp", "event_key", "reason",
]


def resolve_events(landed: DataFrame, names: AcceptedNames = AcceptedNames()) -> DataFrame:
    """Resolved, validated events, written once and read back.

    Resolution is a wide expression per row (dozens of field lookups); the
    outcome logic reads it in three branches (valid, first per key,
    rejected). Materializing it parses each payload once and keeps the
    optimizer from pushing later filters back into the field expressions.
    """
    fielded = with_event_fields(landed, names).select(*landed.columns, *FIELDED_COLUMNS)
    return materialize(fielded)


def bronze_outcomes(bronze: DataFrame) -> DataFrame:
    """Outcome of every distinct Bronze event; the first per key by (arrival, event_id)."""
    fielded = collapse_copies(resolve_events(landed_from_bronze(bronze)))
    return event_outcomes(fielded, ["received_at", "event_id"])


def arrival_partition_counts(bronze: DataFrame) -> DataFrame:
    """Per arrival folder: distinct events, corrupt payloads, and arrivals filed in another folder."""
    landed = bronze.select("event_id", "received_at", "payload", "dt", "hour").distinct().select(
        "event_id", parse_time_text("received_at").alias("received_at"), "payload", "dt", "hour"
    )
    ts = F.col("received_at")
    mismatch = F.coalesce(
        (utc_date_text(ts) != F.col("dt")) | (utc_hour_text(ts) != F.col("hour")), F.lit(True)
    )
    return landed.groupBy("dt", "hour").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(~is_json_object_text("payload")).alias("corrupt"),
        F.count_if(mismatch).alias("mismatched"),
    )
