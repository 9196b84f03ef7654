"""Turning raw request bodies into landed events, and quarantining bad requests.

A request body must be exactly one JSON value: an object (one event) or a
list whose objects, at any list depth, are the events in document order.
Scalars and nulls inside lists are dropped; lists inside objects are part
of the event. A body that does not parse (empty, broken, trailing text,
bare NaN/Infinity) is rejected as 'invalid_json'; a top-level string,
number, boolean or null as 'unsupported_type'. A repeated key keeps its
last value.

Everything is column expressions over VARIANT values; the nesting is
unrolled by an `aggregate` loop bounded by the body's list depth, so a
request of any shape is handled inside one task with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.payload import JSON_OPTIONS
from quarry.functions.text import utc_date_text, utc_hour_text

# Closing element appended to every body before parsing; a body that parses
# alone leaves exactly this as the second element.
_END_MARK = '"§end-of-request-body§"'
_END_VALUE = "§end-of-request-body§"
# possessive repeats (*+, ++) run as a loop, so strings may have any length
_JSON_STRING = r'"(?:[^"\\]++|\\.)*+"'

REQUEST_REASONS = ["invalid_json", "unsupported_type"]


def allow_repeated_keys(spark: SparkSession) -> None:
    """JSON objects with a repeated key keep the last value instead of failing."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def distinct_requests(requests: DataFrame) -> DataFrame:
    """Requests with exact repeats removed (a partial hash aggregate)."""
    return requests.select("request_id", "received_at", "body").distinct()


def _list_depth(body: Column) -> Column:
    """Deepest list nesting of a JSON text (strings ignored): an upper bound for flattening."""
    brackets = F.regexp_replace(F.regexp_replace(body, _JSON_STRING, ""), r"[^\[\]]", "")
    chars = F.split(brackets, "")
    walk = F.aggregate(
        chars,
        F.struct(F.lit(0).alias("d"), F.lit(0).alias("m")),
        lambda acc, c: F.struct(
            (acc["d"] + F.when(c == "[", 1).when(c == "]", -1).otherwise(0)).alias("d"),
            F.greatest(acc["m"], acc["d"] + F.when(c == "[", 1).otherwise(0)).alias("m"),
        ),
    )
    return walk["m"]


def with_parsed_body(requests: DataFrame) -> DataFrame:
    """Adds `parseable`, `reason` (null when accepted) and `payloads` (event JSON texts, in order).

    `parseable` tells whether the body is valid JSON of any top-level type.
    The body is parsed once, wrapped as `[<body>,<end mark>]`: a body with
    trailing text cannot leave the end mark as the second of exactly two
    elements.
    """
    wrapped = F.try_parse_json(F.concat(F.lit("["), F.col("body"), F.lit("," + _END_MARK + "]")))
    parts = wrapped.try_cast("array<variant>")
    parseable = F.coalesce(
        (F.size(parts) == 2) & (F.try_variant_get(parts[1], "$", "string") == _END_VALUE),
        F.lit(False),
    )
    staged = requests.withColumn("_top", F.when(parseable, parts[0])).withColumn("parseable", parseable)
    top = F.col("_top")
    top_kind = F.schema_of_variant(top)
    reason = F.when(~F.col("parseable"), "invalid_json").when(
        ~(top_kind.startswith("OBJECT") | top_kind.startswith("ARRAY")), "unsupported_type"
    )
    return (
        staged.withColumn("reason", reason)
        .withColumn(
            "payloads",
            F.when(F.col("reason").isNull(), _payloads_of(top, F.col("body"))).otherwise(
                F.array().cast("array<string>")
            ),
        )
        .drop("_top")
    )


def _payloads_of(top: Column, body: Column) -> Column:
    """JSON texts of the objects in `top`, lists flattened to any depth, in document order.

    Each value is followed as a VARIANT, which tells its kind, and as text, in
    which numbers stay as they were sent: 7.0 is not 7.
    """
    depth = F.greatest(_list_depth(body), F.lit(1))

    def value(v: Column, text: Column) -> Column:
        return F.struct(v.alias("v"), text.alias("text"))

    def parts(x: Column) -> Column:
        texts = F.from_json(x["text"], "array<string>", JSON_OPTIONS)
        return F.coalesce(F.zip_with(x["v"].try_cast("array<variant>"), texts, value), F.array(x))

    unrolled = F.aggregate(
        F.sequence(F.lit(1), depth), F.array(value(top, F.trim(body))), lambda acc, _: F.flatten(F.transform(acc, parts))
    )
    objects = F.filter(unrolled, lambda x: F.schema_of_variant(x["v"]).startswith("OBJECT"))
    return F.transform(objects, lambda x: x["text"])


def event_id(request_id: Column, pos: Column) -> Column:
    """A deterministic UUID-shaped id of (request_id, pos)."""
    h = F.md5(F.concat_ws(":", request_id.cast("string"), pos.cast("string")))
    return F.concat_ws(
        "-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4),
        F.substring(h, 17, 4), F.substring(h, 21, 12),
    )


def landed_events(parsed: DataFrame) -> DataFrame:
    """One row per event of an accepted request, with its landing folder (UTC dt, hour)."""
    exploded = parsed.filter(F.col("reason").isNull()).select(
        "request_id", "received_at", F.posexplode("payloads").alias("pos", "payload")
    )
    return exploded.select(
        event_id(F.col("request_id"), F.col("pos")).alias("event_id"),
        "request_id",
        F.col("pos").cast("int").alias("pos"),
        "received_at",
        "payload",
        utc_date_text("received_at").alias("dt"),
        utc_hour_text("received_at").alias("hour"),
    )


def request_rejects(parsed: DataFrame) -> DataFrame:
    """Rejected requests with their raw body, reason and landing folder."""
    return parsed.filter(F.col("reason").isNotNull()).select(
        "request_id",
        "received_at",
        "body",
        "reason",
        utc_date_text("received_at").alias("dt"),
        utc_hour_text("received_at").alias("hour"),
    )


def request_receipts(parsed: DataFrame) -> DataFrame:
    """What the ingest answers per request: status, events landed and their ids."""
    ids = F.transform("payloads", lambda _, i: event_id(F.col("request_id"), i))
    return parsed.select(
        "request_id",
        F.when(F.col("reason").isNull(), "ok").otherwise("error").alias("status"),
        F.size("payloads").cast("int").alias("events"),
        ids.alias("event_ids"),
    )


def recent_requests(parsed: DataFrame, k: int = 30) -> DataFrame:
    """The k latest parseable bodies (any top-level type) and the parseable total."""
    from pyspark.sql import Window

    ok = parsed.filter("parseable")
    order = [F.desc("received_at"), F.desc("request_id")]
    top = ok.orderBy(*order).limit(k)
    total = ok.agg(F.count(F.lit(1))).scalar()
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "request_id",
        "received_at",
        "body",
        total.alias("parseable_total"),
    )


def request_replays(requests: DataFrame) -> DataFrame:
    """Bodies sent under two or more request ids: how often, first sender, first and last arrival."""
    first = F.min(F.struct("received_at", "request_id"))
    return (
        requests.groupBy("body")
        .agg(
            F.count(F.lit(1)).alias("sends"),
            first["request_id"].alias("first_request_id"),
            F.min("received_at").alias("first_received_at"),
            F.max("received_at").alias("last_received_at"),
        )
        .filter(F.col("sends") >= 2)
    )
