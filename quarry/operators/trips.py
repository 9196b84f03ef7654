"""Taxi-trip validation, enrichment and keep-first de-duplication.

A raw monthly trip file is validated rule by rule; the first failing rule is
the row's reject reason. Valid rows get a natural key (`trip_key`), derived
columns, and only the first row per key (lowest `src_row`) survives.

Rule order (each row gets the first that fails):

    period      pickup missing or outside the file's month
    distance    trip_distance missing, NaN or negative
    fare        fare_amount missing, NaN or negative
    passengers  passenger_count negative (missing and NaN pass)
    time_order  dropoff missing, or not after pickup
    required    pickup or dropoff zone missing
    vendor      VendorID missing
"""

from __future__ import annotations

import re
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.text import float_text, wallclock_text
from quarry.operators.joins import sent_if_few

RAW_TRIP_COLUMNS = [
    "VendorID", "tpep_pickup_datetime", "tpep_dropoff_datetime", "passenger_count",
    "trip_distance", "RatecodeID", "store_and_fwd_flag", "PULocationID", "DOLocationID",
    "payment_type", "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount",
    "improvement_surcharge", "total_amount", "congestion_surcharge", "airport_fee",
]

# Columns that a monthly file may lack; the load does not use their values.
OPTIONAL_TRIP_COLUMNS = {
    "RatecodeID", "store_and_fwd_flag", "extra", "mta_tax", "tolls_amount", "improvement_surcharge",
    "congestion_surcharge", "airport_fee",
}
TRIP_ID_COLUMNS = ["VendorID", "PULocationID", "DOLocationID", "payment_type"]
TRIP_TIME_COLUMNS = ["tpep_pickup_datetime", "tpep_dropoff_datetime"]

SILVER_TRIP_COLUMNS = [
    "period", "trip_key", "vendor_id", "pickup_datetime", "dropoff_datetime",
    "passenger_count", "trip_distance", "pu_location_id", "do_location_id", "payment_type",
    "fare_amount", "tip_amount", "total_amount", "trip_duration_min", "pickup_hour",
    "pickup_dow",
]

REJECT_RULES = ["period", "distance", "fare", "passengers", "time_order", "required", "vendor"]

FILE_NAME_PATTERN = r"^trips_(\d{4}-\d{2})\.parquet$"


def normalize_period(period: str) -> str:
    """'2024-1' or '2024-01' -> '2024-01'; anything else raises ValueError."""
    m = re.fullmatch(r"\s*(\d{4})-(\d{1,2})\s*", str(period))
    if not m or not 1 <= int(m.group(2)) <= 12:
        raise ValueError(f"period must be YYYY-MM, got {period!r}")
    return f"{int(m.group(1)):04d}-{int(m.group(2)):02d}"


def trip_file_name(period: str) -> str:
    return f"trips_{normalize_period(period)}.parquet"


def period_bounds(period: str) -> tuple[date, date]:
    p = normalize_period(period)
    y, m = int(p[:4]), int(p[5:])
    start = date(y, m, 1)
    end = date(y + (m == 12), m % 12 + 1, 1)
    return start, end


def period_of_file(src_file: Column | str = "src_file") -> Column:
    """The 'YYYY-MM' period named by a monthly file name, else null."""
    c = F.col(src_file) if isinstance(src_file, str) else src_file
    p = F.regexp_extract(c, FILE_NAME_PATTERN, 1)
    return F.when(p != "", p)


def standard_trip_columns(raw: DataFrame) -> DataFrame:
    """A monthly file's columns by their standard names, in standard order and types.

    Files differ from month to month: names may come in another letter case
    or order, ids as floating-point numbers, and further columns are left out.
    An id that is no whole number reads null. A missing optional column reads
    null; a missing column that the load needs raises ValueError naming it.
    """
    given = {f.name.lower(): f for f in raw.schema.fields}
    wanted = [*RAW_TRIP_COLUMNS, "src_file", "src_row"]
    missing = [c for c in wanted if c.lower() not in given and c not in OPTIONAL_TRIP_COLUMNS]
    if missing:
        raise ValueError(f"the trip file lacks {', '.join(missing)}")

    def standard(name: str) -> Column:
        if name in (*TRIP_ID_COLUMNS, "src_row"):
            kind = "bigint"
        elif name in TRIP_TIME_COLUMNS:
            kind = "timestamp_ntz"
        else:
            kind = "string" if name in ("store_and_fwd_flag", "src_file") else "double"
        field = given.get(name.lower())
        if field is None:
            return F.lit(None).cast(kind).alias(name)
        value, found = raw[field.name], field.dataType.simpleString()
        if found == kind:
            return value.alias(name)
        if kind == "bigint" and found in ("double", "float"):
            return F.when(value == F.floor(value), value.try_cast(kind)).alias(name)
        return value.try_cast(kind).alias(name)

    return raw.select(*map(standard, wanted))


def _no_nan(name: str) -> Column:
    """The column with NaN read as missing."""
    return F.nanvl(F.col(name), F.lit(None).cast("double"))


def trip_key(vendor: Column, pickup: Column, pu: Column, do: Column, fare: Column) -> Column:
    """Lower-case hex MD5 of 'vendor|pickup|pu|do|fare'."""
    return F.md5(
        F.concat_ws(
            "|",
            vendor.cast("bigint").cast("string"),
            wallclock_text(pickup),
            pu.cast("bigint").cast("string"),
            do.cast("bigint").cast("string"),
            float_text(fare),
        )
    )


def with_trip_checks(raw: DataFrame, period: str | None = None) -> DataFrame:
    """Adds `period`, `reason` (first failing rule, null if valid) and `trip_key`.

    `period` is the given month, else the month named by the row's
    `src_file`; rows of a file whose name names no month get period null
    and reason 'period'.
    """
    period = F.lit(normalize_period(period)) if period else period_of_file("src_file")
    month_start = F.to_timestamp_ntz(F.concat(period, F.lit("-01 00:00:00")))
    next_month = month_start + F.expr("INTERVAL 1 MONTH")
    pickup = F.col("tpep_pickup_datetime")
    dropoff = F.col("tpep_dropoff_datetime")
    distance, fare, passengers = _no_nan("trip_distance"), _no_nan("fare_amount"), _no_nan("passenger_count")

    reason = (
        F.when(period.isNull() | pickup.isNull() | (pickup < month_start) | (pickup >= next_month), "period")
        .when(distance.isNull() | (distance < 0), "distance")
        .when(fare.isNull() | (fare < 0), "fare")
        .when(passengers < 0, "passengers")
        .when(dropoff.isNull() | (dropoff <= pickup), "time_order")
        .when(F.col("PULocationID").isNull() | F.col("DOLocationID").isNull(), "required")
        .when(F.col("VendorID").isNull(), "vendor")
    )
    key = trip_key(F.col("VendorID"), pickup, F.col("PULocationID"), F.col("DOLocationID"), F.col("fare_amount"))
    return (
        raw.withColumn("period", period)
        .withColumn("reason", reason)
        .withColumn("trip_key", F.when(F.col("reason").isNull(), key))
    )


def conform_trips(valid: DataFrame) -> DataFrame:
    """Valid raw rows -> Silver columns, names and types."""
    pickup = F.col("tpep_pickup_datetime")
    dropoff = F.col("tpep_dropoff_datetime")
    return valid.select(
        F.col("period"),
        F.col("trip_key"),
        F.col("VendorID").cast("int").alias("vendor_id"),
        pickup.alias("pickup_datetime"),
        dropoff.alias("dropoff_datetime"),
        F.coalesce(_no_nan("passenger_count"), F.lit(1.0)).cast("int").alias("passenger_count"),
        F.col("trip_distance"),
        F.col("PULocationID").cast("int").alias("pu_location_id"),
        F.col("DOLocationID").cast("int").alias("do_location_id"),
        F.col("payment_type").cast("int").alias("payment_type"),
        F.col("fare_amount"),
        F.col("tip_amount"),
        F.col("total_amount"),
        (F.timestamp_diff("MICROSECOND", pickup, dropoff) / F.lit(60_000_000.0)).alias("trip_duration_min"),
        F.hour(pickup).alias("pickup_hour"),
        F.weekday(pickup).alias("pickup_dow"),
    )


def trip_outcomes(raw: DataFrame, period: str | None = None, across_files: bool = False) -> DataFrame:
    """Every raw row with `period`, `outcome` and `trip_key` added.

    outcome is the first failing rule, else 'duplicate' when a valid row of
    the same file with the same key has a lower src_row, else 'kept'. With
    `across_files`, a row of an earlier file also comes first. Only keys are
    grouped; the first row of each repeated key is then joined to the rows, which
    stay where they are unless very many keys repeat.
    """
    checked = with_trip_checks(raw, period)
    keys = ["_key"] if across_files else ["src_file", "_key"]
    place = F.struct("src_file", "src_row") if across_files else F.col("src_row")
    keyed = checked.withColumn("_key", F.unhex("trip_key"))
    grouped = keyed.filter(F.col("reason").isNull()).groupBy(*keys).agg(F.min(place).alias("_first_row"), F.count(F.lit(1)).alias("_rows"))
    repeated = sent_if_few(grouped.filter("_rows > 1").drop("_rows"))
    return (
        keyed.join(repeated, keys, "left")
        .withColumn("outcome", F.coalesce("reason", F.when(place > F.col("_first_row"), "duplicate").otherwise("kept")))
        .select(*checked.columns, "outcome")
    )


def key_parts() -> list[Column]:
    """Columns whose values fix a valid row's trip_key.

    The key text writes each part injectively (the fare's shortest text
    tells -0.0 from 0.0, which Spark's grouping merges, hence the extra
    flag), so equal parts mean equal keys. Grouping on the parts lets plans
    that never output the key skip hashing and rendering altogether.
    """
    fare = F.col("fare_amount")
    negative_zero = (fare == 0) & fare.cast("string").startswith("-")
    return [
        F.col("period"), F.col("VendorID"), F.col("tpep_pickup_datetime"), F.col("PULocationID"),
        F.col("DOLocationID"), fare, negative_zero,
    ]


def silver_trips(raw: DataFrame) -> DataFrame:
    """Cleaned, enriched trips, one row per (period, trip_key): the lowest src_row.

    Only the first row per key matters, so this uses a ranking window with
    `row_number() == 1`, which Spark turns into a partial per-partition
    limit before the shuffle: a key repeated many times ships one row per
    map task.
    """
    from pyspark.sql import Window

    checked = with_trip_checks(raw).filter(F.col("reason").isNull())
    w = Window.partitionBy(*key_parts()).orderBy("src_row")
    first = checked.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1)
    return conform_trips(first)


def trip_copies(raw: DataFrame) -> DataFrame:
    """Trip keys found on more than one valid row of a period.

    copies = valid rows with the key, kept_src_row = the lowest src_row, and
    differing = whether the copies differ in any raw column other than
    src_row. Each row's raw values are hashed, together with which of them are
    null; copies differ when the smallest and largest hash of the key differ. The hash keeps the aggregate on
    fixed-width buffers, so it runs as a partial (map-side) hash aggregate.
    """
    checked = with_trip_checks(raw).filter(F.col("reason").isNull())
    nulls = F.concat(*[F.when(F.col(c).isNull(), "1").otherwise("0") for c in RAW_TRIP_COLUMNS])
    tuple_hash = F.xxhash64(nulls, *RAW_TRIP_COLUMNS)
    grouped = checked.groupBy("period", "trip_key").agg(
        F.count(F.lit(1)).alias("copies"),
        F.min("src_row").alias("kept_src_row"),
        F.min(tuple_hash).alias("_h_min"),
        F.max(tuple_hash).alias("_h_max"),
    )
    return grouped.filter(F.col("copies") > 1).select(
        "period", "trip_key", "copies", "kept_src_row",
        (F.col("_h_min") != F.col("_h_max")).alias("differing"),
    )
