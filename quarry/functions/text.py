"""Text renderings and parsings that keys and partitions depend on.

Natural keys are MD5 hashes of text, so numbers and times must be written
exactly the same way every time they are hashed. All helpers return Column
expressions, so they run inside whole-stage codegen on the executors.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# A JSON-ish time text: date, optionally a time of day with fraction and zone.
TIME_TEXT_PATTERN = (
    r"^(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2}:\d{2})(?:\.(\d+))?(Z|[+-]\d{2}:\d{2})?)?\z"
)

# Decimal text accepted as a number: optional sign, digits with single
# underscores between them, optional fraction and exponent. The possessive
# repeats (*+) run as a loop, so a text of any length is matched without
# recursion.
DECIMAL_TEXT_PATTERN = (
    r"^[+-]?(?:\d(?:_?\d)*+(?:\.(?:\d(?:_?\d)*+)?)?|\.\d(?:_?\d)*+)(?:[eE][+-]?\d(?:_?\d)*+)?\z"
)
INTEGER_TEXT_PATTERN = r"^[+-]?\d(?:_?\d)*+\z"


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Trim leading and trailing whitespace (spaces, tabs, newlines)."""
    return F.regexp_replace(col_of(c), r"^\s+|\s+$", "")


def _plain_decimal(c: Column, scale: int) -> Column:
    """Plain decimal text of a double, trailing zeros trimmed to one decimal."""
    text = F.rtrim(c.try_cast(f"decimal(38,{scale})").cast("string"), F.lit("0"))
    return F.when(text.endswith("."), F.concat(text, F.lit("0"))).otherwise(text)


def _scientific(c: Column) -> Column:
    """'1e+300', '1.5e-05': shortest digits in exponent form, exponent of at least two digits."""
    java = c.cast("string")  # shortest digits, e.g. '1.0E300', '-1.5E-5'
    pattern = r"^(-?[0-9.]+)E(-?)([0-9]+)$"
    mantissa = F.regexp_replace(F.regexp_extract(java, pattern, 1), r"\.0$", "")
    sign = F.when(F.regexp_extract(java, pattern, 2) == "-", "-").otherwise("+")
    digits = F.regexp_extract(java, pattern, 3)
    exponent = F.when(F.length(digits) < 2, F.lpad(digits, 2, "0")).otherwise(digits)
    return F.concat(mantissa, F.lit("e"), sign, exponent)


def float_text(c: Column | str) -> Column:
    """Shortest round-trip text of a double, as keys have always been written.

    Plain decimal with at least one fractional digit for 1e-4 <= |x| < 1e16
    (14.5 -> '14.5', 70 -> '70.0', 12500000 -> '12500000.0'), exponent form
    outside it ('1e+16', '1.5e-05'), and 'nan', 'inf', '-inf'. A double
    widened to a decimal keeps its shortest digit string, so a fixed scale
    with the zeros trimmed gives the shortest plain form. From 1 to below
    1e7 that is how Spark writes a double, which takes far less time.
    """
    c = col_of(c)
    a = F.abs(c)
    return (
        F.when(c.isNull(), F.lit(None).cast("string"))
        .when((a >= 1) & (a < 1e7), c.cast("string"))
        .when(F.isnan(c), F.lit("nan"))
        .when(c == float("inf"), F.lit("inf"))
        .when(c == float("-inf"), F.lit("-inf"))
        .when(c == 0, F.when(c.cast("string").startswith("-"), "-0.0").otherwise("0.0"))
        .when((a >= 1e16) | (a < 1e-4), _scientific(c))
        .otherwise(_plain_decimal(c, 20))
    )


def wallclock_text(ts: Column | str) -> Column:
    """'YYYY-MM-DD HH:MM:SS' plus '.ffffff' only when the fraction is non-zero.

    Read from the timestamp_ntz's own text, so no time-zone conversion is
    involved and wall-clock times in a daylight-saving gap of the session
    zone still render as recorded.
    """
    text = col_of(ts).cast("string")  # 'YYYY-MM-DD HH:MM:SS[.f…]', fraction without trailing zeros
    base = F.substring(text, 1, 19)
    return F.when(F.length(text) <= 19, base).otherwise(
        F.concat(base, F.lit("."), F.rpad(F.substring(text, 21, 6), 6, "0"))
    )


def utc_wallclock(ts: Column | str) -> Column:
    """The UTC wall-clock reading (timestamp_ntz) of an instant.

    Counted from the epoch, so no local time is involved that the session
    zone may skip or repeat.
    """
    seconds = (F.unix_micros(col_of(ts)).cast("decimal(18,0)") * F.lit(Decimal("0.000001"))).cast("decimal(18,6)")
    zero = F.lit(0)
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + F.make_dt_interval(zero, zero, zero, seconds)


def utc_iso_text(ts: Column | str) -> Column:
    """'YYYY-MM-DDTHH:MM:SS[.ffffff]+00:00' of an instant, in UTC."""
    return F.concat(F.translate(wallclock_text(utc_wallclock(ts)), " ", "T"), F.lit("+00:00"))


def utc_date_text(ts: Column | str) -> Column:
    return F.substring(utc_wallclock(ts).cast("string"), 1, 10)


def utc_hour_text(ts: Column | str) -> Column:
    return F.substring(utc_wallclock(ts).cast("string"), 12, 2)


def parse_time_text(text: Column | str) -> Column:
    """Instant of a time text, or null when it is not a valid time.

    Accepted: 'YYYY-MM-DD', optionally followed by 'T' or a space,
    'HH:MM:SS', an optional fraction (truncated to microseconds) and an
    optional 'Z' or +-HH:MM offset. A text without a zone is read as UTC.
    """
    text = col_of(text)
    ok = text.rlike(TIME_TEXT_PATTERN)
    day = F.regexp_extract(text, TIME_TEXT_PATTERN, 1)
    clock = F.regexp_extract(text, TIME_TEXT_PATTERN, 2)
    frac = F.regexp_extract(text, TIME_TEXT_PATTERN, 3)
    zone = F.regexp_extract(text, TIME_TEXT_PATTERN, 4)
    iso = F.concat(
        day,
        F.lit("T"),
        F.when(clock == "", "00:00:00").otherwise(clock),
        F.lit("."),
        F.rpad(F.substring(frac, 1, 6), 6, "0"),
        F.when((zone == "") | (zone == "Z"), "+00:00").otherwise(zone),
    )
    parsed = F.try_to_timestamp(iso, F.lit("yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"))
    return F.when(ok, parsed)


def python_float(text: Column | str) -> Column:
    """Double of a decimal text, or null when the text is not a number.

    Surrounding whitespace is ignored, single underscores between digits are
    allowed, and 'nan', 'inf' and 'infinity' (any case, signed) are accepted.
    Hex floats and type suffixes such as '1d' are not numbers.
    """
    s = strip_ws(text)
    low = F.lower(s)
    special = (
        F.when(low.rlike(r"^[+]?nan$") | low.rlike(r"^-nan$"), F.lit(float("nan")))
        .when(low.rlike(r"^[+]?inf(inity)?$"), F.lit(float("inf")))
        .when(low.rlike(r"^-inf(inity)?$"), F.lit(float("-inf")))
    )
    numeric = F.when(
        s.rlike(DECIMAL_TEXT_PATTERN), F.regexp_replace(s, "_", "").try_cast("double")
    )
    return F.coalesce(special, numeric)


def python_integer_text(text: Column | str) -> Column:
    """Decimal(38,0) of an integer text, or null when it is not an integer."""
    s = strip_ws(text)
    return F.when(
        s.rlike(INTEGER_TEXT_PATTERN), F.regexp_replace(s, "_", "").try_cast("decimal(38,0)")
    )
