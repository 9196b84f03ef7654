import math

import pytest
from pyspark.sql import functions as F

from quarry.functions.text import float_text, parse_time_text, python_float, wallclock_text


def one(spark, expr, value, schema):
    return spark.createDataFrame([(value,)], f"v {schema}").select(expr(F.col("v")).alias("r")).first()["r"]


@pytest.mark.parametrize(
    "value,text",
    [(14.5, "14.5"), (70.0, "70.0"), (12500000.0, "12500000.0"), (350.5, "350.5"), (0.1 + 0.2, "0.30000000000000004"),
     (1e-4, "0.0001"), (1.5e-5, "1.5e-05"), (1e300, "1e+300"), (-2.5e-7, "-2.5e-07"), (0.0, "0.0"), (-0.0, "-0.0"), (-1.0, "-1.0"), (1e16, "1e+16"), (9999999999999998.0, "9999999999999998.0"),
     (float("nan"), "nan"), (float("inf"), "inf"), (float("-inf"), "-inf"), (123456.789, "123456.789")],
)
def test_float_text(spark, value, text):
    assert one(spark, float_text, value, "double") == text


def test_float_text_matches_python_repr(spark):
    import random

    rnd = random.Random(7)
    values = [round(rnd.uniform(0, 1e6), rnd.randint(0, 6)) for _ in range(400)] + [rnd.uniform(1e-4, 1e15) for _ in range(400)]
    df = spark.createDataFrame([(v,) for v in values], "v double").select("v", float_text("v").alias("t"))
    for v, t in df.collect():
        assert t == repr(v), (v, t)


@pytest.mark.parametrize(
    "text,expected",
    [("2024-01-01 10:00:00", "2024-01-01T10:00:00"), ("2024-01-01T10:00:00Z", "2024-01-01T10:00:00"),
     ("2024-01-01T12:00:00+02:00", "2024-01-01T10:00:00"), ("2024-01-01", "2024-01-01T00:00:00"),
     ("2024-01-01T10:00:00.5Z", "2024-01-01T10:00:00.500000"), ("2024-01-01T10:00:00.123456789Z", "2024-01-01T10:00:00.123456"),
     ("ayer", None), ("2024-13-01", None), ("2024-01-01T25:00:00", None), ("2024-01-01T10:00", None), ("", None)],
)
def test_parse_time_text(spark, text, expected):
    df = spark.createDataFrame([(text,)], "v string").select(
        F.date_format(F.to_utc_timestamp(parse_time_text("v"), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS").alias("r")
    )
    got = df.first()["r"]
    if expected is None:
        assert got is None
    else:
        assert got == (expected if "." in expected else expected + ".000000")


@pytest.mark.parametrize(
    "text,expected",
    [(" 12 ", 12.0), ("1_000", 1000.0), ("1.", 1.0), (".5", 0.5), ("1e3", 1000.0), ("nan", "nan"), ("-Infinity", float("-inf")),
     ("inf", float("inf")), ("1d", None), ("0x1p3", None), ("1__0", None), ("_1", None), ("n/a", None), ("", None)],
)
def test_python_float(spark, text, expected):
    got = one(spark, python_float, text, "string")
    if expected == "nan":
        assert math.isnan(got)
    else:
        assert got == expected


def test_wallclock_text(spark):
    df = spark.sql(
        "select timestamp_ntz'2022-01-01 00:35:40' a, timestamp_ntz'2022-01-01 00:35:40.5' b, timestamp_ntz'2022-01-01 00:35:40.000001' c"
    )
    r = df.select(wallclock_text("a"), wallclock_text("b"), wallclock_text("c")).first()
    assert tuple(r) == ("2022-01-01 00:35:40", "2022-01-01 00:35:40.500000", "2022-01-01 00:35:40.000001")
