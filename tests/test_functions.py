import datetime as dt

from pyspark.sql import functions as F

from starmart.functions import high_discount, is_active, parse_timestamp, round2, tenure_days


def test_round2_half_even_on_binary_doubles(spark):
    df = spark.createDataFrame([(1.015,), (0.545,), (-0.004,), (2.675,), (None,)], "x double")
    got = [r[0] for r in df.select(round2("x")).collect()]
    assert got[:4] == [1.01, 0.55, 0.0, 2.68]
    assert str(got[2]) == "0.0"
    assert got[4] is None


def test_parse_timestamp_accepts_iso_day_with_optional_time_only(spark):
    rows = ["2024-03-31", "2024-03-31 10:20:30", "2023-02-30", "03/15/2023", "not a date", " 2024-01-01", "2024", "", None]
    df = spark.createDataFrame([(r,) for r in rows], "s string")
    got = [r[0] for r in df.select(parse_timestamp("s")).collect()]
    assert got[0] == dt.datetime(2024, 3, 31)
    assert got[1] == dt.datetime(2024, 3, 31, 10, 20, 30)
    assert got[2:] == [None] * 7


def test_tenure_floors_fractional_days(spark):
    df = spark.createDataFrame(
        [("2024-12-31 00:00:00",), ("2025-01-02 00:00:00",), ("2025-01-01 12:00:00",), (None,)], "j string"
    ).select(F.col("j").cast("timestamp_ntz").alias("j"))
    as_of = F.lit("2025-01-01 06:00:00").cast("timestamp_ntz")
    got = [r[0] for r in df.select(tenure_days("j", as_of)).collect()]
    assert got == [1, -1, -1, None]


def test_active_flag_is_exact_upper_text(spark):
    flags = ["TRUE", "true", "True", "FALSE", "1", "yes", " TRUE", None]
    df = spark.createDataFrame([(f,) for f in flags], "f string")
    got = [r[0] for r in df.select(is_active("f")).collect()]
    assert got == [True, True, True, False, False, False, False, False]


def test_high_discount_false_for_missing(spark):
    df = spark.createDataFrame([(0.25,), (0.3,), (None,)], "d double")
    assert [r[0] for r in df.select(high_discount("d", 0.25)).collect()] == [False, True, False]


def test_parse_timestamp_with_explicit_format(spark):
    df = spark.createDataFrame([("03/15/2023",), ("2023-03-15",), ("02/30/2023",)], "s string")
    got = [r[0] for r in df.select(parse_timestamp("s", "MM/dd/yyyy")).collect()]
    assert got == [dt.datetime(2023, 3, 15), None, None]
